"""Toxicity score from a small convolutional network over words.

A word's vector is the sum of hashed embeddings of the word and of its stems,
so that inflected forms share what is learned. Filters over one, two and three
neighbouring words run along the whole text, each keeps its highest answer, and
a logistic layer turns those into a score. Every labelled text counts: three in
four train the network, in tasks that each learn from their own texts and whose
networks are averaged between rounds, and the others set where a score of 0.5
lies and a threshold for each language. Languages are never an input of the score.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import utf8

BUCKETS = 1 << 15  # hashed embeddings
DIM = 12  # numbers in a word's vector
FILTERS = 8  # filters of each width
WIDTHS = (1, 2, 3)  # words that a filter spans
STEMS = (4, 5)  # first characters that make a word's stems
PACKED = struct.Struct(f"={len(STEMS) + 1}i")  # a word's hashed embeddings as bytes
PIECE = 1 << 15  # words scored at a time
ROUNDS = 4  # after each, the networks of all tasks are averaged
TASK_TEXTS = 2_000  # texts that a task learns from in a round, at least
STEPS = 400  # steps of training at least, however few the texts
CUTS = 100  # cuts between answers are placed in steps of one by this number


def features(word: bytes) -> tuple[int, ...]:
    """Hashed embeddings of a word: the whole of it and its stems, in lower case and without marks around it."""
    plain = word.decode(errors="replace").lower()
    if not plain.isalnum():
        since, until = 0, len(plain)
        while since < until and not plain[since].isalnum():
            since += 1
        while since < until and not plain[until - 1].isalnum():
            until -= 1
        plain = plain[since:until]
    return tuple(xxhash.xxh32_intdigest(f"{n}{plain[:n]}") % BUCKETS for n in (*STEMS, 1000))


class WordFeatures(dict):
    """Features by word, remembered up to ``limit`` words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = PACKED.pack(*features(word))
        return value

    def of(self, text: bytes) -> np.ndarray:
        """One row of features for each word of a text."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), np.int32).reshape(-1, len(STEMS) + 1)


@dataclass
class Network:
    """Weights of the network, and what turns its answer into a calibrated score."""

    vectors: np.ndarray  # BUCKETS x DIM
    filters: list[np.ndarray]  # for each width: width x DIM x FILTERS
    weights: np.ndarray  # FILTERS for each width
    bias: float = 0.0
    shift: float = 0.0  # moved so that a score of 0.5 separates best
    thresholds: dict[str | None, float] = field(default_factory=dict)  # by language

    @classmethod
    def untrained(cls, seed: int = 1) -> Network:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.3, (BUCKETS, DIM)).astype(np.float32),
            [rng.normal(0, 0.3, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS],
            np.full(len(WIDTHS) * FILTERS, 0.3, np.float32),
            -1.0,
        )

    @classmethod
    def constant(cls, bias: float) -> Network:
        """Gives every text the same answer."""
        net = cls.untrained()
        return cls(net.vectors, net.filters, np.zeros_like(net.weights), bias)

    def to_rows(self) -> np.ndarray:
        """All weights as rows of ``DIM`` numbers, the vectors first."""
        values = np.concatenate([self.vectors.ravel(), *[f.ravel() for f in self.filters], self.weights, [self.bias]])
        return np.pad(values, (0, -len(values) % DIM)).astype(np.float32).reshape(-1, DIM)

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> Network:
        ends = np.cumsum([BUCKETS * DIM, *[w * DIM * FILTERS for w in WIDTHS], len(WIDTHS) * FILTERS, 1])
        vectors, *filters, weights, bias, _ = [part.copy() for part in np.split(rows.ravel(), ends)]
        return cls(vectors.reshape(BUCKETS, DIM), [f.reshape(w, DIM, FILTERS) for w, f in zip(WIDTHS, filters, strict=True)], weights, float(bias[0]))

    def pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest answer of each filter over a text, at least 0, and the word where its window begins (-1: none)."""
        best = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        where = np.full(len(best), -1)
        for since in range(0, len(words), PIECE):
            x = self.vectors[words[since : since + PIECE + max(WIDTHS) - 1]].sum(axis=1)
            for k, (width, filters) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                n = len(x) - width + 1
                if n < 1:
                    continue
                answer = x[:n] @ filters[0]
                for i in range(1, width):
                    answer += x[i : i + n] @ filters[i]
                at, own = answer.argmax(axis=0), slice(k * FILTERS, (k + 1) * FILTERS)
                highest = answer[at, np.arange(FILTERS)]
                higher = highest > best[own]
                best[own][higher] = highest[higher]
                where[own][higher] = at[higher] + since
        return best, where

    def answer(self, words: np.ndarray) -> float:
        return float(self.pool(words)[0] @ self.weights) + self.bias

    def score(self, words: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.answer(words) - self.shift, -50, 50))))


class Adam:
    """Adam steps for one array."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.t = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        self.t += 1
        self.mean[rows] = 0.9 * self.mean[rows] + 0.1 * gradient
        self.square[rows] = 0.99 * self.square[rows] + 0.01 * gradient**2
        mean, square = self.mean[rows] / (1 - 0.9**self.t), self.square[rows] / (1 - 0.99**self.t)
        self.values[rows] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def turns(texts: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """``n`` of the texts in random order; none has its next turn before all others had theirs."""
    return np.concatenate([rng.permutation(texts) for _ in range(-(-n // len(texts)))])[:n]


def train(texts: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, batch: int = 32, seed: int = 1, net: Network | None = None) -> Network:
    """Fit a network to texts (rows of word features) by gradient descent on batches that hold both classes equally.

    Takes at least ``steps`` steps, and as many as it needs to learn from every text. Goes on from ``net`` if given, and changes it.
    """
    rng = np.random.default_rng(seed)
    net = net or Network.untrained(seed)
    classes = [(c, np.flatnonzero(labels == c)) for c in (0, 1) if (labels == c).any()]
    if not classes:
        return net
    each = batch // len(classes)
    steps = max(steps, *[-(-len(own) // each) for _, own in classes])
    order = [(c, turns(own, steps * each, rng).reshape(steps, each)) for c, own in classes]
    bias = np.array([net.bias], np.float32)
    for_vectors, for_weights, for_bias = Adam(net.vectors, 0.02), Adam(net.weights, 0.02), Adam(bias, 0.02)
    for_filters = [Adam(f, 0.01) for f in net.filters]
    for step in range(steps):
        slope, slope_bias = np.zeros_like(net.weights), 0.0
        slope_filters = [np.zeros_like(f) for f in net.filters]
        touched, slopes = [], []
        for label, chosen in order:
            for i in chosen[step]:
                words = texts[i]
                best, where = net.pool(words)
                error = (1 / (1 + np.exp(-(best @ net.weights + net.bias))) - label) / batch
                slope += error * best
                slope_bias += error
                # Only the window that won the pooling learns.
                for f in np.flatnonzero(where >= 0).tolist():
                    k, column = divmod(f, FILTERS)
                    for offset in range(WIDTHS[k]):
                        ids = words[where[f] + offset]
                        slope_filters[k][offset, :, column] += error * net.weights[f] * net.vectors[ids].sum(axis=0)
                        touched.append(ids)
                        slopes.append(error * net.weights[f] * net.filters[k][offset, :, column])
        if touched:
            rows, which = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(rows), DIM), np.float32)
            np.add.at(total, which, np.repeat(np.array(slopes, np.float32), len(STEMS) + 1, axis=0))
            for_vectors.step(total, rows)
        for adam, gradient in zip(for_filters, slope_filters, strict=True):
            adam.step(gradient)
        for_weights.step(slope)
        for_bias.step(np.array([slope_bias], np.float32))
        net.bias = float(bias[0])
    return net


def best_cut(counts: dict[int, np.ndarray]) -> float:
    """The cut between answers that leaves the fewest on the wrong side, halfway to the next answer.

    ``counts`` has the numbers of harmless and toxic texts by answer, in steps of 1 / ``CUTS``.
    """
    answers = np.array(sorted(counts))
    harmless, toxic = np.array([counts[a] for a in answers.tolist()]).T
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(harmless[::-1])[::-1], [0]])
    edges = np.concatenate([[answers[0] - 2 * CUTS], (answers[1:] + answers[:-1]) / 2, [answers[-1] + 2 * CUTS]])
    return float(np.median(edges[wrong == wrong.min()])) / CUTS


def train_round(texts: DataFrame, net: Network, steps: int, seed: int) -> Network:
    """Let every task go on from ``net`` with its own ``texts`` (``text``, ``toxic``) and average what they learned.

    A word's vector is averaged over the tasks that changed it, so that rare words keep what one task learned.
    """
    before = net.to_rows()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words = Network.from_rows(before), WordFeatures()
        for batch in batches:
            if len(batch):
                own = train([words.of(text) for text in utf8(batch.column(0))], np.array(batch.column(1).to_pylist()), steps, seed=seed, net=own)
        after = own.to_rows()
        changed = np.flatnonzero((after != before).any(axis=1))
        values = pa.ListArray.from_arrays(np.arange(0, DIM * len(changed) + 1, DIM, dtype=np.int32), after[changed].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(changed, pa.int32()), values], ["row", "values"])

    learned = texts.select("text", "toxic").mapInArrow(learn, "row int, values array<float>")
    means = learned.groupBy("row").agg(*[F.avg(F.col("values")[i]) for i in range(DIM)]).collect()
    after = before.copy()
    for row, *values in means:
        after[row] = values
    return Network.from_rows(after)


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Train and calibrate on all ``docs`` (``doc_id``, ``text``, ``lang``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    A hash of the id decides whether a text trains or calibrates, and in which
    round it trains. Each round reads and joins only its own texts; few texts are
    gone over in every round. The driver sees counts and weights, never texts.
    Labels without a text are passed over, and without any label of one class
    every text gets the same score.
    """
    pick = F.xxhash64(F.col("doc_id").cast("string"))
    check = F.pmod(pick, F.lit(4)) == 0

    def labelled(which: Column) -> DataFrame:
        # A merge join at every size: the labels never have to fit into a task's memory.
        marks = labels.where(F.col("toxic").isin(0, 1) & which).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        return docs.where(F.col("text").isNotNull() & which).select("doc_id", "text", "lang").join(marks.hint("merge"), "doc_id")

    found = dict(labelled(~check).groupBy("toxic").count().collect())
    if len(found) < 2:
        return Network.constant(3.0 if 1 in found else -3.0)
    n = sum(found.values())
    parts = min(ROUNDS, max(1, n // TASK_TEXTS))
    tasks = max(1, n // parts // TASK_TEXTS)
    net = Network.untrained()
    for i in range(ROUNDS):
        own = F.pmod(F.shiftright(pick, 2), F.lit(parts)) == i % parts
        net = train_round(labelled(~check & own).coalesce(tasks), net, STEPS // ROUNDS if parts == 1 else 1, seed=i)
    calibrate(net, labelled(check))
    return net


def calibrate(net: Network, texts: DataFrame) -> None:
    """Set where a score of 0.5 lies, and the threshold of each language with at least ten ``texts`` of either class."""
    answer = F.floor(answers(net) * CUTS).alias("answer")
    counted = texts.select("lang", "toxic", answer).groupBy(F.coalesce("lang", F.lit("")), "answer").agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1))
    languages: dict[str, dict[int, np.ndarray]] = defaultdict(dict)
    together: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(2, int))
    for language, at, *counts in counted.collect():
        languages[language][at] = np.array(counts)
        together[at] += counts
    if together and min(sum(together.values())) > 0:
        net.shift = best_cut(together)
        for language, own in sorted(languages.items()):
            if min(sum(own.values())) >= 10:
                net.thresholds[language] = float(1 / (1 + np.exp(net.shift - best_cut(own))))


def answers(net: Network, text: str = "text") -> Column:
    """The network's answer to a text column before calibration; higher is more toxic."""
    shared = SparkContext.getOrCreate().broadcast(net)

    def run(texts: pa.Array) -> pa.Array:
        words = WordFeatures()
        return pa.array([shared.value.answer(words.of(t)) for t in utf8(texts)], pa.float64())

    return F.arrow_udf(run, "double")(F.col(text))


def toxicity(net: Network, text: str = "text") -> Column:
    """Score from 0 to 1 for a text column, of the whole text however long it is.

    A text without words, or a null one, gets the score of no evidence. Equal texts get equal scores.
    """
    shared = SparkContext.getOrCreate().broadcast(net)

    def run(texts: pa.Array) -> pa.Array:
        words = WordFeatures()
        return pa.array([shared.value.score(words.of(t)) for t in utf8(texts)], pa.float64())

    return F.arrow_udf(run, "double")(F.col(text))


def threshold(net: Network, lang: str = "lang") -> Column:
    """The score from which a document counts as toxic in its language; 0.5 where too few labels were seen."""
    found = F.lit(0.5)
    for language, value in net.thresholds.items():
        found = F.when(F.coalesce(F.col(lang), F.lit("")) == language, value).otherwise(found)
    return found

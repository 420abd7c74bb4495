"""Document quality by weak supervision.

Simple rules look at statistics of a text and vote *good* (1), *bad* (-1) or
abstain (0). No labels are needed: expectation-maximisation over all documents
estimates how often each rule is right about good and about bad documents, and
from that the probability that a document is good. One strong defect can thus
outweigh several lukewarm good votes, and a noisy rule counts for little.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import covered, free_name, utf8, window_hashes

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stutters"]
WINDOW = 8  # words that make a repeated phrase

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Deleting these from UTF-8 leaves one byte for each code point inside a word.
NOT_CHARS = SPACES + bytes(range(0x80, 0xC0))


def measure(text: bytes) -> tuple[int, ...]:
    """The ``STATISTICS`` of one UTF-8 text; words are what stands between ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = stutters = 0
    if len(words) > 1:
        ids: dict[bytes, int] = defaultdict(count().__next__)
        coded = np.fromiter(map(ids.__getitem__, words), np.uint64, len(words))
        stutters = int((coded[1:] == coded[:-1]).sum())
        if len(ids) < len(words) and len(words) > WINDOW:
            phrases = window_hashes(coded, WINDOW)
            ordered = np.sort(phrases)
            again = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(again):
                repeats = int(covered(np.isin(phrases, again), WINDOW, len(words)).sum())
    return (
        len(words),
        len(text.translate(None, NOT_CHARS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
        stutters,
    )


def text_statistics(text: str) -> Column:
    """Struct of the ``STATISTICS`` of a text column; a null text has no words."""

    def run(texts: pa.Array) -> pa.Array:
        table = np.array([measure(t) for t in utf8(texts)], np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T], STATISTICS)

    return F.arrow_udf(run, ", ".join(f"{name} bigint" for name in STATISTICS))(F.col(text))


def votes(s: Column) -> dict[str, Column]:
    """Each rule's vote on a struct of statistics: -1 bad, 0 abstains, 1 good."""

    def ratio(part: str, whole: str) -> Column:
        return s[part] / F.greatest(s[whole], F.lit(1))

    def low_is_good(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value > bad, -1).otherwise(0)

    length = ratio("word_chars", "n_words")
    return {
        "few_symbols": low_is_good(ratio("n_symbols", "n_words"), 0.1, 0.3),
        "lower_case": low_is_good(ratio("n_capitals", "word_chars"), 0.15, 0.4),
        "new_lines": low_is_good(ratio("n_dup_lines", "n_lines"), 0.1, 0.5),
        "new_phrases": low_is_good(ratio("n_repeat_words", "n_words"), 0.1, 0.3),
        "no_stutter": low_is_good(ratio("n_stutters", "n_words"), 0.05, 0.2),
        "word_length": F.when(length.between(3, 9), 1).when(length.between(2.5, 12), 0).otherwise(-1),
        "has_length": F.when(s["n_words"] >= 50, 1).when(s["n_words"] >= 10, 0).otherwise(-1),
    }


@dataclass
class LabelModel:
    """What the rules are worth: the share of good documents, how often each rule's vote
    on a good document is *bad* (``false_alarm``), and how often on a bad one (``detection``)."""

    good: float
    false_alarm: np.ndarray
    detection: np.ndarray

    def evidence(self) -> np.ndarray:
        """Log of how much likelier a good document is than a bad one to get the vote: bad, none, good, by rule."""
        none = np.zeros_like(self.detection)
        return np.stack([np.log(self.false_alarm / self.detection), none, np.log((1 - self.false_alarm) / (1 - self.detection))], axis=1)

    def probability(self, cast: list[Column]) -> Column:
        """Posterior probability of *good*, given the columns with the rules' votes."""
        score = F.lit(float(np.log(self.good / (1 - self.good))))
        for vote, (bad, _, good) in zip(cast, self.evidence().tolist(), strict=True):
            score = score + F.when(vote < 0, bad).when(vote > 0, good).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


# A rule is written to be sure when it votes bad, so on good documents at most this share of its votes is bad.
# Without the bound, defects that never meet in one document would drift into the good class.
MOST_FALSE_ALARMS = 0.005
# Belief before any document is seen, and the number of documents that it weighs.
PRIOR_DETECTION, PRIOR_GOOD, PRIOR_WEIGHT = 0.3, 0.9, 20.0


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation.

    ``patterns`` has one row for each distinct combination of votes and
    ``counts`` the number of documents with it. An abstention says nothing
    about the document.
    """
    bad_vote, voted = (patterns < 0).astype(float), (patterns != 0).astype(float)
    n_rules = patterns.shape[1]
    model = LabelModel(PRIOR_GOOD, np.full(n_rules, MOST_FALSE_ALARMS), np.full(n_rules, PRIOR_DETECTION))
    for _ in range(rounds):
        bad, _, good = model.evidence().T
        score = np.log(model.good / (1 - model.good)) + bad_vote @ bad + (voted - bad_vote) @ good
        p_good = 1 / (1 + np.exp(-score))
        rates = []
        for weight, prior in ((counts * p_good, MOST_FALSE_ALARMS), (counts * (1 - p_good), PRIOR_DETECTION)):
            rates.append((weight @ bad_vote + PRIOR_WEIGHT * prior) / (weight @ voted + PRIOR_WEIGHT))
        share = float((counts @ p_good + PRIOR_GOOD * PRIOR_WEIGHT) / (counts.sum() + PRIOR_WEIGHT))
        false_alarm = np.minimum(rates[0], MOST_FALSE_ALARMS)
        done = abs(share - model.good) < 1e-9
        model = LabelModel(share, false_alarm, np.maximum(rates[1], 2 * false_alarm))
        if done:
            break
    return model


def learn_rules(measured: DataFrame, statistics: str) -> LabelModel:
    """Fit the label model over every row of ``measured``.

    Only the count of each combination of votes reaches the driver: at most
    3 to the power of the number of rules, whatever the number of documents.
    """
    rules = votes(F.col(statistics))
    seen = measured.groupBy(*[v.alias(f"vote_{k}") for k, v in rules.items()]).count().collect()
    patterns = np.array([row[:-1] for row in seen], int).reshape(-1, len(rules))
    return fit_label_model(patterns, np.array([row[-1] for row in seen], float))


def failed_base(s: Column) -> Column:
    """Too short to judge, or more than 30 % of the words in phrases that the text repeats."""
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


def verdict(statistics: Column, model: LabelModel, least: float = 0.5) -> Column:
    """Struct with ``base_failed``, ``kept`` and ``p_good`` for a column of statistics."""
    p = model.probability(list(votes(statistics).values()))
    failed = failed_base(statistics)
    return F.struct(failed.alias("base_failed"), (~failed & (p >= least)).alias("kept"), p.alias("p_good"))


def keep_good(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    A document without words never passes. Repeated rows are judged alike and
    all stay or go; an empty table gives an empty one.
    """
    name = free_name(docs, "statistics")
    measured = docs.withColumn(name, text_statistics(text))
    model = learn_rules(measured, name)
    return measured.where(verdict(F.col(name), model, least)["kept"]).drop(name)

"""Mix sources to target weights by entropy balancing.

Every document gets a rate, how often the mix should take it. Among all rates
that give each source its target number of words, and long documents the share
of words that they have in the corpus, entropy balancing picks the ones closest
to taking everything once. They are exponentials of a multiplier for the source
plus one for length, up to a cap, and the multipliers solve a convex problem in
as many unknowns. Newton's method finds them; each of its steps needs a few
sums for each source, which Spark aggregates over all documents.

Rates are then rounded to whole copies by a hash of the document, and small offsets for
each source make the words taken meet the target.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import free_name, settled

MAX_SOURCES = 100_000  # the driver and every task hold a table of the sources
LENGTH_PENALTY = 0.1  # lets the share of long documents give way where the cap leaves no room
# Offsets from rates that are tried to close the gap between words taken and a target, how often, and when it is closed.
OFFSETS = [0.0, *(sign * 2.0**-k for k in range(14) for sign in (1, -1))]
ROUNDINGS, CLOSE = 8, 0.001


def source_targets(sizes: dict[str | None, int], weights: list[float], most: float) -> dict[str | None, float]:
    """Target size of each source.

    Sources in code-point order, null last, get ``weights`` in turn and share
    the total size by them. A target stops at ``most`` times the source's size
    and the excess is shared again by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    size = np.array([sizes[s] for s in order], float)
    weight = np.resize(np.array(weights, float), len(order))
    full = np.zeros(len(order), bool)
    while True:
        target = np.where(full, most * size, 0.0)
        if not full.all():
            target += np.where(full, 0.0, weight * (size.sum() - target.sum()) / weight[~full].sum())
        over = ~full & (target > most * size)
        if not over.any():
            return dict(zip(order, target.tolist(), strict=True))
        full |= over


@dataclass
class Plan:
    """Rates and rounding for the documents of each source; sources are numbered by their place in ``names``."""

    names: list[str | None]
    size: np.ndarray
    target: np.ndarray
    cap: int
    tilt: np.ndarray = None
    slope: float = 0.0
    steps: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # largest size and offset, by source

    def number(self, sources: pa.Array) -> np.ndarray:
        return pc.index_in(sources, value_set=pa.array(self.names, pa.string())).to_numpy(zero_copy_only=False)

    def exponent(self, number: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self.tilt[number] + self.slope * length(size)

    def rate(self, number: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.exp(np.minimum(self.exponent(number, size), np.log(self.cap)))

    def moved(self, number: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Rates after the offsets that rounding has needed so far."""
        return self.rate(number, size) + sum(np.where(size <= most[number], offset[number], 0.0) for most, offset in self.steps)

    def copies(self, moved: np.ndarray, size: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Whole copies: rounded up if ``chance`` (0 to 1) is below the fraction; none of a document without words."""
        return np.where(size > 0, np.clip(np.floor(moved + 1 - chance), 0, self.cap), 0).astype(np.int64)


def length(size: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(size, 1)) - 6.0


def sums_by_source(light: DataFrame, plan: Plan, terms: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]) -> np.ndarray:
    """Sums of ``terms`` (of source number, size and chance) over the documents of each source.

    Every task adds up its own documents first, so a row for each source and task is shuffled.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            number = plan.number(batch.column(0))
            values = terms(number, *(c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]))
            total = total + np.stack([np.bincount(number, v, len(plan.names)) for v in values], axis=1)
        if np.ndim(total):
            own = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own].tolist(), pa.list_(pa.float64()))], ["number", "sums"])

    parts = light.mapInArrow(add, "number long, sums array<double>")
    rows = parts.select("number", F.posexplode("sums")).groupBy("number", "pos").agg(F.sum("col")).collect()
    table = np.zeros((len(plan.names), 1 + max((row[1] for row in rows), default=0)))
    for number, term, value in rows:
        table[number, term] = value
    return table


def solve_rates(light: DataFrame, plan: Plan, rounds: int = 40) -> None:
    """Find the multipliers of the sources (``tilt``) and of length (``slope``).

    Newton's method on the convex dual; a step that would raise the dual is
    halved. A source whose target is its cap, or nothing, is settled at once.
    """
    size, target, cap = plan.size, plan.target, plan.cap
    free = (target < cap * size * (1 - 1e-9)) & (target > 0)
    plan.tilt = np.where(free, np.log(np.maximum(target, 1e-9) / np.maximum(size, 1)), np.where(target > 0, 50.0, -50.0))
    if not free.any():
        return

    def state(tilt: np.ndarray, slope: float) -> tuple:
        at = replace(plan, tilt=tilt, slope=slope)

        def terms(number: np.ndarray, words: np.ndarray, chance: np.ndarray) -> list[np.ndarray]:
            z, exponent, rate = length(words), at.exponent(number, words), at.rate(number, words)
            below = rate < cap * (1 - 1e-12)
            cost = np.where(below, rate, cap * (1 + exponent - np.log(cap)))
            bend = np.where(below, rate * words, 0.0)
            return [cost * words, rate * words, bend, bend * z, bend * z * z, rate * words * z, words * z]

        cost, taken, bend, cross, square, taken_length, all_length = sums_by_source(light, at, terms)[free].T
        # Long documents should keep their share, at the size of the targets.
        wanted = all_length.sum() * target[free].sum() / size[free].sum()
        penalty = LENGTH_PENALTY * size[free].sum()
        dual = cost.sum() - target[free] @ tilt[free] - wanted * slope + penalty * slope**2 / 2
        return dual, taken - target[free], bend, cross, taken_length.sum() - wanted + penalty * slope, square.sum() + penalty

    tilt, slope = plan.tilt, 0.0
    dual, gap, bend, cross, length_gap, length_bend = state(tilt, slope)
    for _ in range(rounds):
        if np.abs(gap).max() <= 1e-6 * target.sum() and abs(length_gap) <= 1e-4 * target.sum():
            break
        # The sources' equations only meet in the one for length, so that one is solved first.
        own = np.maximum(bend, 1e-3 * target[free])
        step_slope = -(length_gap - (cross / own) @ gap) / max(length_bend - (cross / own) @ cross, 1e-9 * length_bend)
        step = np.zeros(len(tilt))
        step[free] = -(gap + cross * step_slope) / own
        # Shortened as a whole, for only then does it keep pointing downhill.
        scale = 2 / max(2, np.abs(step).max(), abs(step_slope))
        smallest = scale / 1000
        while (found := state(tilt + scale * step, slope + scale * step_slope))[0] > dual - 1e-12 * abs(dual) and scale > smallest:
            scale /= 4
        if found[0] >= dual:
            break  # as low as floating-point sums can tell
        tilt, slope = tilt + scale * step, slope + scale * step_slope
        dual, gap, bend, cross, length_gap, length_bend = found
    plan.tilt, plan.slope = tilt, slope


def solve_rounding(light: DataFrame, plan: Plan) -> None:
    """Make up for what rounding leaves of the targets, each time by documents that are no larger than the gap."""
    gap = np.full(len(plan.names), 2.0**62)
    for _ in range(ROUNDINGS):
        if (gap <= CLOSE * plan.target).all():
            break
        most = gap

        def terms(number: np.ndarray, words: np.ndarray, chance: np.ndarray) -> list[np.ndarray]:
            moved, small = plan.moved(number, words), words <= most[number]
            return [words * plan.copies(moved + o * small, words, chance) for o in OFFSETS]

        miss = np.abs(sums_by_source(light, plan, terms) - plan.target[:, None])
        best = miss.argmin(axis=1)
        gap = miss[np.arange(len(miss)), best]
        plan.steps.append((most, np.array(OFFSETS)[best]))
        if (gap == most).all():
            break


def with_copies(docs: DataFrame, size: str, source: str, key: list[str], weights: list[float], cap: int = 3) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``source_size``, ``target`` (both of the source), ``rate`` and ``copies`` (0 to ``cap``).

    ``size`` names a column with the number of words, null as 0. The hash of the
    ``key`` columns decides about rounding, so reruns agree and rows with equal
    keys get equal numbers of copies. A document without words has no copies.
    A null source is a source of its own. A column named ``mix`` is replaced.
    More than ``MAX_SOURCES`` sources are an error; group them first, such as
    small domains into one.
    """
    inputs = [
        F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        (F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / float(1 << 40)).alias("chance"),
    ]
    light = settled(docs.select(*inputs))
    rows = light.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    sizes = dict(sorted(map(tuple, rows), key=str))
    targets = source_targets(sizes, weights, cap)
    plan = Plan(list(sizes), np.array(list(sizes.values()), float), np.array([targets[n] for n in sizes]), cap)
    if rows:
        solve_rates(light, plan)
        solve_rounding(light, plan)

    def run(sources: pa.Array, sizes: pa.Array, chances: pa.Array) -> pa.Array:
        number, words, chance = plan.number(sources), *(a.to_numpy(zero_copy_only=False) for a in (sizes, chances))
        copies = plan.copies(plan.moved(number, words), words, chance)
        columns = [plan.size[number].astype(np.int64), plan.target[number], plan.rate(number, words), copies]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["source_size", "target", "rate", "copies"])

    return docs.withColumn("mix", F.arrow_udf(run, "source_size long, target double, rate double, copies long")(*inputs))


def n_words(text: str = "text") -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights: list[float], cap: int = 3) -> DataFrame:
    """The mix itself: every document as often as it has copies, with its columns unchanged."""
    size, row = free_name(docs, "size"), free_name(docs, "row")
    counted = docs.select(F.struct("*").alias(row), F.col("source").alias("source"), F.col("doc_id").alias("doc_id"), n_words().alias(size), F.xxhash64("text").alias("text_hash"))
    taken = with_copies(counted, size, "source", ["doc_id", "text_hash"], weights, cap)
    return taken.where("mix.copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))).select(f"{row}.*")

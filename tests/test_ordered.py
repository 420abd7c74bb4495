"""The ordered-scan toolkit against brute force on small made-up logs with tiny buckets."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logtally.operators import ordered


def _log(spark, seed, n_rows=300, keys=("a", "b", "c", None)):
    rnd = random.Random(seed)
    rows = []
    seqs = rnd.sample(range(1, 10_000), n_rows)
    for s in seqs:
        # Skewed keys: "a" takes most rows; values sometimes null.
        k = rnd.choices(keys, weights=[70, 20, 9, 1])[0]
        v = rnd.choice([None, 0, 1, 2, 3, 5, 8, 40])
        rows.append((s, k, v))
    rows += rnd.sample(rows, 20)  # exact repeats
    return spark.createDataFrame(rows, "seq long, k string, v long"), pd.DataFrame(rows, columns=["seq", "k", "v"])


@pytest.mark.parametrize("seed,rpb,by", [(1, 7, ()), (2, 3, ("k",)), (3, 1000, ("k",)), (4, 1, ()), (5, 13, ("k",))])
def test_rolling_matches_brute_force(spark, seed, rpb, by):
    sdf, pdf = _log(spark, seed)
    n = 4
    got = ordered.rolling(
        sdf, "seq", n, lambda w: {"s": F.sum("v").over(w.rowsBetween(-(n - 1), 0)), "c": F.count(F.lit(1)).over(w.rowsBetween(-(n - 1), 0))}, by=by, rows_per_bucket=rpb
    )
    got = {r["seq"]: (r["s"], r["c"]) for r in got.collect()}
    pdf = pdf.drop_duplicates(["seq"]).sort_values("seq")
    want = {}
    groups = pdf.groupby("k", dropna=False) if by else [(None, pdf)]
    for _, g in groups:
        vals = list(g["v"])
        for i, s in enumerate(g["seq"]):
            frame = vals[max(0, i - n + 1): i + 1]
            nn = [x for x in frame if x is not None and not pd.isna(x)]
            want[s] = (int(sum(nn)) if nn else None, len(frame))
    assert got == want


@pytest.mark.parametrize("seed,rpb,by,inclusive,forward", [
    (1, 5, (), True, True), (2, 3, ("k",), False, True), (3, 4, (), False, False), (4, 2, ("k",), True, False),
])
def test_carry_matches_brute_force(spark, seed, rpb, by, inclusive, forward):
    sdf, pdf = _log(spark, seed)
    sdf = sdf.dropDuplicates(["seq"])
    got = ordered.carry(sdf, "seq", F.col("v"), "c", by=by, inclusive=inclusive, forward=forward, rows_per_bucket=rpb)
    got = {r["seq"]: r["c"] for r in got.collect()}
    pdf = pdf.drop_duplicates(["seq"]).sort_values("seq")
    want = {}
    groups = pdf.groupby("k", dropna=False) if by else [(None, pdf)]
    for _, g in groups:
        vals = list(g["v"])
        seqs = list(g["seq"])
        for i, s in enumerate(seqs):
            rng = (range(i if inclusive else i - 1, -1, -1) if forward else range(i if inclusive else i + 1, len(vals)))
            found = None
            for j in rng:
                if vals[j] is not None and not pd.isna(vals[j]):
                    found = int(vals[j])
                    break
            want[s] = found
    assert got == want


@pytest.mark.parametrize("seed,rpb,by,inclusive", [(1, 5, (), True), (2, 3, ("k",), False), (3, 1, (), False)])
def test_running_sums_match_brute_force(spark, seed, rpb, by, inclusive):
    sdf, pdf = _log(spark, seed)
    sdf = sdf.dropDuplicates(["seq"])
    got = ordered.running_sums(sdf, "seq", {"t": F.coalesce("v", F.lit(0)), "n": F.lit(1)}, by=by, inclusive=inclusive, rows_per_bucket=rpb)
    got = {r["seq"]: (r["t"], r["n"]) for r in got.collect()}
    pdf = pdf.drop_duplicates(["seq"]).sort_values("seq")
    want = {}
    groups = pdf.groupby("k", dropna=False) if by else [(None, pdf)]
    for _, g in groups:
        t = n = 0
        for s, v in zip(g["seq"], g["v"]):
            v = 0 if v is None or pd.isna(v) else int(v)
            if inclusive:
                t, n = t + v, n + 1
                want[s] = (t, n)
            else:
                want[s] = (t, n)
                t, n = t + v, n + 1
    assert got == want


def test_previous_matches_brute_force(spark):
    sdf, pdf = _log(spark, 9)
    got = ordered.previous(sdf.where("k is not null"), "seq", ["v", "seq"], by=["k"], rows_per_bucket=4)
    got = {r["seq"]: (r["prev_v"], r["prev_seq"]) for r in got.collect()}
    pdf = pdf[pdf.k.notna()].drop_duplicates(["seq"]).sort_values("seq")
    want = {}
    for _, g in pdf.groupby("k"):
        prev = (None, None)
        for s, v in zip(g["seq"], g["v"]):
            want[s] = prev
            prev = (None if v is None or pd.isna(v) else int(v), int(s))
    assert got == want


@pytest.mark.parametrize("rpb", [3, 20, 1000])
def test_scans_of_a_log_cut_once_match_scans_that_cut_it(spark, rpb):
    sdf, _ = _log(spark, 7)

    def scan(log):
        before = ordered.previous(log, "seq", ["v"], by=["k"], rows_per_bucket=rpb)
        return ordered.running_sums(before, "seq", {"t": F.coalesce("prev_v", F.lit(0))}, by=["k"], rows_per_bucket=rpb)

    got = scan(ordered.cut(sdf, "seq", ["k"], rpb))
    assert got.columns == ["seq", "k", "v", "prev_v", "t"]
    assert sorted(map(str, got.collect())) == sorted(map(str, scan(sdf).collect()))
    last = [ordered.carry(log.dropDuplicates(["seq"]), "seq", F.col("v"), "c", by=["k"], rows_per_bucket=rpb) for log in (ordered.cut(sdf, "seq", ["k"], rpb), sdf)]
    assert sorted(map(str, last[0].collect())) == sorted(map(str, last[1].collect()))


@pytest.mark.parametrize("by", [(), ("k",)])
def test_buckets_are_even_however_seq_is_spread(spark, by):
    # A dense burst, a sparse stretch and one seq far away from all others; key "hot" holds most rows.
    seqs = [*range(20_000), *range(10**6, 10**9, 10**6), -(2**62)]
    rows = [(s, "hot" if i % 10 else f"k{i % 70}") for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "seq long, k string")
    sizes = ordered.assign_buckets(df, "seq", by, rows_per_bucket=1000).groupBy("_bucket").agg(F.count("*").alias("n"), F.min("seq"), F.max("seq"))
    sizes = sizes.orderBy("_bucket").collect()
    assert len(sizes) > 10
    assert max(r["n"] for r in sizes) <= 2000
    if not by:
        assert all(a["max(seq)"] < b["min(seq)"] for a, b in zip(sizes, sizes[1:]))

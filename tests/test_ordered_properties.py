"""Property tests: the ordered toolkit equals a sequential model for any log and any bucket size."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.operators import ordered

rows = st.lists(
    st.tuples(st.integers(1, 400), st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 50))),
    min_size=1,
    max_size=60,
    unique_by=lambda r: r[0],
)


def _model(pdf, n):
    out = {}
    for _, g in pdf.sort_values("seq").groupby("k"):
        vals = list(g["v"])
        total = 0
        last = None
        for i, s in enumerate(g["seq"]):
            frame = [x for x in vals[max(0, i - n + 1): i + 1] if x is not None and not pd.isna(x)]
            v = vals[i]
            if v is not None and not pd.isna(v):
                total += int(v)
                last = int(v)
            out[int(s)] = (int(sum(frame)) if frame else None, total, last)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, n=st.integers(1, 5), rpb=st.integers(1, 12))
def test_rolling_running_sums_and_carry_match_model(spark, data, n, rpb):
    df = spark.createDataFrame(data, "seq long, k string, v long")
    pdf = pd.DataFrame(data, columns=["seq", "k", "v"])
    roll = ordered.rolling(df, "seq", n, lambda w: {"s": F.sum("v").over(w.rowsBetween(-(n - 1), 0))}, by=["k"], rows_per_bucket=rpb)
    sums = ordered.running_sums(df, "seq", {"t": F.coalesce("v", F.lit(0))}, by=["k"], rows_per_bucket=rpb)
    last = ordered.carry(df, "seq", F.col("v"), "c", by=["k"], rows_per_bucket=rpb)
    got_r = {r["seq"]: r["s"] for r in roll.collect()}
    got_t = {r["seq"]: r["t"] for r in sums.collect()}
    got_c = {r["seq"]: r["c"] for r in last.collect()}
    want = _model(pdf, n)
    assert got_r == {s: w[0] for s, w in want.items()}
    assert got_t == {s: w[1] for s, w in want.items()}
    assert got_c == {s: w[2] for s, w in want.items()}

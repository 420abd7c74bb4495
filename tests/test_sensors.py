import os

import pytest
from compare import assert_same, duck_rows

from logtally.operators import sensors as sn
from logtally.plans import sensors as job
from logtally.sources import read_table

CASES = [
    ("rolling_mean", job.rolling_mean, job.ROLLING_MEAN_SQL, ["seq", "sender", "reading", "mean"]),
    ("rolling_mean_per_sender", job.rolling_mean_per_sender, job.ROLLING_MEAN_PER_SENDER_SQL, ["seq", "sender", "mean"]),
    ("threshold_alerts", job.threshold_alerts, job.THRESHOLD_ALERTS_SQL, ["seq", "sender", "mean"]),
    ("first_seen_senders", job.first_seen_senders, job.FIRST_SEEN_SENDERS_SQL, ["sender", "first_seq", "n_readings"]),
    ("admitted_senders", job.admitted_senders, job.ADMITTED_SENDERS_SQL, ["sender", "first_seq", "rank"]),
    ("alert_fan_out", job.alert_fan_out, job.ALERT_FAN_OUT_SQL, ["seq", "recipient", "mean"]),
    ("alerts_per_recipient", job.alerts_per_recipient, job.ALERTS_PER_RECIPIENT_SQL, ["recipient", "alerts", "first_seq", "last_seq"]),
    ("alert_episodes", job.alert_episodes, job.ALERT_EPISODES_SQL, ["first_seq", "last_seq", "readings", "peak_mean"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, sf, name, fn, sql, cols):
    d = os.path.join(data_root, sf)
    assert_same(fn(spark, d), d, sql, columns=cols)


@pytest.mark.parametrize("by,sql", [((), job.ROLLING_MEAN_SQL), (("sender",), job.ROLLING_MEAN_PER_SENDER_SQL)])
def test_rolling_mean_in_small_buckets(spark, data_root, by, sql):
    d = os.path.join(data_root, "odd")
    out = sn.rolling_mean(read_table(spark, d, "readings"), 10, by=by, rows_per_bucket=250)
    cols = ["seq", "sender", "reading", "mean"] if not by else ["seq", "sender", "mean"]
    assert_same(out.select(*cols), d, sql)


def test_hand_case(spark):
    # Made-up readings: n=3, threshold 19 gives 11 deliveries, 9 with cap 2.
    rows = [(1, "a", 30), (2, "b", 10), (3, "a", 0), (4, "c", 28), (5, "a", 0), (6, "b", 0), (7, "b", 0)]
    r = spark.createDataFrame(rows, "seq long, sender string, reading long")
    means = {x["seq"]: x["mean"] for x in sn.rolling_mean(r, 3, rows_per_bucket=2).collect()}
    assert means == {1: 30.0, 2: 20.0, 3: 20.0, 4: 19.0, 5: 28.0, 6: 28.0, 7: None}
    alerts = sn.threshold_alerts(r, 3, 19)
    reg = sn.first_seen(r, "sender")
    assert sn.fan_out_alerts(alerts, sn.admit_first(reg, "sender", 10)).count() == 11
    assert sn.fan_out_alerts(alerts, sn.admit_first(reg, "sender", 2)).count() == 9


def test_approx_distinct_senders_within_2_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    got = job.approx_distinct_senders(spark, d).first()["approx_senders"]
    exact = duck_rows(d, job.APPROX_DISTINCT_SENDERS_SQL)[0][0]
    assert abs(got - exact) <= 0.02 * exact


def test_alert_episodes_in_small_buckets(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = sn.alert_episodes(read_table(spark, d, "readings"), rows_per_bucket=300)
    assert_same(out, d, job.ALERT_EPISODES_SQL)

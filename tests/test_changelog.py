import os

import pytest
from compare import assert_same, duck_rows
from pyspark.sql import functions as F

from logtally.operators import changelog as cl
from logtally.plans import changelog as job
from logtally.sources import read_table

CASES = [
    ("keyed_log_ingest", job.keyed_log_ingest, job.KEYED_LOG_INGEST_SQL, ["seq", "key", "value", "partition", "offset", "ts"]),
    ("filter_above", job.filter_above, job.FILTER_ABOVE_SQL, ["seq", "key", "value", "partition", "offset"]),
    ("latest_by_key", job.latest_by_key, job.LATEST_BY_KEY_SQL, ["key", "value", "seq"]),
    ("mean_of_latest", job.mean_of_latest, job.MEAN_OF_LATEST_SQL, ["n_keys", "mean"]),
    ("next_offsets", job.next_offsets, job.NEXT_OFFSETS_SQL, ["partition", "next_offset"]),
    ("running_mean_of_latest", job.running_mean_of_latest, job.RUNNING_MEAN_OF_LATEST_SQL, ["seq", "n_keys", "mean"]),
    ("mean_changes", job.mean_changes, job.MEAN_CHANGES_SQL, ["seq", "mean"]),
    ("latest_value_merge", job.latest_value_merge, job.LATEST_VALUE_MERGE_SQL, ["key", "value", "seq"]),
    ("key_value_history", job.key_value_history, job.KEY_VALUE_HISTORY_SQL, ["key", "value", "from_seq", "to_seq", "records"]),
    ("watermark_delays", job.watermark_delays, job.WATERMARK_DELAYS_SQL, ["kept_permille", "delay_seconds", "late_records"]),
    ("keyed_log_checks", job.keyed_log_checks, job.KEYED_LOG_CHECKS_SQL, ["check", "n"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, sf, name, fn, sql, cols):
    d = os.path.join(data_root, sf)
    assert_same(fn(spark, d), d, sql, columns=cols)


@pytest.mark.parametrize("rpb", [300, 2000])
def test_running_mean_split_into_buckets(spark, data_root, rpb):
    # Small buckets force hot keys and the global order across many tasks.
    d = os.path.join(data_root, "odd")
    log = read_table(spark, d, "keyed_log")
    out = cl.mean_changes(log, rows_per_bucket=rpb)
    assert_same(out, d, job.MEAN_CHANGES_SQL)
    assert_same(cl.value_history(log, rows_per_bucket=rpb), d, job.KEY_VALUE_HISTORY_SQL)
    assert_same(cl.watermark_delays(log, rows_per_bucket=rpb), d, job.WATERMARK_DELAYS_SQL)


@pytest.mark.parametrize("rpb", [3, 1000])
def test_value_history_cuts_the_log_once_and_joins_no_periods(spark, monkeypatch, rpb):
    # Made-up log: a repeated record, a null key, a null value and a value that comes back.
    rows = [(1, "a", 5), (2, "a", 5), (2, "a", 5), (3, None, 5), (4, "a", None), (5, "a", 7), (6, "b", 0), (7, "a", 5), (8, "a", 5), (9, "a", 5)]
    log = spark.createDataFrame(rows, "seq long, key string, value int")
    cuts, by_range = [], type(log).repartitionByRange
    monkeypatch.setattr(type(log), "repartitionByRange", lambda df, *cols: cuts.append(cols) or by_range(df, *cols))
    history = cl.value_history(log, rows_per_bucket=rpb)
    assert {tuple(r) for r in history.collect()} == {("a", 5, 1, 5, 2), ("a", 7, 5, 7, 1), ("a", 5, 7, None, 3), ("b", 0, 6, None, 1)}
    assert len(cuts) == (rpb < len(rows))
    assert "SortMergeJoin" not in cl.value_history(log)._jdf.queryExecution().executedPlan().toString()
    assert cl.value_history(log.limit(0), rows_per_bucket=rpb).isEmpty()


def test_watermark_delays_of_millions_of_records(spark):
    """A thousand times the number of records does not fit 32 bits. Every 20th record is 10 seconds late."""
    log = spark.range(2_200_000).selectExpr("id as seq", "timestamp_seconds(id - if(id % 20 = 19, 11, 0)) as ts")
    assert sorted(map(tuple, cl.watermark_delays(log).collect())) == [(900, 0, 110_000), (990, 10, 0), (999, 10, 0), (1000, 10, 0)]


def test_publish_keeps_keys_together(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = job.keyed_log_publish(spark, d, n_partitions=3)
    assert out.columns == ["seq", "key", "value", "out_partition"]
    per_key = out.groupBy("key").agg(F.countDistinct("out_partition").alias("p")).where("p > 1").count()
    assert per_key == 0
    assert out.where("out_partition < 0 or out_partition > 2").count() == 0
    want = duck_rows(d, job.RECORDS_CTE + "select seq, key, value from valid")
    got = [tuple(r) for r in out.select("seq", "key", "value").collect()]
    assert sorted(got) == sorted(want)


def test_merge_is_order_free_and_replay_safe(spark, data_root):
    d = os.path.join(data_root, "odd")
    log = read_table(spark, d, "keyed_log")
    a = log.where("pmod(hash(seq), 2) = 0")
    b = log.where("pmod(hash(seq), 2) = 1")
    t1 = cl.merge_latest(cl.merge_latest(None, b), a)
    t2 = cl.merge_latest(cl.merge_latest(cl.merge_latest(None, a), b), b)
    assert sorted(map(tuple, t1.collect())) == sorted(map(tuple, t2.collect()))
    assert_same(t2, d, job.LATEST_BY_KEY_SQL)


def test_approx_distinct_keys_within_2_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    got = job.approx_distinct_keys(spark, d).first()["approx_keys"]
    exact = duck_rows(d, job.APPROX_DISTINCT_KEYS_SQL)[0][0]
    assert abs(got - exact) <= 0.02 * exact


def test_audit_finds_every_kind_of_fault(spark):
    """Made-up topics: one record forwarded right, and one each lost, repeated, changed, too low and unknown."""
    schema = "seq long, key string, value int"
    topic = spark.createDataFrame([(1, "a", 20), (2, "a", 20), (3, None, 20), (4, "a", 20), (5, "a", 15), (5, "a", 15), (6, "a", None), (7, "a", 16)], schema)
    forwarded = spark.createDataFrame([(1, "a", 20), (3, None, 20), (3, None, 20), (4, "b", 20), (5, "a", 15), (7, "a", 16), (7, "a", 17), (9, "a", 20)], schema)
    found = {r["seq"]: (r["expected"], r["found"], r["changed"]) for r in cl.forwarding_audit(topic, forwarded).collect()}
    assert found == {2: (1, 0, 0), 3: (1, 2, 0), 4: (1, 1, 1), 5: (0, 1, 0), 7: (1, 2, 1), 9: (0, 1, 1)}
    assert cl.forwarding_audit(topic, topic.where("value > 15").distinct()).count() == 0

import os

import pytest
from compare import assert_same

from logtally.operators import pubsub as ps
from logtally.plans import pubsub as job
from logtally.sources import read_table

CASES = [
    ("subscription_shards", job.subscription_shards, job.SUBSCRIPTION_SHARDS_SQL, ["seq", "topic", "subscriber", "key", "worker"]),
    ("subscribers_by_topic", job.subscribers_by_topic, job.SUBSCRIBERS_BY_TOPIC_SQL, ["topic", "subscribers"]),
    ("gate_release", job.gate_release, job.GATE_RELEASE_SQL, ["seq", "topic", "release_seq"]),
    ("deliveries", job.deliveries, job.DELIVERIES_SQL, ["pub_seq", "sub_seq", "topic", "subscriber", "value"]),
    ("dead_letters", job.dead_letters, job.DEAD_LETTERS_SQL, ["seq", "topic", "release_seq"]),
    ("dead_letters_per_worker", job.dead_letters_per_worker, job.DEAD_LETTERS_PER_WORKER_SQL, ["seq", "worker", "topic"]),
    ("held_publications", job.held_publications, job.HELD_PUBLICATIONS_SQL, ["seq", "topic", "value"]),
    ("deliveries_per_subscriber", job.deliveries_per_subscriber, job.DELIVERIES_PER_SUBSCRIBER_SQL, ["subscriber", "deliveries", "topics"]),
    ("message_log_ingest", job.message_log_ingest, job.MESSAGE_LOG_INGEST_SQL, ["log", "rows_read", "records", "min_seq", "max_seq"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, sf, name, fn, sql, cols):
    d = os.path.join(data_root, sf)
    assert_same(fn(spark, d), d, sql, columns=cols)


def test_release_and_counts_in_small_buckets(spark, data_root):
    d = os.path.join(data_root, "odd")
    released = ps.release_times(read_table(spark, d, "publications"), read_table(spark, d, "controls"), rows_per_bucket=60)
    assert_same(released.select("seq", "topic", "release_seq"), d, job.GATE_RELEASE_SQL)
    counts = ps.deliveries_per_subscriber(released, read_table(spark, d, "subscriptions"), rows_per_bucket=15)
    assert_same(counts, d, job.DELIVERIES_PER_SUBSCRIBER_SQL)


def test_hand_case(spark):
    # Made-up pub/sub session: subscribe, publish, gate on/off, a held publication.
    subs = spark.createDataFrame([(1, 0, "topic0", "s1"), (6, 3, "topic1", "s2"), (7, 4, "topic1", "s2")], "seq long, key int, topic string, subscriber string")
    pubs = spark.createDataFrame([(2, "topic0", "a"), (3, "topic1", "b"), (5, "topic1", "c"), (10, "topic0", "d")], "seq long, topic string, value string")
    ctl = spark.createDataFrame([(4, True), (8, False), (9, True)], "seq long, is_on boolean")
    rel = ps.release_times(pubs, ctl, rows_per_bucket=2)
    assert {r["seq"]: r["release_seq"] for r in rel.collect()} == {2: 2, 3: 3, 5: 8, 10: None}
    got = sorted((r["pub_seq"], r["sub_seq"]) for r in ps.deliveries(rel, subs).collect())
    assert got == [(2, 1), (5, 6), (5, 7)]
    assert [r["seq"] for r in ps.dead_letters(rel, subs).collect()] == [3]
    assert [r["seq"] for r in ps.held(rel).collect()] == [10]


def test_deliveries_of_a_topic_with_many_ranges_of_subscriptions(spark, data_root):
    d = os.path.join(data_root, "odd")
    released = ps.release_times(read_table(spark, d, "publications"), read_table(spark, d, "controls"))
    assert_same(ps.deliveries(released, read_table(spark, d, "subscriptions"), range_size=3, rows_per_bucket=40), d, job.DELIVERIES_SQL)

"""Streams equal their batch results across micro-batches, stops, restarts and redelivered copies."""

import datetime as dt
import os
import tempfile

import pytest
from compare import assert_same
from streams import boundaries, land_part, land_ranges, new_landing

from logtally.operators.dialog import HELP_TEXT, UNKNOWN_TEXT
from logtally.plans import changelog, dialog, occupancy, regions, sensors
from logtally.sources import read_table_stream
from logtally.streaming import bookings as sb
from logtally.streaming import daily
from logtally.streaming import dialog as sd
from logtally.streaming import members as sm
from logtally.streaming import occupancy as so
from logtally.streaming import pubsub as sp
from logtally.streaming import sensors as ss
from logtally.streaming import weather as sw
from logtally.streaming.common import start_updates


@pytest.fixture
def src(data_root):
    return os.path.join(data_root, "odd")


def _out():
    return tempfile.mkdtemp(prefix="stream-out-")


def test_booking_counts_resume_after_stop(spark, src):
    root = new_landing(src, ("cities_population", "cities_regions"))
    for i in range(3):
        land_part(src, root, "bookings", i, f"value % 3 = {i}" if i < 2 else "value % 3 = 2 or value is null")
    out = _out()
    sb.stream_booking_counts(spark, root, out, max_files_per_trigger=1)
    land_part(src, root, "bookings", 3, "value % 7 = 0")  # more bookings arrive after a stop
    got = sb.stream_booking_counts(spark, root, out, max_files_per_trigger=1)
    sql = regions.BOOKING_COUNTS_SQL.replace("from bookings b", "from (select * from bookings union all select * from bookings where value % 7 = 0) b")
    assert_same(got, src, sql, columns=["region", "window_start", "window_end", "bookings"])


def test_daily_bookings_follow_files_and_city_tables(spark, src):
    root, out = new_landing(src, ("cities_population",)), _out()
    table, columns = os.path.join(out, "output"), ["region", "day", "bookings"]
    # An earlier city file, made up for the test: many cities have no region yet.
    land_part(src, root, "cities_regions", 0, "region < 'M'")
    land_part(src, root, "bookings", 0, "value % 3 = 0")
    land_part(src, root, "bookings", 1, "value % 3 = 1")
    sql = regions.DAILY_REGION_BOOKINGS_SQL
    earlier = sql.replace("from bookings b", "from (select * from bookings where value % 3 in (0, 1)) b").replace("from cities_regions where", "from cities_regions where region < 'M' and")
    assert_same(daily.daily_region_bookings(spark, root, out, max_files_per_trigger=1), src, earlier, columns=columns)
    land_part(src, root, "cities_regions", 0, "true")
    land_part(src, root, "bookings", 2, "value % 3 = 2 or value is null")
    land_part(src, root, "bookings", 0, "value % 3 = 0")  # lands again under its name
    assert_same(daily.daily_region_bookings(spark, root, out), src, sql)
    n_written = spark.read.parquet(table).count()
    assert_same(daily.daily_region_bookings(spark, root, out), src, sql)
    assert spark.read.parquet(table).count() == n_written
    # With the earlier regions again, days disappear that have no bookings left.
    land_part(src, root, "cities_regions", 0, "region < 'M'")
    left = {tuple(row) for row in daily.daily_region_bookings(spark, root, out).collect()}
    assert left and all(region < "M" for region, _, _ in left)


def test_a_watermark_drops_late_bookings_only(spark, src):
    """A booking that lands after a file with much later ones is dropped with a watermark and counted without."""
    root = new_landing(src, ("cities_population", "cities_regions"))
    land_part(src, root, "bookings", 0, "timestamp >= timestamp '2026-03-10'")
    out = {kind: _out() for kind in ("1 hour", None)}
    for watermark, folder in out.items():
        sb.stream_booking_counts(spark, root, folder, watermark, max_files_per_trigger=1)
    land_part(src, root, "bookings", 1, "timestamp < timestamp '2026-03-09'")
    early = [sb.stream_booking_counts(spark, root, folder, watermark).where("window_end < '2026-03-09'").count() for watermark, folder in out.items()]
    assert early[0] == 0 < early[1]


def test_alerts_stream(spark, src):
    root = new_landing(src)
    cuts = boundaries(src, ("readings",), 4)
    out = _out()
    land_ranges(src, root, ("readings",), cuts, range(0, 3))
    ss.stream_alerts(spark, root, out_dir=out, max_files_per_trigger=1)
    land_ranges(src, root, ("readings",), cuts, range(3, 4))
    got = ss.stream_alerts(spark, root, out_dir=out, max_files_per_trigger=1)
    assert_same(got, src, sensors.ALERT_FAN_OUT_SQL, columns=["seq", "recipient", "mean"])


def test_recent_stats_stream(spark, src):
    root = new_landing(src)
    cuts = boundaries(src, ("telemetry",), 3)
    out = _out()
    land_ranges(src, root, ("telemetry",), cuts, range(0, 1))
    sw.stream_recent_stats(spark, root, out_dir=out, max_files_per_trigger=1)
    land_ranges(src, root, ("telemetry",), cuts, range(1, 3))
    got = sw.stream_recent_stats(spark, root, out_dir=out, max_files_per_trigger=1)
    assert_same(got, src, sw.RECENT_STATS_FINAL_SQL, columns=["city", "mean_temperature", "min_humidity", "max_humidity", "last_seq"])


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_new_members_stream(spark, src, order):
    root, cuts, out = new_landing(src), boundaries(src, ("chat",), 3), _out()
    for i in order:  # in the second run the latest registrations land first
        land_ranges(src, root, ("chat",), cuts, range(i, i + 1))
        got = sm.stream_new_members(spark, root, out, max_files_per_trigger=1)
    assert_same(got, src, sm.NEW_MEMBERS_SQL, columns=["name", "first_seq"])


def test_a_running_stream_takes_in_later_files(spark, src):
    root, cuts, out = new_landing(src), boundaries(src, ("chat",), 2), _out()
    land_ranges(src, root, ("chat",), cuts, range(0, 1))
    query = sm.start_new_members(read_table_stream(spark, root, "chat"), out)
    try:
        query.processAllAvailable()
        land_ranges(src, root, ("chat",), cuts, range(1, 2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(sm.members(spark, out), src, sm.NEW_MEMBERS_SQL)


def test_updates_hold_only_changed_groups(spark):
    """Made-up rows in two files: the second touches one of two groups, so only that one is emitted again."""
    folder = _out()
    spark.createDataFrame([("a",), ("b",)], "k string").coalesce(1).write.mode("append").parquet(folder)
    counts = spark.readStream.schema("k string").option("maxFilesPerTrigger", 1).parquet(folder).groupBy("k").count()
    query = start_updates(counts, "memory", options={"queryName": "changed_groups"})
    try:
        query.processAllAvailable()
        spark.createDataFrame([("a",)], "k string").write.mode("append").parquet(folder)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(map(tuple, spark.table("changed_groups").collect())) == [("a", 1), ("a", 2), ("b", 1)]


def test_occupancy_stream_with_late_rows(spark, src):
    root = new_landing(src)
    out = _out()
    land_part(src, root, "moves", 0, "round % 4 = 1")
    land_part(src, root, "moves", 1, "round % 4 = 3")
    so.stream_occupancy_totals(spark, root, out_dir=out, max_files_per_trigger=1)
    land_part(src, root, "moves", 2, "round % 2 = 0")  # late rows of earlier rounds
    land_part(src, root, "moves", 3, "round % 5 = 0")  # resent lines
    got = so.stream_occupancy_totals(spark, root, out_dir=out, max_files_per_trigger=1)
    assert_same(got, src, occupancy.OCCUPANCY_TOTALS_SQL, columns=["road_id", "round", "total"])


def test_deliveries_stream(spark, src):
    tables = ("subscriptions", "publications", "controls")
    root = new_landing(src)
    cuts = boundaries(src, tables, 4)
    out = _out()
    land_ranges(src, root, tables, cuts, range(0, 2))
    sp.stream_deliveries(spark, root, out, max_files_per_trigger=1)
    land_ranges(src, root, tables, cuts, range(2, 4))
    got = sp.stream_deliveries(spark, root, out, max_files_per_trigger=1)
    assert_same(got, src, sp.DELIVERIES_AND_DEAD_LETTERS_SQL, columns=["pub_seq", "sub_seq", "topic", "subscriber", "value"])


def test_answer_log_stream_matches_batch(spark, src):
    tables = ("chat", "telemetry")
    root = new_landing(src)
    cuts = boundaries(src, tables, 3)
    out = _out()
    land_ranges(src, root, tables, cuts, range(0, 2))
    sd.stream_answer_log(spark, root, out_dir=out, max_files_per_trigger=1)
    land_ranges(src, root, tables, cuts, range(2, 3))
    got = {tuple(r) for r in sd.stream_answer_log(spark, root, out_dir=out, max_files_per_trigger=1).collect()}
    want = {tuple(r) for r in dialog.answer_log(spark, src).collect()}
    assert got == want


def test_replies_and_state_read_each_message_once(spark, monkeypatch):
    # Made-up chat and weather messages: a repeated one, one without text and a nameless registration.
    said = [
        (1, 7, "Hi, my name is Ada!"), (2, 8, "Who did you talk to?"), (2, 8, "Who did you talk to?"), (3, 8, None), (4, 9, "Hi, my name is Ada"),
        (5, 9, "Hi, my name is ?"), (7, 9, "Have you ever talked to Ada?"), (8, None, "What is the average temperature in Milan?"),
    ]
    payload = '{"sensordatavalues": [{"value_type": "temperature", "value": "12.5"}]}'
    rows = [("chat", seq, chat_id, text, None, None) for seq, chat_id, text in said]
    rows += [("tel", 6, None, None, "/smartcity/Milan", payload), ("tel", 9, None, None, "/smartcity/Milan", None), ("chat", 10, 7, "/start", None, None)]
    plans, write = [], sd.write_batch

    def keep_plan(df, output, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, output, batch_id)

    monkeypatch.setattr(sd, "write_batch", keep_plan)
    out = _out()
    bot = sd.Bot(spark, out, 10)
    bot.process(spark.createDataFrame(rows, sd.MESSAGE_SCHEMA), 0)
    # Replies come from what was found in the messages, with no way back to their text.
    assert len(plans) == 1 and "InMemoryRelation" not in plans[0]
    replies = {r["seq"]: (r["chat_id"], r["intent"], r["reply"]) for r in sd.answers_so_far(spark, out).collect()}
    assert replies == {
        2: (8, "roster", "I talked to Ada."), 3: (8, "unknown", UNKNOWN_TEXT), 7: (9, "membership", "Yes, I talked to Ada."),
        8: (None, "temperature", "The average temperature in Milan is 12.5."), 10: (7, "help", HELP_TEXT),
    }
    assert [tuple(r) for r in bot.names.before(1).collect()] == [("Ada", 1)]
    assert [tuple(r) for r in bot.buffers.before(1).collect()] == [("Milan", "temperature", 6, 12.5)]


def test_messages_without_a_place_in_the_log_get_no_reply(spark):
    # Made-up messages that wait for the weather log.
    out = _out()
    sd.Bot(spark, out, 10).process(spark.createDataFrame([("chat", None, 7, "/start", None, None), ("chat", 1, 7, "/start", None, None)], sd.MESSAGE_SCHEMA), 0)
    assert [r["seq"] for r in sd.answers_so_far(spark, out).collect()] == [1]


def _drop_last_commit(out):
    """Made-up crash: the batch's outputs were written but Spark never recorded its commit."""
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_alerts_replayed_batch_is_written_once(spark, src):
    root = new_landing(src)
    cuts = boundaries(src, ("readings",), 4)
    out = _out()
    land_ranges(src, root, ("readings",), cuts, range(0, 2))
    before = sorted(map(tuple, ss.stream_alerts(spark, root, out_dir=out, max_files_per_trigger=1).collect()))
    _drop_last_commit(out)
    replayed = sorted(map(tuple, ss.stream_alerts(spark, root, out_dir=out, max_files_per_trigger=1).collect()))
    assert replayed == before
    land_ranges(src, root, ("readings",), cuts, range(2, 4))
    got = ss.stream_alerts(spark, root, out_dir=out, max_files_per_trigger=1)
    assert_same(got, src, sensors.ALERT_FAN_OUT_SQL, columns=["seq", "recipient", "mean"])


def test_redelivered_copies_are_set_aside(spark, src):
    root, cuts, out = new_landing(src), boundaries(src, ("readings",), 2), _out()
    land_ranges(src, root, ("readings",), cuts, range(0, 2))
    ss.stream_alerts(spark, root, out_dir=out, max_files_per_trigger=1)
    land_part(src, root, "readings", 9, "seq % 4 = 0")  # copies of readings already counted
    got = ss.stream_alerts(spark, root, out_dir=out, max_files_per_trigger=1)
    assert_same(got, src, sensors.ALERT_FAN_OUT_SQL, columns=["seq", "recipient", "mean"])
    stale = spark.read.parquet(os.path.join(out, "stale"))
    assert stale.count() > 0 and stale.where("seq % 4 <> 0").count() == 0


def _land_unevenly(src, root, parts, which):
    """Land each table in its own number of seq ranges; ``which`` picks the first or second half of the files."""
    for table, k in parts.items():
        half = range(0, (k + 1) // 2) if which == "first" else range((k + 1) // 2, k)
        land_ranges(src, root, (table,), boundaries(src, (table,), k) if k > 1 else [], half)


def test_deliveries_of_logs_that_arrive_at_different_speeds(spark, src):
    parts, root, out = {"subscriptions": 2, "publications": 3, "controls": 1}, new_landing(src), _out()
    _land_unevenly(src, root, parts, "first")
    sp.stream_deliveries(spark, root, out_dir=out, max_files_per_trigger=1)
    _land_unevenly(src, root, parts, "second")
    got = sp.stream_deliveries(spark, root, out_dir=out, max_files_per_trigger=1)
    assert_same(got, src, sp.DELIVERIES_AND_DEAD_LETTERS_SQL)
    got = sp.stream_deliveries(spark, root, out_dir=out, max_files_per_trigger=1, input_ended=True)  # what waited is written now
    assert_same(got, src, sp.DELIVERIES_AND_DEAD_LETTERS_SQL, columns=["pub_seq", "sub_seq", "topic", "subscriber", "value"])


def test_answers_from_logs_that_arrive_at_different_speeds(spark, src):
    parts, root, out = {"chat": 2, "telemetry": 3}, new_landing(src), _out()
    _land_unevenly(src, root, parts, "first")
    sd.stream_answer_log(spark, root, out_dir=out, max_files_per_trigger=1)
    _land_unevenly(src, root, parts, "second")
    got = sd.stream_answer_log(spark, root, out_dir=out, max_files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in dialog.answer_log(spark, src).collect()}


def test_files_of_a_crashed_attempt_do_not_count(spark):
    from logtally.streaming.common import VersionedState, read_output, write_batch

    rows, out = spark.range(10), _out()
    for folder in (f"{out}/output/batch_id=0", f"{out}/state/v{0:012d}"):  # a made-up crash before the commit
        rows.write.parquet(f"{folder}/attempt=crashed")
        os.remove(f"{folder}/attempt=crashed/_SUCCESS")
    state = VersionedState(spark, f"{out}/state", rows.schema)
    for _ in range(2):
        write_batch(rows, f"{out}/output", 0)
        state.write(0, rows)
    assert read_output(spark, f"{out}/output", rows.schema).count() == 10
    assert state.before(1).count() == 10


def test_publishing_twice_into_a_folder_publishes_once(spark, src):
    out = f"{_out()}/published"
    first = changelog.keyed_log_publish(spark, src, out).count()
    assert changelog.keyed_log_publish(spark, src, out).count() == first > 0

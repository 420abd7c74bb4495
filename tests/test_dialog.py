import os
import re

import pytest
from compare import assert_same, duck_rows

from logtally.operators import dialog as dl
from logtally.plans import dialog as job
from logtally.sources import read_table

CASES = [
    ("unanswered_messages", job.unanswered_messages, job.UNANSWERED_MESSAGES_SQL, ["plain", "messages", "no_data", "chats", "meant"]),
    ("message_intents", job.message_intents, job.MESSAGE_INTENTS_SQL, ["seq", "chat_id", "intent", "city", "name"]),
    ("registered_names", job.registered_names, job.REGISTERED_NAMES_SQL, ["name", "first_seq", "n_registrations"]),
    ("seen_before", job.seen_before, job.SEEN_BEFORE_SQL, ["seq", "chat_id", "name", "seen"]),
    ("seen_before_literal", job.seen_before_literal, job.SEEN_BEFORE_LITERAL_SQL, ["seq", "chat_id", "name", "seen"]),
    ("roster_as_of", job.roster_as_of, job.ROSTER_AS_OF_SQL, ["seq", "chat_id", "names"]),
    ("stats_as_of", job.stats_as_of, job.STATS_AS_OF_SQL,
     ["seq", "chat_id", "intent", "city", "mean_temperature", "min_humidity", "max_humidity"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, sf, name, fn, sql, cols):
    d = os.path.join(data_root, sf)
    assert_same(fn(spark, d), d, sql, columns=cols)


def test_roster_with_small_slices_and_buckets(spark, data_root):
    d = os.path.join(data_root, "odd")
    intents = dl.message_intents(read_table(spark, d, "chat"))
    assert_same(dl.roster_as_of(intents, chunk=3, rows_per_bucket=7), d, job.ROSTER_AS_OF_SQL)


def _num(s):
    return float(s)


def test_answer_log_states_the_answers(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {r["seq"]: r for r in job.answer_log(spark, d).collect()}
    intents = duck_rows(d, job.MESSAGE_INTENTS_SQL)
    want_seqs = {r[0] for r in intents if r[2] != "register"}
    assert set(got) == want_seqs
    assert all(r["reply"] for r in got.values())
    stats = {r[0]: r for r in duck_rows(d, job.STATS_AS_OF_SQL)}
    for seq, (_, _, intent, _, mean, lo, hi) in stats.items():
        reply = got[seq]["reply"]
        assert not re.search(r"\d\.0\b", reply)
        nums = [_num(x) for x in re.findall(r"-?\d+(?:\.\d+)?(?:E-?\d+)?", reply)]
        if intent == "temperature" and mean is not None:
            assert any(abs(x - mean) < 1e-9 for x in nums), reply
        if intent == "humidity" and hi is not None:
            assert any(abs(x - hi) < 1e-9 for x in nums) and any(abs(x - lo) < 1e-9 for x in nums), reply
    rosters = {r[0]: r[2] for r in duck_rows(d, job.ROSTER_AS_OF_SQL)}
    for seq, names in rosters.items():
        reply = got[seq]["reply"]
        if len(names) == 0:
            assert "anyone" in reply
        elif len(names) >= 3:
            assert reply.endswith(", and " + names[-1] + ".")
    seen = {r[0]: r[3] for r in duck_rows(d, job.SEEN_BEFORE_SQL)}
    for seq, s in seen.items():
        assert got[seq]["reply"].startswith("Yes" if s else "No")


def test_hand_case(spark):
    # Made-up dialogue: chat interleaved with weather for one city.
    chat = spark.createDataFrame(
        [
            (1, 7, "What is the average temperature in Milan?"), (2, 7, "Who did you talk to?"), (3, 7, "Hi, my name is Ada!"),
            (4, 8, "Have you ever talked to Ada?"), (5, 8, "Have you ever talked to Cy?"), (6, 8, "Hi, my name is Cy"),
            (7, 9, "Hi, my name is Bo"), (8, 9, "Hi, my name is Cy"), (9, 9, "Who did you talk to?"),
            (25, 7, "What is the average temperature in Milan?"), (62, 7, "/start"), (63, 7, "who did you talk to?"), (64, 7, None),
        ],
        "seq long, chat_id long, content string",
    )
    intents = dl.message_intents(chat)
    seen = {r["seq"]: r["seen"] for r in dl.seen_before(intents).collect()}
    assert seen == {4: True, 5: False}
    lit = {r["seq"]: (r["name"], r["seen"]) for r in dl.seen_before_literal(intents).collect()}
    assert lit == {4: ("Ada", False), 5: ("Cy", False)}
    rost = {r["seq"]: r["names"] for r in dl.roster_as_of(intents, chunk=2).collect()}
    assert rost == {2: [], 9: ["Ada", "Cy", "Bo"]}
    metrics = spark.createDataFrame([(10, "milan", 10.0, 40.0), (20, "milan", 20.0, 50.0)], "seq long, city string, temperature double, humidity double")
    replies = {r["seq"]: r["reply"] for r in dl.answer_log(intents, metrics).collect()}
    assert "15" in replies[25] and "15.0" not in replies[25]
    assert "no temperature data" in replies[1]
    assert replies[9] == "I talked to Ada, Cy, and Bo."
    assert replies[63] == dl.UNKNOWN_TEXT and replies[64] == dl.UNKNOWN_TEXT and replies[62] == dl.HELP_TEXT

"""A weather chat bot answered over whole logs: intents, name registry and as-of answers.

Chat and weather messages share one arrival order (``seq``); every answer
uses only what arrived before the question. A message is one distinct seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import text
from logtally.operators import ordered
from logtally.operators import weather as wx
from logtally.operators.regions import composed

# Names of one roster slice; a roster answer is assembled from whole slices.
ROSTER_CHUNK = 512


def message_intents(chat: DataFrame) -> DataFrame:
    """Each message (one per seq) with its intent and the city or name it mentions."""
    msgs = chat.dropDuplicates(["seq"])
    labelled = msgs.select("seq", "chat_id", "content", text.intent(F.col("content")).alias("intent"))
    named = F.col("intent").isin("register", "membership")
    return labelled.select(
        "seq",
        "chat_id",
        "intent",
        text.asked_city(F.col("content"), F.col("intent")).alias("city"),
        F.when(named, text.extract_name(F.col("content"))).alias("name"),
        "content",
    )


def registered_names(intents: DataFrame) -> DataFrame:
    """Distinct registered names with their first seq and number of registrations."""
    reg = intents.where((F.col("intent") == "register") & F.col("name").isNotNull())
    return reg.groupBy("name").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_registrations"))


def seen_before(intents: DataFrame) -> DataFrame:
    """Per membership question: whether that name registered (from any chat) before it.

    Only each name's first registration matters, so the registry reduces to
    one row per name before the join.
    """
    first = registered_names(intents).select("name", "first_seq")
    q = intents.where(F.col("intent") == "membership").select("seq", "chat_id", "name")
    joined = q.join(first, "name", "left")
    seen = F.coalesce(F.col("first_seq") < F.col("seq"), F.lit(False))
    return joined.select("seq", "chat_id", "name", seen.alias("seen"))


def seen_before_literal(intents: DataFrame) -> DataFrame:
    """Membership answers with literal names: registration keeps punctuation, lookup drops the last character."""
    reg = intents.where(F.col("intent") == "register").groupBy(text.last_word(F.col("content")).alias("name")).agg(
        F.min("seq").alias("first_seq")
    )
    q = intents.where(F.col("intent") == "membership").select("seq", "chat_id", text.literal_lookup_name(F.col("content")).alias("name"))
    joined = q.join(reg, "name", "left")
    return joined.select("seq", "chat_id", "name", F.coalesce(F.col("first_seq") < F.col("seq"), F.lit(False)).alias("seen"))


def roster_as_of(intents: DataFrame, chunk: int = ROSTER_CHUNK, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Per roster question: the names registered before it, in first-registration order.

    Names are ranked by first registration and grouped into slices of
    ``chunk`` names held as arrays. A question that follows K registrations
    takes the first ceil(K / chunk) slices (the last one cut short) and
    concatenates them, so the join produces one row per question and slice
    rather than one per question and name. K comes from a running count
    over registrations and questions in seq order.
    """
    registry = ordered.materialize(registered_names(intents).select("name", "first_seq"))
    ranked = ordered.running_sums(registry, "first_seq", {"rank": F.lit(1)}, rows_per_bucket=rows_per_bucket)
    slices = (
        ranked.groupBy(F.call_function("div", F.col("rank") - 1, F.lit(chunk).cast("long")).alias("slice"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", "name"))).alias("entries"))
        .select("slice", F.transform("entries", lambda e: e.getField("name")).alias("names"))
    )
    questions = intents.where(F.col("intent") == "roster").select("seq", "chat_id")
    events = registry.select(F.col("first_seq").alias("at"), F.lit(1).alias("_reg"), F.lit(None).cast("long").alias("chat_id")).unionByName(
        questions.select(F.col("seq").alias("at"), F.lit(0).alias("_reg"), "chat_id")
    )
    counted = ordered.running_sums(events, "at", {"K": F.col("_reg")}, inclusive=False, rows_per_bucket=rows_per_bucket)
    q = counted.where(F.col("_reg") == 0).select(F.col("at").alias("seq"), "chat_id", "K")
    parts = q.where(F.col("K") > 0).select(
        "seq", "chat_id", "K", F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("div", F.col("K") - 1, F.lit(chunk).cast("long")))).alias("slice")
    )
    parts = parts.join(slices, "slice").select(
        "seq", "chat_id", "slice", F.slice("names", 1, F.least(F.lit(chunk).cast("long"), F.col("K") - F.col("slice") * chunk).cast("int")).alias("part")
    )
    some = parts.groupBy("seq", "chat_id").agg(F.sort_array(F.collect_list(F.struct("slice", "part"))).alias("ps"))
    some = some.select("seq", "chat_id", F.flatten(F.transform("ps", lambda p: p.getField("part"))).alias("names"))
    none = q.where(F.col("K") == 0).select("seq", "chat_id", F.array().cast("array<string>").alias("names"))
    return some.unionByName(none)


def stats_as_of(intents: DataFrame, metrics_df: DataFrame, n: int = 10, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Per weather question: its city's statistics over the last ``n`` values before it, or nulls.

    The question's city matches a weather city ignoring case. Each weather
    value row carries the statistics of its last ``n`` values; a question
    takes those of the latest value row before it, carried forward per
    (city, metric) in seq order.
    """
    values = ordered.materialize(wx.metric_values(metrics_df).withColumn("_city", F.lower("city")))
    stats = ordered.materialize(wx.recent_stats(values, n, rows_per_bucket)).select(
        "seq", "_city", "metric", F.struct("mean", "lo", "hi").alias("s"), F.lit(None).cast("long").alias("chat_id"), F.lit(None).cast("string").alias("city")
    )
    q = intents.where(F.col("intent").isin("temperature", "humidity"))
    asks = q.select(
        "seq",
        F.lower("city").alias("_city"),
        F.when(F.col("intent") == "temperature", F.lit("temperature")).otherwise(F.lit("humidity")).alias("metric"),
        F.lit(None).cast(stats.schema["s"].dataType).alias("s"),
        "chat_id",
        "city",
    )
    both = stats.withColumn("_q", F.lit(False)).unionByName(asks.withColumn("_q", F.lit(True)))
    carried = ordered.carry(both, "seq", F.col("s"), "_asof", by=["_city", "metric"], inclusive=False, rows_per_bucket=rows_per_bucket)
    a = carried.where(F.col("_q"))
    is_t = F.col("metric") == "temperature"
    return a.select(
        "seq",
        "chat_id",
        F.col("metric").alias("intent"),
        "city",
        F.when(is_t, F.col("_asof.mean")).alias("mean_temperature"),
        F.when(~is_t, F.col("_asof.lo")).alias("min_humidity"),
        F.when(~is_t, F.col("_asof.hi")).alias("max_humidity"),
    )


def unanswered_messages(intents: DataFrame, metrics_df: DataFrame, n: int = 10) -> DataFrame:
    """Messages that get no useful answer, grouped by their plain form, with what was probably meant.

    Unanswered are messages that no rule understands and weather questions for
    which there is no data yet. The plain form leaves out case, spaces and
    punctuation, so a misspelt question meets the right ones of the whole log:
    ``meant`` is the intent of the first that was understood.
    """
    asked = stats_as_of(intents, metrics_df, n).where("mean_temperature is null and min_humidity is null").select("seq", F.lit(True).alias("no_data"))
    known = intents.where("content is not null").join(asked, "seq", "left").withColumn("no_data", F.coalesce("no_data", F.lit(False)))
    unknown = F.col("intent") == "unknown"
    lost = unknown | F.col("no_data")
    grouped = known.groupBy(composed(F.translate(F.lower("content"), " ?!.,", "")).alias("plain")).agg(
        F.count_if(lost).alias("messages"),
        F.count_if("no_data").alias("no_data"),
        F.count_distinct(F.when(lost, F.col("chat_id"))).alias("chats"),
        F.min_by("intent", F.when(~unknown, F.col("seq"))).alias("meant"),
    )
    return grouped.where("messages > 0")


def render_weather_reply(stats: DataFrame) -> DataFrame:
    """Reply text for weather questions from :func:`stats_as_of` rows, or a no-data reply."""
    is_t = F.col("intent") == "temperature"
    no_data = F.concat(F.lit("I have no "), F.col("intent"), F.lit(" data for "), F.col("city"), F.lit(" yet."))
    temp_text = F.concat(F.lit("The average temperature in "), F.col("city"), F.lit(" is "), text.format_number(F.col("mean_temperature")), F.lit("."))
    hum_text = F.concat(
        F.lit("In "), F.col("city"), F.lit(" the maximum humidity is "), text.format_number(F.col("max_humidity")),
        F.lit(" and the minimum is "), text.format_number(F.col("min_humidity")), F.lit("."),
    )
    reply = (
        F.when(is_t & F.col("mean_temperature").isNotNull(), temp_text)
        .when(~is_t & F.col("max_humidity").isNotNull(), hum_text)
        .otherwise(no_data)
    )
    return stats.select("seq", "chat_id", "intent", reply.alias("reply"))


def render_roster_reply(rosters: DataFrame) -> DataFrame:
    """Reply text for roster questions: nobody, 'A', 'A and B' or 'A, B, and C'."""
    reply = F.when(F.size("names") == 0, F.lit("I have not talked to anyone yet.")).otherwise(
        F.concat(F.lit("I talked to "), text.join_names(F.col("names")), F.lit("."))
    )
    return rosters.select("seq", "chat_id", F.lit("roster").alias("intent"), reply.alias("reply"))


def render_membership_reply(answers: DataFrame) -> DataFrame:
    """Reply text for membership questions: yes or no, naming the person."""
    who = F.coalesce("name", F.lit("them"))
    reply = F.when(F.col("seen"), F.concat(F.lit("Yes, I talked to "), who, F.lit("."))).otherwise(
        F.concat(F.lit("No, I never talked to "), who, F.lit("."))
    )
    return answers.select("seq", "chat_id", F.lit("membership").alias("intent"), reply.alias("reply"))


HELP_TEXT = "Ask me for the average temperature or the humidity range of a city, tell me your name, or ask who I talked to."
UNKNOWN_TEXT = "Sorry, I did not understand that."


def answer_log(intents: DataFrame, metrics_df: DataFrame, n: int = 10, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """A reply to every message except registrations, from the state at its arrival.

    The answers of each kind come from their own distributed job and are
    brought together with a union; replies are rendered with column functions.
    The chat intents feed four branches, so they are materialized once.
    """
    intents = ordered.materialize(intents)
    weather = render_weather_reply(stats_as_of(intents, metrics_df, n, rows_per_bucket))
    roster = render_roster_reply(roster_as_of(intents, rows_per_bucket=rows_per_bucket))
    member = render_membership_reply(seen_before(intents))
    fixed = intents.where(F.col("intent").isin("help", "unknown")).select(
        "seq", "chat_id", "intent", F.when(F.col("intent") == "help", F.lit(HELP_TEXT)).otherwise(F.lit(UNKNOWN_TEXT)).alias("reply")
    )
    return weather.unionByName(roster).unionByName(member).unionByName(fixed)

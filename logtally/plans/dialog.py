"""Batch jobs over the chat log (and the weather log it answers from).

Each job takes a session and the folder holding the landed tables. The
``*_SQL`` constants state the same results in plain SQL over views named
like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.functions import text
from logtally.operators import dialog as dl
from logtally.operators import weather as wx
from logtally.operators.ordered import materialize
from logtally.plans.weather import MESSAGES_CTE
from logtally.session import scratch_path
from logtally.sources import read_table, write_table

_T = len(text.TEMPERATURE_PREFIX)
_H = len(text.HUMIDITY_PREFIX)

# Chat messages with intent, city and name, as CTEs to append after a WITH list.
INTENTS_BODY = f"""
chat_msgs as (select distinct seq, chat_id, content from chat),
labelled as (
  select seq, chat_id, content,
    case
      when starts_with(content, '{text.TEMPERATURE_PREFIX}') and ends_with(content, '?') and length(content) > {_T + 1} then 'temperature'
      when starts_with(content, '{text.HUMIDITY_PREFIX}') and ends_with(content, '?') and length(content) > {_H + 1} then 'humidity'
      when contains(content, '{text.REGISTER_MARK}') then 'register'
      when content = '{text.ROSTER_QUESTION}' then 'roster'
      when contains(content, '{text.MEMBERSHIP_MARK}') then 'membership'
      when contains(content, '{text.HELP_MARK}') then 'help'
      else 'unknown'
    end as intent
  from chat_msgs
),
intents as (
  select seq, chat_id, intent, content,
    case when intent = 'temperature' then substring(content, {_T + 1}, length(content) - {_T + 1})
         when intent = 'humidity' then substring(content, {_H + 1}, length(content) - {_H + 1}) end as city,
    case when intent in ('register', 'membership')
         then nullif(regexp_replace(regexp_extract(content, '[^ ]*$'), '[.!?]+$', ''), '') end as name
  from labelled
),
registry as (select name, min(seq) as first_seq, count(*) as n from intents where intent = 'register' and name is not null group by name)
"""

INTENTS_CTE = "with " + INTENTS_BODY


def _intents(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.message_intents(read_table(spark, data_dir, "chat"))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(wx.read_metrics(read_table(spark, data_dir, "telemetry")))


def message_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chat message's intent and the city or name it mentions."""
    return _intents(spark, data_dir).select("seq", "chat_id", "intent", "city", "name")


MESSAGE_INTENTS_SQL = INTENTS_CTE + "select seq, chat_id, intent, city, name from intents"


def registered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names given to the bot with their first seq and number of registrations."""
    return dl.registered_names(_intents(spark, data_dir))


REGISTERED_NAMES_SQL = INTENTS_CTE + "select name, first_seq, n as n_registrations from registry"


def seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per membership question: whether that name registered before it."""
    return dl.seen_before(_intents(spark, data_dir))


SEEN_BEFORE_SQL = INTENTS_CTE + """
select q.seq, q.chat_id, q.name,
  exists (select 1 from intents r where r.intent = 'register' and r.name = q.name and r.seq < q.seq) as seen
from intents q where q.intent = 'membership'
"""


def seen_before_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership answers with literal names (registration keeps punctuation, lookup drops a character)."""
    return dl.seen_before_literal(_intents(spark, data_dir))


SEEN_BEFORE_LITERAL_SQL = INTENTS_CTE + """, looked as (
  select seq, chat_id, regexp_extract(content, '[^ ]*$') as w from intents where intent = 'membership'
)
select q.seq, q.chat_id, case when length(q.w) <= 1 then '' else substring(q.w, 1, length(q.w) - 1) end as name,
  exists (
    select 1 from intents r
    where r.intent = 'register' and regexp_extract(r.content, '[^ ]*$') = (case when length(q.w) <= 1 then '' else substring(q.w, 1, length(q.w) - 1) end)
      and r.seq < q.seq
  ) as seen
from looked q
"""


def roster_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster question: the names registered before it, in first-registration order."""
    return dl.roster_as_of(_intents(spark, data_dir))


ROSTER_AS_OF_SQL = INTENTS_CTE + """
select q.seq, q.chat_id,
  coalesce((select list(r.name order by r.first_seq) from registry r where r.first_seq < q.seq), []::varchar[]) as names
from intents q where q.intent = 'roster'
"""


def stats_as_of(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per weather question: the asked city's recent statistics as they stood at its arrival."""
    return dl.stats_as_of(_intents(spark, data_dir), _metrics(spark, data_dir), n)


STATS_AS_OF_SQL = (
    MESSAGES_CTE
    + ", "
    + INTENTS_BODY
    + """, vals as (
  select lower(city) as lc, 'temperature' as metric, seq, temperature as value from metrics where temperature is not null
  union all
  select lower(city), 'humidity', seq, humidity from metrics where humidity is not null
),
asks as (select seq, chat_id, intent, city from intents where intent in ('temperature', 'humidity')),
framed as (
  select a.seq, v.value
  from asks a join vals v on v.lc = lower(a.city) and v.metric = a.intent and v.seq < a.seq
  qualify row_number() over (partition by a.seq order by v.seq desc) <= 10
),
agg as (select seq, avg(value) as m, min(value) as lo, max(value) as hi from framed group by seq)
select a.seq, a.chat_id, a.intent, a.city,
  case when a.intent = 'temperature' then g.m end as mean_temperature,
  case when a.intent = 'humidity' then g.lo end as min_humidity,
  case when a.intent = 'humidity' then g.hi end as max_humidity
from asks a left join agg g on g.seq = a.seq
"""
)


def answer_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reply to every chat message that expects one; write the replies table and return it."""
    out_dir = out_dir or scratch_path(spark, "replies")
    replies = dl.answer_log(_intents(spark, data_dir), _metrics(spark, data_dir))
    write_table(replies, out_dir)
    return spark.read.parquet(out_dir)


def unanswered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the bot fails to answer, how often, and what was probably meant."""
    return dl.unanswered_messages(_intents(spark, data_dir), _metrics(spark, data_dir))


UNANSWERED_MESSAGES_SQL = (
    "with stats as ("
    + STATS_AS_OF_SQL
    + "), "
    + INTENTS_BODY
    + """, forms as (
  select i.*, translate(nfc_normalize(lower(content)), ' ?!.,', '') as plain,
    coalesce(s.seq is not null and s.mean_temperature is null and s.min_humidity is null, false) as lacks
  from intents i left join stats s on s.seq = i.seq where content is not null
)
select plain, count(*) filter (intent = 'unknown' or lacks) as messages, count(*) filter (lacks) as no_data,
  count(distinct chat_id) filter (intent = 'unknown' or lacks) as chats, arg_min(intent, seq) filter (intent <> 'unknown') as meant
from forms group by plain having messages > 0
"""
)

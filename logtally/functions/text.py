"""Chat message rules: intent, the city or name a message mentions, and reply wording."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bot's fixed question wordings, tried in this order (case and spaces matter).
TEMPERATURE_PREFIX = "What is the average temperature in "
HUMIDITY_PREFIX = "What are the maximum and minimum humidity values in "
REGISTER_MARK = "Hi, my name is"
ROSTER_QUESTION = "Who did you talk to?"
MEMBERSHIP_MARK = "Have you ever talked to"
HELP_MARK = "/start"


def _framed(content: Column, prefix: str) -> Column:
    """True when content is exactly prefix + X + '?' with a non-empty X."""
    return content.startswith(prefix) & content.endswith("?") & (F.length(content) > F.lit(len(prefix) + 1))


def _inner(content: Column, prefix: str) -> Column:
    """X of content = prefix + X + '?'."""
    start = len(prefix) + 1
    return F.substring(content, F.lit(start), F.length(content) - F.lit(start))


def intent(content: Column) -> Column:
    """The first matching rule: temperature, humidity, register, roster, membership, help, else unknown."""
    return (
        F.when(_framed(content, TEMPERATURE_PREFIX), F.lit("temperature"))
        .when(_framed(content, HUMIDITY_PREFIX), F.lit("humidity"))
        .when(content.contains(REGISTER_MARK), F.lit("register"))
        .when(content == F.lit(ROSTER_QUESTION), F.lit("roster"))
        .when(content.contains(MEMBERSHIP_MARK), F.lit("membership"))
        .when(content.contains(HELP_MARK), F.lit("help"))
        .otherwise(F.lit("unknown"))
    )


def asked_city(content: Column, intent_col: Column) -> Column:
    """The city X of a temperature or humidity question, else null."""
    return (
        F.when(intent_col == "temperature", _inner(content, TEMPERATURE_PREFIX))
        .when(intent_col == "humidity", _inner(content, HUMIDITY_PREFIX))
        .otherwise(F.lit(None).cast("string"))
    )


def last_word(content: Column) -> Column:
    """Text after the last space (the whole text when there is none)."""
    return F.substring_index(content, " ", -1)


def extract_name(content: Column) -> Column:
    """The name of a register or membership message.

    The last word with trailing '.', '!' and '?' removed; null if nothing is left.
    """
    cleaned = F.regexp_replace(last_word(content), r"[.!?]+\z", "")
    return F.when(F.length(cleaned) > 0, cleaned)


def literal_lookup_name(content: Column) -> Column:
    """The bot's literal lookup: the last word minus its last character (empty for one character or none)."""
    word = last_word(content)
    return F.when(F.length(word) <= 1, F.lit("")).otherwise(F.substring(word, F.lit(1), F.length(word) - 1))


def format_number(value: Column) -> Column:
    """A double as text without a trailing '.0' (7.0 prints as 7)."""
    return F.regexp_replace(value.cast("string"), r"\.0$", "")


def join_names(names: Column) -> Column:
    """'A', 'A and B' or 'A, B, and C' for one, two or more names."""
    n = F.size(names)
    head = F.array_join(F.slice(names, 1, F.greatest(n - 1, F.lit(1))), ", ")
    return (
        F.when(n == 1, F.element_at(names, 1))
        .when(n == 2, F.concat_ws(" and ", F.element_at(names, 1), F.element_at(names, 2)))
        .otherwise(F.concat(head, F.lit(", and "), F.element_at(names, -1)))
    )

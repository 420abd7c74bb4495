"""URL filtering against lists that change over time.

A list is a log of dated entries that add or remove a host or a URL prefix.
Entries become intervals in which they are active, and every capture is judged
by the entries that were active when it was fetched, not by today's list.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def listed_key(key: Column) -> Column:
    """A list's key in the form of :func:`keys`: host in lower case without final dot, path as written without repeated and final slashes."""
    name, path = F.regexp_extract(key, r"^([^/]*?)\.?(?:/|$)", 1), F.regexp_extract(key, r"/.*", 0)
    return F.concat(F.lower(name), F.regexp_replace(path, r"/+(?=/|$)", ""))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (``key``, ``list``, ``since``, ``until``) in which entries are active.

    ``entries`` has ``key`` (a host, or a host and the start of a path),
    ``list``, ``action`` (``add`` or ``remove``) and ``at``. An interval runs
    from an ``add`` up to the next ``remove`` of the same key and list, which it
    doesn't include; without one, ``until`` is null. Repeated entries change
    nothing, a ``remove`` wins over an ``add`` of the same moment, and entries
    with a null in ``key``, ``action`` or ``at`` are ignored. Keys are given in
    the form of :func:`keys`.
    """
    clean = entries.where("key is not null and action in ('add', 'remove') and at is not null")
    moments = clean.groupBy(listed_key(F.col("key")).alias("key"), "list", "at").agg((F.max("action") == "add").alias("adds"))
    order = Window.partitionBy("key", "list").orderBy("at")
    changes = moments.withColumn("before", F.lag("adds", 1, False).over(order)).where("adds != before")
    return changes.withColumn("until", F.lead("at").over(order)).where("adds").select("key", "list", F.col("at").alias("since"), "until")


def host(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and final dot; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?::\d*)?(?:[/?#]|\s*$)", 1)), F.lit(""))


def keys(url: Column) -> Column:
    """All keys under which a list can name a URL: its host and parent domains, and its host with each leading part of the path."""
    name = host(url)
    labels = F.split(name, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^\s*[^:/?#]+://[^/?#]*([^?#\s]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    prefixes = F.transform(parts, lambda _, i: F.concat(name, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i + 1), "/")))
    return F.when(name.isNotNull(), F.array_distinct(F.concat(domains, prefixes)))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture (``page_id``, ``url``, ``fetched_at``) with the ``lists`` that named it at that time and ``blocked``.

    Captures are counted by distinct URL and time first, so repeated captures
    are judged once. Each distinct one is joined on its keys, with the times as
    a condition on the join. The result has one row for each input row; without
    a host or a time a capture isn't blocked.
    """
    asked = captures.select("url", "fetched_at").distinct().where("fetched_at is not null")
    spread = asked.select("url", "fetched_at", F.explode(keys(F.col("url"))).alias("key"))
    active = validity(entries)
    during = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    named = spread.join(active, (spread["key"] == active["key"]) & during).groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    found = captures.select("page_id", "url", "fetched_at").join(named, ["url", "fetched_at"], "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return found.select("page_id", "url", "fetched_at", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))

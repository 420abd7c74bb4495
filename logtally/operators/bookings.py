"""Bookings joined to cities and counted in sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.ordered import materialize
from logtally.operators.regions import distinct_cities, region_pairs, region_totals, with_region

MICROS = 1_000_000


def enrich_bookings(bookings: DataFrame, matched: DataFrame) -> DataFrame:
    """Attach region and population of the booked city (``value = id``).

    ``matched`` is :func:`logtally.operators.regions.with_region`. Bookings of
    unknown or region-less cities, and null values, drop out; a city under two
    regions gives two rows. Every booking row counts, repeats included.
    """
    cities = matched.select(F.col("id").alias("value"), "region", "population")
    return bookings.join(cities, "value", "inner").select("timestamp", "value", "region", "population")


def _slot(ts_col: str, slide_s: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(slide_s * MICROS)).cast("long")


def slot_counts(rows: DataFrame, keys: list[str], slide_s: int = 5) -> DataFrame:
    """Rows per (keys, slide slot), counted with map-side partial aggregation."""
    return rows.groupBy(*keys, _slot("timestamp", slide_s).alias("slot")).agg(F.count(F.lit(1)).alias("n"))


def windows_from_slots(per_slot: DataFrame, key: str = "region", size_s: int = 30, slide_s: int = 5) -> DataFrame:
    """Rows per key in the windows of ``size_s / slide_s`` slots, from (key, slot, n) counts above zero.

    Going through a key's windows in order, the count only changes where a slot
    comes in or drops out, so it is a running sum of these changes. It is taken
    per block of successive slots, which bounds what is summed in one place, and
    only slot counts are shuffled. A slot near the start of a block also has
    windows that begin in the block before it, and goes to both.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    k = size_s // slide_s
    length = F.lit(100 * k).cast("long")  # about one slot in a hundred goes to two blocks
    first, last = F.col("slot") - (k - 1), F.col("slot")
    blocks = F.sequence(first - F.pmod(first, length), last - F.pmod(last, length), length)
    placed = per_slot.select(key, "slot", "n", F.explode(blocks).alias("block")).repartition(key, "block")
    comes_in, drops_out = F.greatest(first, F.col("block")), F.least(last + 1, F.col("block") + length)
    changes = placed.select(key, "block", F.stack(F.lit(2), comes_in, F.col("n"), drops_out, -F.col("n")).alias("start_slot", "change"))
    in_order = Window.partitionBy(key, "block").orderBy("start_slot")
    bookings = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = changes.select(key, "start_slot", F.lead("start_slot").over(in_order).alias("next_change"), bookings.alias("bookings"))
    alike = counted.where("next_change > start_slot and bookings > 0")
    return alike.select(key, "bookings", F.explode(F.sequence(F.col("start_slot"), F.col("next_change") - 1)).alias("start_slot")).select(
        key,
        F.timestamp_micros(F.col("start_slot") * F.lit(slide_s * MICROS)).alias("window_start"),
        F.timestamp_micros((F.col("start_slot") * F.lit(slide_s) + F.lit(size_s)) * F.lit(MICROS)).alias("window_end"),
        "bookings",
    )


def sliding_counts(enriched: DataFrame, size_s: int = 30, slide_s: int = 5, key: str = "region") -> DataFrame:
    """Rows per key in half-open windows of ``size_s`` seconds starting every ``slide_s`` seconds.

    Windows start at every multiple of ``slide_s`` since the epoch (UTC).
    Rows are counted per (key, slot) first; only those counts are expanded
    into windows, so the expansion never touches individual rows.
    """
    return windows_from_slots(slot_counts(enriched, [key], slide_s), key, size_s, slide_s)


def booking_counts(bookings: DataFrame, population: DataFrame, regions: DataFrame, size_s: int = 30, slide_s: int = 5) -> DataFrame:
    """Bookings per region in sliding windows over the whole booking table.

    Bookings are reduced to counts per (booked value, slot) before the join to
    the city tables: a city holding a large share of bookings collapses to
    one row per slot on the map side, and the join and the window expansion
    only see those counts.
    """
    per_value = slot_counts(bookings.where(F.col("value").isNotNull()), ["value"], slide_s)
    cities = with_region(population, regions).select(F.col("id").alias("value"), "region")
    per_region = per_value.join(cities, "value", "inner").groupBy("region", "slot").agg(F.sum("n").alias("n"))
    return windows_from_slots(per_region, "region", size_s, slide_s)


def busiest_regions(counts: DataFrame) -> DataFrame:
    """Per window, the region or regions with the most bookings (ties all kept).

    The window's maximum is a window function partitioned by window start:
    each partition holds at most one row per region, and the counts are
    computed once instead of once per side of a self-join.
    """
    best = F.max("bookings").over(Window.partitionBy("window_start"))
    ranked = counts.select("window_start", "window_end", "region", "bookings", best.alias("_best"))
    return ranked.where(F.col("bookings") == F.col("_best")).drop("_best")


def _bookings_per_value(bookings: DataFrame, matched: DataFrame) -> DataFrame:
    """(region, value, n): booking rows per booked city, counted before the join to regions."""
    per_value = bookings.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    cities = matched.select(F.col("id").alias("value"), "region")
    return per_value.join(cities, "value", "inner")


def region_booking_rate(bookings: DataFrame, matched: DataFrame) -> DataFrame:
    """Per region with a matched city: bookings, total population and bookings per 1000 inhabitants."""
    totals = region_totals(matched)
    per_region = _bookings_per_value(bookings, matched).groupBy("region").agg(F.sum("n").alias("bookings"))
    out = totals.join(per_region, "region", "left").select(
        "region", F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"), "total_population"
    )
    rate = F.when(F.col("total_population") > 0, F.col("bookings") * F.lit(1000.0) / F.col("total_population"))
    return out.select("region", "bookings", "total_population", rate.alias("bookings_per_1000"))


def approx_booked_cities(bookings: DataFrame, matched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct booked city ids per region (HyperLogLog++ with relative error ``rsd``).

    Bookings collapse to one row per booked value before the join, and the
    per-region sketches merge partial sketches, so no task sees a region's
    whole booking log.
    """
    return (
        _bookings_per_value(bookings, matched)
        .groupBy("region")
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("approx_cities"))
    )


def unknown_city_bookings(bookings: DataFrame, population: DataFrame, regions: DataFrame) -> DataFrame:
    """Bookings that the region join drops, per booked value, with the reason.

    Bookings are first reduced to one row per value (count, first and last
    timestamp) with map-side partial aggregation, so the joins against the
    city tables see one row per distinct value, not one per booking.
    """
    per_value = bookings.groupBy("value").agg(
        F.count(F.lit(1)).alias("bookings"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    cities = distinct_cities(population).select(F.col("id").alias("value"), "city")
    named = region_pairs(regions).select("city").distinct().withColumn("has_region", F.lit(True))
    city_state = cities.join(named, "city", "left").select("value", F.coalesce("has_region", F.lit(False)).alias("has_region"))
    joined = per_value.join(city_state, "value", "left")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("has_region").isNull(), F.lit("unknown_id"))
        .when(~F.col("has_region"), F.lit("no_region"))
    )
    return joined.select("value", reason.alias("reason"), "bookings", "first_ts", "last_ts").where(F.col("reason").isNotNull())


def region_hours(bookings: DataFrame, matched: DataFrame) -> DataFrame:
    """Bookings per region and ``hour`` since 1970, counted per booked city before the join to regions."""
    hour = F.call_function("div", F.unix_micros(F.col("timestamp")), F.lit(3600 * MICROS).cast("long"))
    per_value = bookings.where(F.col("value").isNotNull()).groupBy("value", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    cities = matched.select(F.col("id").alias("value"), "region")
    return per_value.join(cities, "value").groupBy("region", "hour").agg(F.sum("n").alias("n"))


def forecast(bookings: DataFrame, matched: DataFrame, days: int = 7) -> DataFrame:
    """Hourly bookings expected per region on the log's last day and on the day after.

    The expected count is the mean of the same hour on the ``days`` days before
    (fewer if the log is younger), so a week's days weigh alike and a single odd
    day counts little. The last day's own bookings are never used for it.
    """
    hourly = materialize(region_hours(bookings, matched))
    first, last = hourly.agg(F.call_function("div", F.min("hour"), F.lit(24)), F.call_function("div", F.max("hour"), F.lit(24))).first()
    if last is None:
        first = last = 0
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_ahead")
    past = hourly.where(F.col("hour") >= (last - days) * 24).select("region", "hour", "n", ahead)
    past = past.groupBy("region", (F.col("hour") + F.col("_ahead") * 24).alias("hour")).agg(F.sum("n").alias("_past"))
    regions = hourly.where(F.col("hour") < last * 24).select("region").distinct()
    spine = regions.select("region", F.explode(F.sequence(F.lit(last * 24), F.lit(last * 24 + 47))).alias("hour"))
    day = F.call_function("div", F.col("hour"), F.lit(24))
    return spine.join(hourly, ["region", "hour"], "left").join(past, ["region", "hour"], "left").select(
        "region",
        F.timestamp_micros(F.col("hour") * F.lit(3600 * MICROS)).alias("hour_start"),
        F.when(day == last, F.coalesce("n", F.lit(0))).alias("bookings"),
        (F.coalesce("_past", F.lit(0)) / F.least(F.lit(days), day - first)).alias("forecast"),
    )


def booking_surges(bookings: DataFrame, matched: DataFrame, trailing_hours: int = 24, factor: float = 3.0) -> DataFrame:
    """Hours in which a region's bookings exceed ``factor`` times its mean over the previous ``trailing_hours``.

    Bookings are counted per (booked city, hour) before the join to regions,
    then per (region, hour). Each region gets a spine of every hour between
    the log's first booking and its own last, so quiet hours count as zero in the trailing
    mean; the window per region is bounded by the log's time span, not by its
    size. Only hours with a full trailing period are judged.
    """
    per_region = region_hours(bookings, matched)
    spans = per_region.groupBy("region").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    # One row per region, so this window over all of them is small.
    opening = F.min("lo").over(Window.partitionBy(F.lit(0)))
    spine = spans.withColumn("lo", opening).select("region", F.explode(F.sequence("lo", "hi")).alias("hour"))
    hourly = spine.join(per_region, ["region", "hour"], "left").select("region", "hour", F.coalesce("n", F.lit(0)).alias("bookings"))
    w = Window.partitionBy("region").orderBy("hour")
    trailing = F.avg("bookings").over(w.rowsBetween(-trailing_hours, -1))
    judged = F.count(F.lit(1)).over(w.rowsBetween(-trailing_hours, -1))
    scored = hourly.select("region", "hour", "bookings", trailing.alias("trailing_mean"), judged.alias("_k"))
    surges = scored.where((F.col("_k") == trailing_hours) & (F.col("bookings") > F.col("trailing_mean") * F.lit(factor)))
    return surges.select(
        "region", F.timestamp_micros(F.col("hour") * F.lit(3600 * MICROS)).alias("hour_start"), "bookings", "trailing_mean"
    )


__all__ = [
    "approx_booked_cities",
    "booking_counts",
    "booking_surges",
    "busiest_regions",
    "enrich_bookings",
    "forecast",
    "region_hours",
    "region_booking_rate",
    "slot_counts",
    "sliding_counts",
    "windows_from_slots",
    "unknown_city_bookings",
]

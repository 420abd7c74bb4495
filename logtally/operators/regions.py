"""Regional reports over a city table and a city-to-region table.

Cities are matched to regions by exact name (case, spaces and Unicode form
matter). Repeated city ids are copies of one city and repeated (city, region)
pairs count once; a name under two regions counts in both, and two ids sharing
a name both match.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logtally.functions.growth import growth_step


def distinct_cities(population: DataFrame) -> DataFrame:
    """One row per city id (rows repeating an id are identical copies)."""
    return population.select("id", "city", "population").dropDuplicates(["id"])


def region_pairs(regions: DataFrame) -> DataFrame:
    """Distinct (city, region) pairs that can match: both sides non-null."""
    return regions.where(F.col("city").isNotNull() & F.col("region").isNotNull()).select("city", "region").distinct()


def with_region(population: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join of cities to regions on the exact city name.

    Unmatched cities vanish and repeated names multiply rows. Both sides are
    small dimension tables next to the logs; adaptive execution broadcasts
    whichever side it measures as small and shuffles both otherwise.
    """
    cities = distinct_cities(population).where(F.col("city").isNotNull())
    return region_pairs(regions).join(cities, "city", "inner").select("city", "region", "id", "population")


def region_totals(matched: DataFrame) -> DataFrame:
    """Total (64-bit) population per region; null when all matches are null."""
    return matched.groupBy("region").agg(F.sum(F.col("population").cast("long")).alias("total_population"))


def region_profile(matched: DataFrame) -> DataFrame:
    """Largest city population and number of matched cities per region."""
    return matched.groupBy("region").agg(
        F.max("population").alias("max_population"), F.count(F.lit(1)).alias("n_cities")
    )


def region_report(matched: DataFrame) -> DataFrame:
    """Total population, largest city population and city count per region, in one aggregation."""
    return matched.groupBy("region").agg(
        F.sum(F.col("population").cast("long")).alias("total_population"),
        F.max("population").alias("max_population"),
        F.count(F.lit(1)).alias("n_cities"),
    )


def total_population(population: DataFrame) -> DataFrame:
    """Total population and number of cities over all distinct ids with a population."""
    cities = distinct_cities(population).where(F.col("population").isNotNull())
    return cities.agg(
        F.sum(F.col("population").cast("long")).alias("total_population"),
        F.count(F.lit(1)).alias("n_cities"),
    )


def next_year(population: DataFrame) -> DataFrame:
    """One year of the growth rule per distinct city with a population."""
    cities = distinct_cities(population).where(F.col("population").isNotNull())
    return cities.select("id", "population", growth_step("population").alias("next_population"))


def cities_without_region(population: DataFrame, regions: DataFrame) -> DataFrame:
    """Cities whose name is null or equals no city of a region row with a region."""
    names = regions.where(F.col("city").isNotNull() & F.col("region").isNotNull()).select("city").distinct()
    return distinct_cities(population).join(names, "city", "left_anti").select("id", "city", "population")


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Unicode form NFC, for which Spark has no function."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def plain_name(name: Column) -> Column:
    """A city name without case, outer spaces, a bracketed tail or a choice of Unicode form."""
    trimmed = F.trim(name)
    bare = F.when(trimmed.endswith(")"), F.trim(F.regexp_replace(trimmed, r"(?s)\(.*", ""))).otherwise(trimmed)
    return composed(F.lower(bare))


def match_repairs(population: DataFrame, regions: DataFrame) -> DataFrame:
    """Cities without a region, each with every (city, region) pair that spells its name differently."""
    lost = cities_without_region(population, regions).withColumn("_plain", plain_name(F.col("city")))
    listed = region_pairs(regions).select(F.col("city").alias("listed_city"), "region", plain_name(F.col("city")).alias("_plain"))
    return lost.join(listed.where(F.col("_plain") != ""), "_plain").drop("_plain")


def _city_reasons():
    """Validation rules in the order they are tried; the first failing one is the reason."""
    return (
        ("null_city", F.col("city").isNull()),
        ("null_population", F.col("population").isNull()),
        ("negative_population", F.col("population") < 0),
    )


def validate_cities(population: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the city file into valid cities (one row per id) and quarantined rows with a reason."""
    reason = F.lit(None).cast("string")
    for name, test in reversed(_city_reasons()):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    tagged = population.select("id", "city", "population", reason.alias("reason"))
    valid = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["id"])
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine

"""Airline names that are probably misspellings of a much more common name.

Two names at most two edits apart become equal when at most two characters are deleted from each. So every
name is filed under what is left after each choice of deletions, and names that meet are compared. This misses
no pair, whatever the names' lengths, and compares only names that are alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import normalize
from tarmac.sources import feeds

ROLES = ("operating", "published")


def name_usage(*tables: DataFrame) -> DataFrame:
    """(name, occurrences, codes) of every normalised airline name in any role; `codes` are those of the same role beside it."""
    parts = [t.groupBy(F.col(f"{role}_airline").alias("name"), F.col(f"{role}_airline_iata_code").alias("code")).agg(F.count(F.lit(1)).alias("n"))
             for t in tables for role in ROLES]
    named = reduce(DataFrame.unionByName, parts).select(normalize("name").alias("name"), F.nullif(normalize("code"), F.lit("")).alias("code"), "n")
    return named.where("name <> ''").groupBy("name").agg(F.sum("n").alias("occurrences"), F.collect_set("code").alias("codes"))


def _less_one(texts: Column) -> Column:
    """The texts and all that are left after deleting one of their characters."""
    def shorter(text: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0)
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))


def similar_names(names: DataFrame, distance: int = 2, ratio: int = 10) -> DataFrame:
    """Pairs of a name and another within `distance` edits that occurs at least `ratio` times as often."""
    left = reduce(lambda texts, _: _less_one(texts), range(distance), F.array("name"))
    filed = names.select("name", "occurrences", F.explode(F.transform(left, lambda t: F.xxhash64(t))).alias("left"))
    rare, common = (filed.select("left", F.col("name").alias(f"{side}_name"), F.col("occurrences").alias(f"{side}_occurrences")) for side in ("airline", "suggested"))
    met = rare.join(common, "left").where(F.col("suggested_occurrences") >= ratio * F.col("airline_occurrences")).where("airline_name <> suggested_name")
    pairs = met.drop("left").distinct().withColumn("distance", F.levenshtein("airline_name", "suggested_name"))
    return pairs.where(F.col("distance") <= distance)


def name_corrections(names: DataFrame, distance: int = 2, ratio: int = 10) -> DataFrame:
    """For each name with such a partner, the nearest one; on ties the more frequent, then the first by code point."""
    best = similar_names(names, distance, ratio).groupBy(F.col("airline_name"), F.col("airline_occurrences").alias("occurrences")).agg(
        F.min(F.struct("distance", (-F.col("suggested_occurrences")).alias("rarity"), "suggested_name")).alias("s"))
    codes = lambda side: names.select(F.col("name").alias(f"{side}_name"), F.col("codes").alias(f"{side}_codes"))
    found = best.select("airline_name", "occurrences", "s.suggested_name", (-F.col("s.rarity")).alias("suggested_occurrences"), F.col("s.distance").cast("long").alias("distance"))
    return found.join(codes("airline"), "airline_name").join(codes("suggested"), "suggested_name").select(
        "airline_name", "occurrences", "suggested_name", "suggested_occurrences", "distance", F.arrays_overlap("airline_codes", "suggested_codes").alias("shares_code"))


def suggest_airline_name_corrections(spark: SparkSession, source_dir: str, distance: int = 2, ratio: int = 10) -> DataFrame:
    """Suggest a correction for every airline name of either feed that looks like a misspelling."""
    return name_corrections(name_usage(feeds.passengers(spark, source_dir), feeds.landings(spark, source_dir)), distance, ratio)

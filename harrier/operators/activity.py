"""Descriptive aggregates over detections: per family, per host, per day, and family pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrier.functions.families import SECONDS_PER_DAY, day_of, known_country


def family_activity(fams: DataFrame) -> DataFrame:
    return fams.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.count_distinct("guid").alias("support"),
        F.count_distinct("family_raw").alias("n_raw_names"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def host_activity(fams: DataFrame) -> DataFrame:
    """Distinct counts are expanded and partially aggregated, so a very busy host is not one task's work."""
    return fams.groupBy("guid").agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.count_distinct("family").alias("n_families"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(known_country("country")).alias("n_countries"),
    )


def targeting_profile(fams: DataFrame) -> DataFrame:
    """Industries, known countries and the top known country's share per family."""
    base = fams.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col("industry")).alias("n_industries"),
        F.count_distinct(known_country("country")).alias("n_countries"),
    )
    per_country = fams.select("family", known_country("country").alias("c")).where(F.col("c").isNotNull()).groupBy(
        "family", "c"
    ).agg(F.count(F.lit(1)).alias("k"))
    top = per_country.groupBy("family").agg(
        # Most rows first, then the smallest country by code point.
        F.min_by("c", F.struct((-F.col("k")).alias("nk"), F.col("c"))).alias("top_country"),
        F.max("k").alias("_top"),
        F.sum("k").alias("_known"),
    )
    return base.join(top, "family", "left").select(
        "family", "n_rows", "n_industries", "n_countries", "top_country",
        (F.col("_top") / F.col("_known")).alias("top_country_share"),
    )


def daily_counts(fams: DataFrame) -> DataFrame:
    return fams.withColumn("day", day_of("ts")).groupBy("day", "family").agg(
        F.count(F.lit(1)).alias("n_detections"), F.count_distinct("guid").alias("n_hosts")
    )


def spread_daily(fams: DataFrame) -> DataFrame:
    """Hosts first hit per family and day, with the running total (one short window per family)."""
    first = fams.groupBy("family", "guid").agg(F.min("ts").alias("_first")).withColumn("day", day_of("_first"))
    fresh = first.groupBy("family", "day").agg(F.count(F.lit(1)).alias("new_hosts"))
    running = Window.partitionBy("family").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return fresh.withColumn("cumulative_hosts", F.sum("new_hosts").over(running).cast("long"))


def chains(starts: DataFrame, window: int = SECONDS_PER_DAY, min_hosts: int = 3, hot_degree: int = 1000) -> DataFrame:
    """Ordered pairs of families where the second starts on a host within ``window`` seconds after the first.

    ``starts`` is a stored table of ``guid, family, start``, one row per host
    and family.  Starts are joined within a host and time slot of ``window``
    seconds, or the next slot, so a host with a long history is not compared
    as a whole.  Slots with more than ``hot_degree`` starts (a shared gateway)
    are split by the following family.
    """
    slot = F.call_function("div", F.col("start"), F.lit(window))
    slots = starts.withColumn("slot", slot)
    hot = slots.groupBy("guid", "slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot_degree).select(
        "guid", "slot", F.ceil(F.col("n") / hot_degree).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    later = slots.join(hot, ["guid", "slot"], "left").select(
        "guid", "slot", F.pmod(F.xxhash64("family"), parts).cast("int").alias("part"),
        F.col("family").alias("next_family"), F.col("start").alias("next_start"))
    earlier = starts.withColumn("slot", F.explode(F.array(slot, slot + 1))).join(hot, ["guid", "slot"], "left").select(
        "guid", "slot", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "family", "start")
    shown = earlier.join(later, ["guid", "slot", "part"]).where(
        (F.col("next_start") > F.col("start")) & (F.col("next_start") - F.col("start") <= window))
    # A pair of families is counted once for both directions.
    forward = F.col("family") < F.col("next_family")
    both = shown.groupBy(F.least("family", "next_family").alias("a"), F.greatest("family", "next_family").alias("b")).agg(
        F.count_if(forward).alias("ab"), F.count_if(~forward).alias("ba"))
    rows = both.select(F.explode(F.array(
        F.struct(F.col("a").alias("family"), F.col("b").alias("next_family"), F.col("ab").alias("n_followed"), F.col("ba").alias("n_reversed")),
        F.struct(F.col("b").alias("family"), F.col("a").alias("next_family"), F.col("ba").alias("n_followed"), F.col("ab").alias("n_reversed"))))
        .alias("row")).select("row.*").where(F.col("n_followed") >= min_hosts)
    hosts = starts.groupBy("family").agg(F.count(F.lit(1)).alias("n_hosts"))
    return rows.join(hosts, "family").withColumn("follow_rate", F.col("n_followed") / F.col("n_hosts"))


def cooccurrence(fams: DataFrame, min_hosts: int = 2, hot_degree: int = 1000,
                 entity: str = "guid", item: str = "family") -> DataFrame:
    """Hosts shared by every pair of items (``{item}_a < {item}_b``), kept when >= ``min_hosts``.

    The pairs of one host are formed by a self-join on the host.  A host with
    more than ``hot_degree`` items (a shared gateway) is split: its left rows
    are salted by item into ``ceil(degree / hot_degree)`` groups and its right
    rows are replicated per salt, so its degree-squared pair work is spread
    over many tasks instead of one.  Ordinary hosts get one salt and no
    replication.  Pair counts are partially aggregated before the shuffle.
    """
    a, b = f"{item}_a", f"{item}_b"
    pairs = fams.select(entity, item).distinct()
    deg = F.count(F.lit(1)).over(Window.partitionBy(entity))
    p = pairs.withColumn("_salts", F.greatest(F.lit(1), F.ceil(deg / F.lit(hot_degree))).cast("int"))
    left = p.select(entity, F.col(item).alias(a), F.pmod(F.xxhash64(item), F.col("_salts")).cast("int").alias("_salt"))
    right = p.select(entity, F.col(item).alias(b), F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"))
    joined = left.join(right, [entity, "_salt"]).where(F.col(a) < F.col(b))
    counts = joined.groupBy(a, b).agg(F.count(F.lit(1)).alias("n_hosts"))
    return counts.where(F.col("n_hosts") >= min_hosts)

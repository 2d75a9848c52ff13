"""Accounts whose lists are near copies of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.operators.components import components
from listlens.plans.site_dump import current_records
from listlens.sources.tables import read_input, staged

LEADERS = 4
ROUNDING = 1e-9  # bounds computed in floating point must not exclude a list that just meets them


def scored_lists(records: DataFrame, min_pairs: int) -> DataFrame:
    """user_id and pairs: each user's titles with their scores as text, those that the fewest users share first."""
    pairs = staged(current_records(records.where("user_id IS NOT NULL")).select(
        "user_id", F.concat_ws(":", F.coalesce(F.col("anime_id").cast("string"), F.lit("-")),
                               F.coalesce(F.col("my_score").cast("string"), F.lit("-"))).alias("pair")), "scored-titles")
    shared = pairs.join(pairs.groupBy("pair").agg(F.count("*").alias("sharing")), "pair")
    lists = shared.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("sharing", "pair"))).alias("pairs"))
    return lists.select("user_id", F.col("pairs.pair").alias("pairs")).where(F.size("pairs") >= min_pairs)


def _alike(candidates: DataFrame, lists: DataFrame, min_likeness: float) -> DataFrame:
    """Those of the ``candidates`` (a, b) whose lists are alike."""
    left, right = (lists.select(F.col("node").alias(side), F.col("pairs").alias(f"pairs_{side}")) for side in "ab")
    both = F.size(F.array_intersect("pairs_a", "pairs_b"))
    likeness = both / (F.size("pairs_a") + F.size("pairs_b") - both)
    return candidates.join(left, "a").join(right, "b").where(likeness >= min_likeness).select("a", "b")


def list_links(lists: DataFrame, min_likeness: float) -> DataFrame:
    """Links (a, b) between different lists (node, pairs) that join all alike ones, directly or through others.

    Two alike lists share one of their rarest pairs, so only lists that do are compared.  Each is first compared with a few
    leaders among those that share such a pair.  That joins most copies of a list; afterwards only lists that are not yet joined
    are compared with each other, so a list copied very often does not cause all pairs of its copies.
    """
    size = F.size("pairs")
    rare = (size - F.ceil(size * min_likeness - ROUNDING) + 1).cast("int")
    postings = staged(lists.select("node", size.alias("size"), F.posexplode(F.slice("pairs", F.lit(1), rare)).alias("at", "pair")), "rare-pairs")
    leaders = postings.groupBy("pair").agg(F.array_distinct(F.array(*[
        F.max_by("node", F.xxhash64("node", F.lit(n))) for n in range(LEADERS)])).alias("leaders"))
    led = postings.join(leaders.select("pair", F.explode("leaders").alias("leader")), "pair").where("node != leader")
    led = led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = staged(_alike(led, lists, min_likeness), "list-links")

    joined = postings.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    joined = staged(joined, "joined-lists")
    parts = joined.select("pair", "component").distinct()
    apart = parts.withColumnRenamed("component", "part_a").join(parts.withColumnRenamed("component", "part_b"), "pair").where("part_a < part_b")
    for side in "ab":
        apart = apart.join(joined.select("pair", F.col("component").alias(f"part_{side}"), F.col("node").alias(side),
                                         (F.col("size") - F.col("at")).alias(f"left_{side}"), F.col("size").alias(f"size_{side}")),
                           ["pair", f"part_{side}"])
    # At the first pair that two lists share, all others that they share are still to come.
    needed = (F.col("size_a") + F.col("size_b")) * (min_likeness / (1 + min_likeness)) - ROUNDING
    open_pairs = apart.where(F.least("left_a", "left_b") >= needed).select("a", "b").distinct()
    return links.union(_alike(open_pairs, lists, min_likeness))


def copied_lists(records: DataFrame, min_pairs: int = 10, min_likeness: float = 0.8) -> DataFrame:
    """Groups of users whose lists are alike: user_id, group_id (the group's lowest user_id), users (in the group).

    A list is the set of a user's titles with their current scores; shorter ones than ``min_pairs`` don't count.  Two are alike
    when what they share is at least ``min_likeness`` of what they hold together.  Groups hold all users linked directly or through
    others.  Equal lists are compared as one.  Records without a user are left out.
    """
    lists = staged(scored_lists(records, min_pairs).withColumn("digest", F.sha2(F.concat_ws(",", "pairs"), 256)), "scored-lists")
    equal = lists.groupBy("digest").agg(F.min("user_id").alias("node"), F.count("*").alias("copies"))
    owners = staged(lists.select("user_id", "digest").join(equal, "digest").drop("digest"), "list-owners")
    different = lists.join(owners.where("user_id = node").select("node"), F.col("user_id") == F.col("node"), "left_semi")
    links = list_links(different.select(F.col("user_id").alias("node"), "pairs"), min_likeness)
    grouped = owners.join(components(links), "node", "left").where("component IS NOT NULL OR copies > 1")
    grouped = staged(grouped.select("user_id", F.coalesce("component", "node").alias("group_id")), "list-groups")
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("users")), "group_id").select("user_id", "group_id", "users")


def copied_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose lists are near copies of one another, by group."""
    return copied_lists(read_input(spark, data_dir, "site_list_records"))

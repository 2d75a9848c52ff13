"""Approximate audience and popularity reports from mergeable sketches.

Every sketch here is a Spark aggregate with a partial step: each task
builds a small sketch of its rows and only sketches cross the shuffle, so
memory per task is bounded whatever the data size and however skewed the
keys.

* distinct users -- HyperLogLog (``hll_sketch_agg``), which keeps exact coupon
  lists while a group is small and has about 0.8% standard error beyond;
* median score   -- Greenwald-Khanna quantile summary (``percentile_approx``);
* heavy titles   -- frequent-items sketch (``approx_top_k``) in one pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.plans.common import lists

# log2 of the number of HLL buckets: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# Accuracy of the quantile summary: rank error about n / 10000.
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01
HEAVY_TRACKED = 10000


def distinct_estimate(col: str):
    """Estimated number of distinct non-NULL values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def users_by_gender_estimate(entries: DataFrame) -> DataFrame:
    return entries.groupBy("gender").agg(distinct_estimate("user_id").alias("users"))


def users_per_title_estimate(entries: DataFrame) -> DataFrame:
    listed = entries.where(F.col("anime_id").isNotNull())
    return listed.groupBy("anime_id").agg(distinct_estimate("user_id").alias("users"))


def median_score_estimate(entries: DataFrame) -> DataFrame:
    scored = entries.where(F.col("anime_id").isNotNull() & F.col("my_score").isNotNull())
    return scored.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.percentile_approx("my_score", 0.5, QUANTILE_ACCURACY).cast("long").alias("median_score"),
    )


def heavy_titles_estimate(entries: DataFrame, threshold: float = HEAVY_SHARE) -> DataFrame:
    """Titles with an estimated share of all rows at or above a cut halfway
    between 0.9 x threshold and threshold.

    One aggregation returns the row total and the sketch's top candidates
    with estimated counts; the sketch's count error (a few hundredths of a
    percent of the rows) is far inside the half-band.  At most 1 / share
    titles can hold a share of all rows, so that many candidates are enough
    for any threshold.
    """
    candidates = math.ceil(1 / (0.9 * threshold))
    tracked = max(HEAVY_TRACKED, 90 * candidates)
    sketch = entries.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k(anime_id, {candidates}, {tracked})").alias("_top"),
    )
    items = sketch.select("_rows", F.explode("_top").alias("_t"))
    shares = items.select(F.col("_t.item").cast("long").alias("anime_id"),
                          (F.col("_t.count") / F.col("_rows")).alias("share"))
    cut = threshold * 0.95
    return shares.where(F.col("anime_id").isNotNull() & (F.col("share") >= cut))


# ------------------------------------------------------------- entry points


def approx_users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per gender value."""
    return users_by_gender_estimate(lists(spark, data_dir))


def approx_distinct_users_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users listing each title."""
    return users_per_title_estimate(lists(spark, data_dir))


def approx_median_score_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median list score of every title."""
    return median_score_estimate(lists(spark, data_dir))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles holding at least one percent of all list entries."""
    return heavy_titles_estimate(lists(spark, data_dir))

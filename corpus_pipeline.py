"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read again before the next stage.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.llm import decontamination, near_duplicates, source_mix, token_files, toxicity
from listlens.llm.shared import set_aside, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~toxicity.held_out()))
    docs, restore = set_aside(docs, "score")
    return restore(toxicity.score_toxicity(docs, model).where("score < 0.5").select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, and one row of each document.

    Rows that repeat a doc_id are one document, and so are rows without a doc_id that have equal texts.  A document without
    an id stays only if its group has none with an id.
    """
    docs, restore = set_aside(docs, "own_id", "row")
    unnamed = F.lit(2**62) + F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1))  # behind usual ids
    named = docs.withColumn("own_id", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    groups = near_duplicates.near_duplicate_groups(named.select(F.col("own_id").alias("doc_id"), "text"))
    copies = stored(groups.where("component_id != doc_id").select(F.col("doc_id").alias("own_id")).distinct(), "copies")
    repeated = stored(named.groupBy("own_id").count().where("count > 1").select("own_id"), "repeated")
    kept = named.join(copies, "own_id", "left_anti")
    first = kept.join(repeated, "own_id", "left_semi").groupBy("own_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return restore(kept.join(repeated, "own_id", "left_anti").select(*docs.columns).union(first.select("row.*")))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return decontamination.cut_benchmark_passages(docs, table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Half of the tokens, mixed by text form, language and source; no document is taken twice."""
    mixed = source_mix.mix_sources(docs, source_mix.form_language_source(), [source_mix.FORMS, source_mix.LANGUAGES, {}])
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files; returns where each document's tokens are."""
    return token_files.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmarks),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

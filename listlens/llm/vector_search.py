"""Exact top-k search by inner product with MaxScore.

Vectors are treated as weighted terms, one for each dimension.  A query's terms are ordered by the most that each can add
to a score.  Terms whose bounds together can't reach the k-th best score so far are non-essential: only the postings of
the others are traversed, and the rest is looked up for the vectors that are still competitive.

Vectors are dealt into shards, queries into blocks; each pair of a shard and a block is one task's work, and the best k of
all shards are merged.  No task holds more than one shard and one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.llm.shared import table

SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
STEP = 4_096  # vectors scored between two updates of the k-th best score


class Postings:
    """For each dimension the rows with a non-zero weight, their weights, and the range of weights."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = []
        for column in vectors.T:
            rows = np.flatnonzero(column)
            self.lists.append((rows, column[rows]))
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)


def search(query: np.ndarray, own: int, ids: np.ndarray, steps: list[tuple[int, Postings]], k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of all rows but the query's own; equal scores go to the smaller id."""
    best: list[tuple[int, int]] = []
    for begin, postings in steps:
        bound = np.maximum(np.maximum(query * postings.low, query * postings.high), 0)
        order = np.argsort(bound, kind="stable")
        reach = np.cumsum(bound[order])  # the most that the terms up to here can add together
        least = best[k - 1][0] if len(best) == k else None
        split = 0 if least is None else int(np.searchsorted(reach, least, side="left"))
        essential, others = order[split:], order[:split]
        scores = np.zeros(len(postings.vectors), dtype=np.int64)
        touched = np.zeros(len(scores), dtype=bool)
        for term in essential:
            rows, weights = postings.lists[term]
            if query[term]:
                scores[rows] += query[term] * weights
                touched[rows] = True
        if least is None or least <= 0:  # rows without any posting score 0
            rows = np.arange(len(scores))
        else:
            rows = np.flatnonzero(touched & (scores + (reach[split - 1] if split else 0) >= least))
        if len(others):
            scores[rows] += postings.vectors[np.ix_(rows, others)] @ query[others]
        rows = rows[ids[begin + rows] != own]
        if len(rows) > k:
            floor = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
            rows = rows[scores[rows] >= floor]
        found = [(s, i) for s, i in zip(scores[rows].tolist(), ids[begin + rows].tolist())]
        best = sorted(best + found, key=lambda x: (-x[0], x[1]))[:k]
    return best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), dtype=np.int64)
    for row, value in zip(out, column.to_pylist()):
        row[: len(value)] = value
    return out


def _searcher(k: int):
    def best(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if vectors.num_rows and queries.num_rows:
            width = max(max(map(len, t.column("weights").to_pylist())) for t in (vectors, queries))
            vectors = vectors.sort_by("vec_id")
            ids, weights = vectors.column("vec_id").to_numpy(), _matrix(vectors.column("weights"), width)
            steps = [(b, Postings(weights[b : b + STEP])) for b in range(0, len(ids), STEP)] if width else []
            for own, query in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("weights"), width)):
                out += [(own, i, s) for s, i in search(query, own, ids, steps, k)]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` best vectors by inner product.

    Both tables have vec_id (long) and weights (array of long); a missing dimension counts as 0.  A vector is no candidate
    for the query with its own id.  Equal scores go to the smaller vec_id.  Rows with a NULL id, NULL weights or a NULL
    weight are left out.  Rows that repeat an id are single vectors; their results share the ranks of one query.
    Scores must fit 64 bits.
    """
    usable = lambda t: t.select("vec_id", "weights").where("vec_id is not null and weights is not null and not exists(weights, x -> x is null)").distinct()
    vectors, queries = usable(vectors), usable(queries)
    shards, blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, SHARD_ROWS), (queries, BLOCK_ROWS)))
    dealt = lambda t, own, n, other, m: t.withColumns({
        own: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))})
    vectors = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    queries = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = vectors.cogroup(queries).applyInArrow(_searcher(k), "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings, in steps of 1/256, of every embedding whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("weights"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))

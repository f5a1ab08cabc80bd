"""Exact top-k search by inner product, with sequential access only.

For a query, every dimension is a list of candidates sorted by what the
dimension adds to the score. The lists are read in step; each candidate seen
so far has a lower and an upper bound of its score, from what was read and from
where the lists stand. Once nobody outside a short list can reach the k-th best
lower bound, reading stops, and the short list's scores are completed.

Queries and candidates are cut into blocks of bounded size, and each pair of
blocks is one group of a shuffle; the best of each block are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import table


#: Parts of the lists read before each look at the bounds.
DEPTHS = (1 / 8, 1 / 4, 1 / 2, 3 / 4)
#: Queries whose bounds are kept at once.
QUERIES = 128


class SortedLists:
    """A block of candidates with one sorted list per dimension.

    A list is read from its top for queries that weigh the dimension positively
    and from its bottom for the others. All queries of a batch stand at the same
    depth, so that the bounds of all their candidates are matrix products.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.sort(vectors, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after ``depth`` entries of each
        list. What wasn't read lies between where the list stands and its end."""
        v, lists = self.vectors, self.lists
        from_top, from_bottom = lists[-depth], lists[depth - 1]
        up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
        lower = np.where(v >= from_top, v, lists[0]) @ up + np.where(v <= from_bottom, v, lists[-1]) @ down
        upper = np.maximum(v, from_top) @ up + np.minimum(v, from_bottom) @ down
        return lower, upper

    def top(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, its number and the rows of all candidates that may be
        among its ``k`` best, ties included."""
        n, open_queries = len(self.vectors), np.arange(len(queries))
        for part in DEPTHS if n > 8 * k else ():
            if not len(open_queries):
                return
            lower, upper = self.bounds(queries[open_queries], max(1, int(part * n)))
            reachable = upper >= np.partition(lower, n - k, axis=0)[n - k]
            done = reachable.sum(axis=0) <= max(8 * k, n // 16)
            for i in np.flatnonzero(done):
                yield int(open_queries[i]), np.flatnonzero(reachable[:, i])
            open_queries = open_queries[~done]
        for i in open_queries:
            yield int(i), np.arange(n)


def best_of_block(lists: SortedLists, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its id, and the ids and scores of its ``k`` best candidates."""
    for first in range(0, len(queries), QUERIES):
        batch = queries[first:first + QUERIES]
        for i, rows in lists.top(batch, k + 1):  # one more, for the query itself
            query_id = query_ids[first + i]
            rows = rows[ids[rows] != query_id]
            scores = lists.vectors[rows] @ batch[i]
            if len(rows) > k:  # ties with the last place stay for the order by id
                near = scores >= np.partition(scores, len(rows) - k)[len(rows) - k]
                rows, scores = rows[near], scores[near]
            order = np.lexsort((ids[rows], -scores))[:k]
            yield query_id, ids[rows][order], scores[order]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10,
                block_rows: int = 16_384, query_rows: int = 1_024) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products.

    Both inputs have ``vec_id long, vector array<long>``. Candidates are all
    ``vectors`` with another ``vec_id`` than the query's. Ties go to the smaller
    ``vec_id``; a query with fewer candidates gets them all. Rows with a NULL id
    or a vector that is NULL or holds NULL take no part; a vector that is
    shorter than another counts as filled up with zeros. Rows that repeat a
    ``vec_id`` with the same vector count once.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector").where(
            F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
            & ~F.exists("vector", lambda x: x.isNull())).distinct()

    vectors, queries = whole(vectors), whole(queries)
    blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // query_rows))
    near = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    groups = (vectors.select("vec_id", "vector", F.lit(False).alias("asks"),
                             near(blocks).alias("block"), every(query_blocks).alias("query_block"))
              .unionByName(queries.select("vec_id", "vector", F.lit(True).alias("asks"),
                                          every(blocks).alias("block"), near(query_blocks).alias("query_block"))))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, group["vector"]))
        flat = np.zeros((len(group), width), np.int64)
        for i, v in enumerate(group["vector"]):
            flat[i, :len(v)] = v
        # sums of this size are exact in doubles, whose products are much faster
        top = float(np.abs(flat.astype(float)).max(initial=0))
        flat = flat.astype(np.float64) if top * top * width < 2.0 ** 52 else flat
        asks = group["asks"].to_numpy(bool)
        ids = group["vec_id"].to_numpy()
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if asks.any() and not asks.all():
            lists = SortedLists(flat[~asks])
            for query_id, near_ids, scores in best_of_block(lists, ids[~asks], ids[asks], flat[asks], k):
                found["query_id"] += [query_id] * len(near_ids)
                found["vec_id"] += near_ids.tolist()
                found["score"] += scores.astype(np.int64).tolist()
        return pd.DataFrame(found)

    best = groups.groupBy("query_block", "block").applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the largest inner product for every hundredth one,
    over components in steps of 1/1024."""
    rows = table(spark, data_dir, "embeddings")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = (rows.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
               .select("vec_id", F.transform(
                   "embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector")))
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"))

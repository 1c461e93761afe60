"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

The candidates are dealt over blocks of bounded size. A block keeps one list per
dimension, sorted by that component. A query reads all lists from the end that
its own component favours, a stretch at a time, and scores the vectors that it
meets there. No vector further down can score more than the sum of the products
at the places reached; once that bound is below the kth best score, the search
of the block ends. A query's results are the best of those from all blocks.

Queries are dealt over blocks, too. A task holds one block of each kind, so its
memory does not depend on the number of vectors, and every pair of blocks is
searched once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 8_192  # vectors
QUERY_BLOCK = 4_096
FOUND = "query_id long, id long, score long"


def whole_numbers(vector: Column | str, scale: int) -> Column:
    """Every component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


class SortedLists:
    """Candidate vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.rising = np.argsort(rows, axis=0).T.astype(np.int32)

    def best(self, query: np.ndarray, k: int, own_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own_id``, highest score first and then smallest id."""
        used = np.flatnonzero(query)
        weights, falling = query[used], query[used] > 0
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        unseen = self.ids != own_id if own_id is not None else np.ones(len(self.ids), bool)
        depth, step, size = 0, 4 * k, len(self.ids)
        while depth < size:
            end = min(depth + step, size) if len(used) else size
            places = np.arange(depth, end)
            met = self.rising[used[:, None], np.where(falling[:, None], size - 1 - places, places)]
            fresh = np.zeros(size, bool)
            fresh[met if end < size else slice(None)] = True
            fresh = np.flatnonzero(fresh & unseen)
            unseen[fresh] = False
            ids, scores = np.append(ids, self.ids[fresh]), np.append(scores, self.rows[fresh] @ query)
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if end < size and len(ids) == k and weights @ self.rows[met[:, -1], used] < scores[-1]:
                break
            depth, step = end, 2 * step
        return ids, scores


def top_k(queries: DataFrame, candidates: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of every query's ``k`` best candidates, fewer if there are fewer.

    Vectors are arrays of whole numbers whose inner products fit 64 bits; a
    shorter vector counts as filled up with zeros. Equal scores rank by the
    smaller id, and a query isn't its own candidate. Null vectors and ids take
    no part; an id that occurs twice is two candidates.
    """
    def dealt(rows: DataFrame, own: str, block: int, other: str, others: int) -> DataFrame:
        numbered = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).dropna()
        own_block = F.pmod(F.xxhash64("id"), F.lit(block)).cast("int").alias(own)  # the same type on both sides
        copies = numbered.select("id", "vector", own_block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))
        # A number of its own keeps Spark from joining these small but slow groups into one task.
        return copies.repartition(4 * block * others, "query_block", "candidate_block")

    def blocks(rows: DataFrame, size: int) -> int:
        return -(-rows.count() // size) or 1

    def search(query_rows: pd.DataFrame, candidate_rows: pd.DataFrame) -> pd.DataFrame:
        if query_rows.empty or candidate_rows.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        width = max(query_rows["vector"].map(len).max(), candidate_rows["vector"].map(len).max())
        asked_rows, held_rows = _matrix(query_rows["vector"], width), _matrix(candidate_rows["vector"], width)
        if float(np.abs(asked_rows).max(initial=0)) * float(np.abs(held_rows).max(initial=0)) * width < 2**53:
            asked_rows, held_rows = asked_rows.astype(float), held_rows.astype(float)  # as exact, and faster
        lists = SortedLists(candidate_rows["id"].to_numpy(), held_rows)
        found = [(q, *lists.best(v, k, q)) for q, v in zip(query_rows["id"], asked_rows)]
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                             "id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found]).astype(np.int64)})

    n_queries, n_candidates = blocks(queries, QUERY_BLOCK), blocks(candidates, CANDIDATE_BLOCK)
    asked = dealt(queries, "query_block", n_queries, "candidate_block", n_candidates).groupBy("query_block", "candidate_block")
    held = dealt(candidates, "candidate_block", n_candidates, "query_block", n_queries).groupBy("query_block", "candidate_block")
    found = asked.cogroup(held).applyInPandas(search, FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

"""Exact top-k search by inner product in three phases with one cutoff per query.

1. Every block of vectors gives each query's k best scores, numbers only; the
   k-th best of all of them is a cutoff that no result can fall below.
2. The cutoffs go back to the blocks, which give the vectors that reach them.
3. The few entries left are ranked exactly, ties by the smaller id.

Queries and vectors are held as matrices of bounded size, and one matrix
product scores a whole block of queries against a whole block of vectors.  The
pairs of blocks are laid out as a grid whose cells go to different tasks, so
neither many vectors nor many queries gather anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.durable import durable

#: Vectors in a block; a pair of blocks is scored in one go.
BLOCK_ROWS = 2048
#: Blocks of queries and blocks of vectors that meet in one cell of the grid, on average.
CELL = (16, 64)
#: Blocks of queries whose best scores a task holds before it hands them on.
HELD = 256
#: Below every score.
LOWEST = np.iinfo(np.int64).min


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v`` with ``floor(scale * x)`` per component; vectors with a missing or non-finite part are left out."""
    component = F.col("embedding")
    sound = component.isNotNull() & ~F.exists(
        component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(sound).select(
        "vec_id", F.transform(component, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Matrices of about ``rows`` vectors of one length: ``width, ids, data``."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        return pd.DataFrame({"width": [len(group["v"].iloc[0])], "ids": [group["vec_id"].to_numpy("<i8").tobytes()],
                             "data": [np.stack(group["v"].to_list()).astype("<i8").tobytes()]})

    groups = max(1, -(-vectors.count() // rows))
    slot = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    return vectors.select("vec_id", "v", F.size("v").alias("width"), slot.alias("slot")).groupBy(
        "width", "slot").applyInPandas(build, "width int, ids binary, data binary")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where every partial sum is exact there."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _scored(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids, their scores, and where a query would meet itself."""
    queries, ids = np.frombuffer(row.query_ids, "<i8"), np.frombuffer(row.ids, "<i8")
    scores = _products(np.frombuffer(row.query_data, "<i8").reshape(len(queries), row.width),
                       np.frombuffer(row.data, "<i8").reshape(len(ids), row.width))
    return queries, ids, scores, queries[:, None] == ids


def _grid(data: DataFrame, asked: DataFrame, cell: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Vectors and queries with the keys that bring every pair of blocks together once.

    Each block of vectors has a column of the grid and goes to all its rows;
    each block of queries has a row and goes to all columns.
    """
    rows, columns = (max(1, -(-side.count() // size)) for side, size in zip((asked, data), cell))
    return (data.select("*", F.pmod(F.xxhash64("ids"), F.lit(columns)).cast("int").alias("column"),
                        F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row")),
            asked.select("*", F.pmod(F.xxhash64("query_ids"), F.lit(rows)).cast("int").alias("row"),
                         F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS,
          cell: tuple[int, int] = CELL) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with other ids' vectors.

    Both inputs have ``vec_id`` and the integer array ``v``; only vectors of
    equal length are compared.  Ranks start at 1, ties go to the smaller
    ``vec_id``, and a query with fewer candidates gets them all.
    """
    data = durable(_blocks(vectors, block_rows))
    asked = durable(_blocks(queries, block_rows).select(
        F.monotonically_increasing_id().alias("block"), "width", F.col("ids").alias("query_ids"),
        F.col("data").alias("query_data")))
    data, asked = _grid(data, asked, cell)
    meet = ["width", "row", "column"]

    def local_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def lists() -> Iterator[pd.DataFrame]:
            for block, (ids, scores) in best.items():
                found = pd.DataFrame({"block": block, "query_id": np.repeat(ids, scores.shape[1]), "score": scores.ravel()})
                yield found[found["score"] != LOWEST]
            best.clear()

        for batch in batches:
            for row in batch.itertuples():
                ids, _, scores, itself = _scored(row)
                scores = np.where(itself, LOWEST, scores)
                if row.block in best:
                    scores = np.hstack([best[row.block][1], scores])
                most = min(k, scores.shape[1])
                best[row.block] = ids, np.partition(scores, -most, axis=1)[:, -most:]
                if len(best) >= HELD:
                    yield from lists()
        yield from lists()

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (data.join(asked, meet).mapInPandas(local_scores, "block long, query_id long, score long")
               .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
               .groupBy("block", "query_id").agg(F.min("score").alias("cutoff"))
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("query_id", "cutoff"))).alias("cutoffs"))
               .select("block", F.col("cutoffs.query_id").alias("cut_ids"), F.col("cutoffs.cutoff").alias("cuts")))

    def sufficient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                asked_ids, ids, scores, itself = _scored(row)
                place = np.searchsorted(row.cut_ids, asked_ids).clip(max=len(row.cut_ids) - 1)
                answered = row.cut_ids[place] == asked_ids
                query, at = np.nonzero((scores >= row.cuts[place][:, None]) & ~itself & answered[:, None])
                found = pd.DataFrame({"query_id": asked_ids[query], "vec_id": ids[at], "score": scores[query, at]})
                # Of equal scores only a block's k smallest ids can still count.
                found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield found.groupby("query_id").head(k)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (data.join(asked.join(cutoffs, "block"), meet)
            .mapInPandas(sufficient, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

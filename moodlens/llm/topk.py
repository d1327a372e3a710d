"""Exact top-k inner products, pruned by norms and rotated partial sums.

Vectors are sorted by descending length and cut into blocks.  The longest block
gives every query a first threshold; a block is skipped for a query when even the
product of their lengths stays below it.  Inside a block, vectors are rotated by
the singular vectors of the whole table, so that a few leading coordinates carry
most of a product; the Cauchy-Schwarz bound on the remaining ones discards most
candidates before their exact integer product is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.session import ship_package, written

# Vectors per block, of candidates and of queries.
BLOCK = 8192


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: every component x as ``floor(scale * x)``.

    Null vectors and those with a null or non-finite component are left out.
    """
    sound = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return embeddings.where(sound).select(
        F.col("vec_id").cast("long"),
        F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as long))").alias("v"),
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Singular directions of the whole table, strongest first, from its summed outer products."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch["v"], width).astype(float)
            total += m.T @ m
        yield pd.DataFrame({"part": [total.ravel()]})

    parts = vectors.select("v").mapInPandas(run, "part array<double>")
    sums = parts.select(F.posexplode("part").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
    gram = np.zeros(width * width)
    for r in sums.collect():  # width * width numbers
        gram[r["at"]] = r["x"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(ids) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return np.lexsort((ids, -scores))


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
    rotation: np.ndarray, k: int, lead: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its best ids and scores in a block, at or above the query's floor."""
    turned, asked = rows @ rotation, queries @ rotation
    rest = np.linalg.norm(turned[:, lead:], axis=1)
    asked_rest = np.linalg.norm(asked[:, lead:], axis=1)
    longest = np.linalg.norm(turned, axis=1).max()
    lengths = np.linalg.norm(asked, axis=1)
    for q in range(len(queries)):
        slack = 1e-9 * (1 + lengths[q] * longest)  # of the floating-point bounds
        if lengths[q] * longest + slack < floors[q]:
            continue
        bound = turned[:, :lead] @ asked[q, :lead] + rest * asked_rest[q] + slack
        floor = floors[q]
        if len(ids) > 4 * k:
            # The most promising candidates raise the floor for the others.
            first = np.argpartition(bound, -2 * k)[-2 * k :]
            first = first[ids[first] != query_ids[q]]
            floor = max(floor, np.sort(rows[first] @ queries[q])[-k])
        left = np.flatnonzero((bound >= floor) & (ids != query_ids[q]))
        scores = rows[left] @ queries[q]
        top = _best(ids[left], scores, k)
        top = top[scores[top] >= floors[q]]
        yield q, ids[left][top], scores[top]


def top_products(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256, lead: int = 16) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Queries are the rows whose ``vec_id`` is divisible by ``every``.  Scores are
    exact integers; ties go to the smaller ``vec_id``.  A vector shorter than
    others counts as padded with zeros.  Of equal vectors only the ``k + 1``
    smallest ids can be among the results, so only those are searched.  Repeated rows
    count once; null ids and unsound vectors take no part.  Queries without candidates, and empty
    tables, give no rows.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = written(spark, integer_vectors(embeddings, scale).where("vec_id is not null").distinct(), "vectors")
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    rotation = _rotation(vectors, width)
    alike = Window.partitionBy("v").orderBy("vec_id")
    length = F.expr("aggregate(v, 0D, (s, x) -> s + cast(x as double) * x)")
    rows = vectors.withColumn("n", F.row_number().over(alike)).where(f"n <= {k + 1}").select("vec_id", "v", length.alias("length"))
    rows = written(spark, rows, "search-vectors")
    blocks = max(1, -(-rows.count() // BLOCK))
    by_length = rows.repartitionByRange(blocks, F.desc("length"), "vec_id")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), BLOCK):
                own = batch.iloc[part : part + BLOCK]
                yield pd.DataFrame({
                    "longest": [own["length"].max()],
                    "ids": [own["vec_id"].to_numpy(np.int64).tobytes()],
                    "rows": [_matrix(own["v"], width).tobytes()],
                })

    packed = "longest double, ids binary, rows binary"
    candidates = written(spark, by_length.mapInPandas(pack, packed), "search-blocks")
    asked = vectors.where(F.col("vec_id") % every == 0)

    def pack_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "query_ids": [batch["vec_id"].to_numpy(np.int64).tobytes()],
                "queries": [_matrix(batch["v"], width).tobytes()],
                "floors": [batch["floor"].fillna(-np.inf).to_numpy(np.float64).tobytes()],
            })

    def query_blocks(floors: DataFrame) -> DataFrame:
        """All queries in blocks, each with the score that its results must reach."""
        known = asked.join(floors, "vec_id", "left").select("vec_id", "v", F.col("floor").cast("double"))
        return written(
            spark, known.mapInPandas(pack_queries, "query_ids binary, queries binary, floors binary"), "search-queries"
        )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids, query_ids = np.frombuffer(r.ids, np.int64), np.frombuffer(r.query_ids, np.int64)
                block = np.frombuffer(r.rows, np.int64).reshape(-1, width)
                queries = np.frombuffer(r.queries, np.int64).reshape(-1, width)
                floors = np.frombuffer(r.floors, np.float64)
                found = list(search_block(queries, query_ids, floors, block, ids, rotation, k, min(lead, width)))
                yield pd.DataFrame({
                    "query_id": np.repeat(query_ids[[q for q, _, _ in found]], [len(i) for _, i, _ in found]),
                    "vec_id": np.concatenate([i for _, i, _ in found] or [np.empty(0, np.int64)]),
                    "score": np.concatenate([s for _, _, s in found] or [np.empty(0, np.int64)]),
                })

    found = "query_id long, vec_id long, score long"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # The longest vectors give each query its first floor: the k-th best product with them.
    top = candidates.orderBy(F.desc("longest"), "ids").limit(1)
    first = query_blocks(spark.createDataFrame([], "vec_id long, floor long")).crossJoin(top).mapInPandas(search, found)
    floors = first.withColumn("rank", F.row_number().over(best)).where(f"rank = {k}")
    ready = query_blocks(floors.select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor")))
    # Blocks of queries against blocks of rows: the search is over all rows by definition.
    hits = candidates.repartition(blocks).crossJoin(ready).mapInPandas(search, found)
    return hits.withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}").select(
        "query_id", "rank", "vec_id", "score"
    )

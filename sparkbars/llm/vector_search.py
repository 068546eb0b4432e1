"""Exact top-k search by inner product with MaxScore over dimension-wise postings.

Every dimension is a term whose postings are its values in a shard of vectors. The largest amount
that a term can add to a score splits a query's terms in two: the non-essential ones could not lift
a vector into the best k by themselves. Essential postings are read for all vectors, the others only
for vectors that can still compete. The best k of every shard are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of one shard and queries of one block, which meet in one task.
SHARD_ROWS, QUERY_ROWS = 16_384, 1_024
#: Vectors between two updates of the score to beat, and terms between two looks at who still competes.
SPAN, TERMS = 4_096, 8


def whole_vector(column: Column) -> Column:
    """True for a vector that is not null and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(column.isNotNull() & F.forall(column, finite), F.lit(False))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as floats, which hold these integers exactly; a shorter row ends in zeros."""
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    flat = rows.values.to_numpy()[rows.offsets[0].as_py():rows.offsets[-1].as_py()]
    found = np.zeros((len(rows), width))
    found[np.repeat(np.arange(len(rows)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return found


def best_of_shard(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, highest: np.ndarray,
                  lowest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's best ``k`` vectors of a shard, ties to the smaller id."""
    bounds = np.maximum(query * highest, query * lowest)
    order = np.argsort(-bounds)
    rest = np.concatenate([np.cumsum(bounds[order][::-1])[::-1], [0.0]])  # what the terms from here on add at most
    kept_ids, kept_scores, beat = np.zeros(0, np.int64), np.zeros(0), -np.inf
    for at in range(0, len(ids), SPAN):
        # Beyond this many terms the others together stay below the score to beat.
        essential = int(np.argmax(rest < beat)) if beat > 0 else len(order)
        terms = order[:essential]
        scores = query[terms] @ postings[terms, at:at + SPAN]
        places = np.arange(at, at + len(scores))
        while True:
            competes = scores + rest[essential] >= beat
            scores, places = scores[competes], places[competes]
            if essential == len(order) or not len(places):
                break
            terms = order[essential:essential + TERMS]
            scores = scores + query[terms] @ postings[terms[:, None], places]
            essential += len(terms)
        other = ids[places] != own
        kept_ids = np.concatenate([kept_ids, ids[places][other]])
        kept_scores = np.concatenate([kept_scores, scores[other]])
        best = np.lexsort((kept_ids, -kept_scores))[:k]
        kept_ids, kept_scores = kept_ids[best], kept_scores[best]
        if len(best) == k:
            beat = kept_scores[-1]
    return kept_ids, kept_scores


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query.

    Both tables have ``vec_id`` and ``values`` (array<long>, no nulls). A query never finds the
    vector with its own id; ties go to the smaller id. Shards meet blocks of queries, so no task
    holds more than ``SHARD_ROWS`` vectors or so. No queries or no vectors give no rows.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    own = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))
    asked = queries.select("vec_id", "values", own(blocks, "query").alias("block"), every(shards).alias("shard"))
    held = vectors.select("vec_id", "values", own(shards, "vector").alias("shard"), every(blocks).alias("block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(asked) and len(held):
            width = max(int(np.diff(chunk.offsets.to_numpy()).max(initial=0)) for table in (asked, held) for chunk in table["values"].chunks)
            ids, postings = held["vec_id"].to_numpy(), np.ascontiguousarray(matrix(held["values"], width).T)
            highest, lowest = postings.max(axis=1), postings.min(axis=1)
            for query_id, query in zip(asked["vec_id"].to_numpy(), matrix(asked["values"], width)):
                best, scores = best_of_shard(query, query_id, ids, postings, highest, lowest, k)
                found.append((np.full(len(best), query_id), best, scores.astype(np.int64)))
        columns = [np.concatenate(column) for column in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, in units of 1/64."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(whole_vector(F.col("embedding")))
    units = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = embeddings.select("vec_id", units.alias("values"))
    return top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)

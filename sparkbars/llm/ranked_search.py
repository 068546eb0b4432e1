"""Ranked lexical search over a length-stratified index.

A document's score depends on its length only through a small integer, its normaliser. Documents
with equal normalisers form a stratum. Within a stratum the postings of a term are ordered by how
often it occurs, so what an occurrence count is worth is worked out once for all documents that
share it, and the last count of a term bounds what it can add. Strata are visited by their bounds,
highest first, until none can reach the scores already found.

The index holds the terms that the queries ask for. Documents are dealt into shards by normaliser,
a large stratum into several, and the best documents of all shards are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.llm.shared import byte_view, read_documents, steps, stored, text_steps, texts_of
from sparkbars.llm.words import byte_set, divided, places, words_in

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Text of the queries that are answered in one pass over the documents.
QUERY_BYTES = 1 << 20
#: Documents and postings that are indexed and searched at a time.
SHARD_ROWS, SHARD_POSTINGS = 16_384, 4 << 20
#: Strata of the first visit of a query; every further visit takes twice as many.
FIRST_STRATA = 4
#: A normaliser is this much for a document of average length, a quarter of it in proportion to the length.
AVERAGE, BY_LENGTH = 100, 25
#: A term that occurs tf times is worth IMPACT * tf div (1000 * tf + 12 * normaliser).
IMPACT = 1_000_000_000


def query_terms(text: str | None) -> Counter[bytes]:
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    return Counter(words_in(data, np.array([0, len(data)]), TERM)[0].to_pylist())


def count_terms(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Number of terms of every document, and the places in ``vocabulary`` of those it knows with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, width = pa.array(vocabulary, pa.binary()), max(len(vocabulary), 1)
        for batch in text_steps(batches):
            data, begins = byte_view(batch.column("text"))
            parts, owner = divided(data, begins, ~TERM)
            sizes, found = np.zeros(len(batch), np.int64), [np.zeros(0, np.int64)]
            for first, last in steps(parts):
                terms, before = words_in(data[parts[first]:parts[last]], parts[first:last + 1] - parts[first], TERM)
                row = np.repeat(owner[first:last], np.diff(before))
                sizes += np.bincount(row, minlength=len(batch))
                code = pc.index_in(terms, known).fill_null(-1).to_numpy()
                found.append((row * width + code)[code >= 0])
            keys, times = np.unique(np.concatenate(found), return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * width), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (keys % width, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "n_terms", "terms", "times"])

    return documents.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>")


class Shard:
    """Postings of some documents by term, stratum and occurrences.

    A run holds the postings that agree in all three, a cell the runs of one term in one stratum.
    """

    def __init__(self, rows: pa.Table, vocabulary_size: int):
        self.ids = rows["doc_id"].to_numpy()
        levels, stratum = np.unique(rows["normaliser"].to_numpy(), return_inverse=True)
        self.strata = len(levels)
        terms, times = (rows[name].combine_chunks() for name in ("terms", "times"))
        row = np.repeat(np.arange(len(self.ids)), pc.list_value_length(terms).to_numpy())
        terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        order = np.lexsort((times, stratum[row], terms))
        self.row, terms, times = row[order], terms[order], times[order]
        stratum = stratum[self.row]
        new_cell, new_run = np.ones(len(order), bool), np.ones(len(order), bool)
        new_cell[1:] = (terms[1:] != terms[:-1]) | (stratum[1:] != stratum[:-1])
        new_run[1:] = new_cell[1:] | (times[1:] != times[:-1])
        run, cell = np.flatnonzero(new_run), np.flatnonzero(new_cell)
        self.runs, self.cells = np.append(run, len(order)), np.append(np.searchsorted(run, cell), len(run))
        self.impact = IMPACT * times[run] // (1000 * times[run] + 12 * levels[stratum[run]])
        self.cell_stratum, self.cell_bound = stratum[cell], self.impact[self.cells[1:] - 1]
        self.terms = np.searchsorted(terms[cell], np.arange(vocabulary_size + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of the documents given and those of this shard, equal scores by the smaller id."""
        cells = places(self.terms[terms], self.terms[terms + 1])
        weight = np.repeat(weights, self.terms[terms + 1] - self.terms[terms])
        bounds = np.zeros(self.strata, np.int64)
        np.add.at(bounds, self.cell_stratum[cells], weight * self.cell_bound[cells])
        order, first, width = np.argsort(-bounds, kind="stable"), 0, FIRST_STRATA
        while True:
            beat = scores[-1] if len(scores) == k else 1
            visit = order[first:first + width]
            visit = visit[bounds[visit] >= beat]
            if not len(visit):
                return ids, scores
            chosen = np.isin(np.arange(self.strata), visit)[self.cell_stratum[cells]]
            begin, end = self.cells[cells[chosen]], self.cells[cells[chosen] + 1]
            runs = places(begin, end)
            worth = np.repeat(weight[chosen], end - begin) * self.impact[runs]
            begin, end = self.runs[runs], self.runs[runs + 1]
            found = np.zeros(len(self.ids), np.int64)
            np.add.at(found, self.row[places(begin, end)], np.repeat(worth, end - begin))
            reached = np.flatnonzero(found >= beat)
            ids, scores = np.concatenate([ids, self.ids[reached]]), np.concatenate([scores, found[reached]])
            kept = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[kept], scores[kept]
            first, width = first + width, 2 * width


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches gathered until they hold the documents or postings of one shard."""
    held, rows, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, postings = rows + len(batch), postings + len(batch.column("terms").flatten())
        if rows >= SHARD_ROWS or postings >= SHARD_POSTINGS:
            yield pa.Table.from_batches(held)
            held, rows, postings = [], 0, 0
    if rows:
        yield pa.Table.from_batches(held)


def answer(asked: dict[int, Counter[bytes]], documents: DataFrame, k: int) -> DataFrame:
    """The best documents of every shard for each query, at least the ``k`` best of all."""
    vocabulary = sorted(set().union(*asked.values()))
    counted = stored(count_terms(documents, vocabulary), "counted_terms")
    total, length = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * count + 1))) for count in holding.tolist()], np.int64)
    place = {term: at for at, term in enumerate(vocabulary)}
    queries = [(item, np.array([place[term] for term in terms], np.int64), np.array(list(terms.values()), np.int64)) for item, terms in asked.items()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for rows in shards(batches):
            shard = Shard(rows, len(vocabulary))
            best = [shard.best(terms, weight[terms] * times, k, *found) for (_, terms, times), found in zip(queries, best)]
        items = np.repeat([item for item, _, _ in queries], [len(ids) for ids, _ in best]).astype(np.int64)
        columns = [items, *(np.concatenate(column) for column in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["item_id", "doc_id", "score"])

    normaliser = F.expr(f"{AVERAGE - BY_LENGTH} + ({BY_LENGTH} * n_terms * {total}L) div {max(length or 0, 1)}L")
    strata = counted.where(F.size("terms") > 0).select("doc_id", normaliser.alias("normaliser"), "terms", "times")
    return strata.repartitionByRange(max(1, -(-total // SHARD_ROWS)), "normaliser", F.xxhash64("doc_id")).mapInArrow(
        search, "item_id long, doc_id long, score long")


def rank_documents(queries: DataFrame, documents: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` documents that fit each query best.

    ``queries`` have ``item_id`` and ``text``, ``documents`` have ``doc_id`` and ``text``; other columns are
    ignored. A score above 0 takes one common term. Equal scores are ranked by the smaller id. A null
    or empty text has no terms and is neither found nor answered. Rows without an id take no part. A
    repeated document row counts as one more document; of several rows with one ``item_id`` the smallest
    text counts. Texts of any length are read whole.

    Queries are read by the driver in blocks of about ``QUERY_BYTES`` of text, each one pass over the documents.
    """
    queries = queries.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    documents = texts_of(documents.where("doc_id is not null"))
    blocks = max(1, -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            found = found.union(answer({row["item_id"]: query_terms(row["text"]) for row in rows}, documents, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/benchmark.parquet"), read_documents(spark, tables_dir))

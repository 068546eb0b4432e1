"""Documents whose sets of word n-grams overlap, by blocks of a sparse matrix product.

The product of the document by n-gram incidence matrix with its transpose holds the overlap of every
pair. Only pairs with a large enough overlap for their sizes are wanted, and that bound says which
blocks of the product can hold any: if the n-grams are dealt into d + s + 1 classes, two sets that differ
in at most d n-grams agree wholly in s + 1 of them. Each set can thus leave out its s smallest classes,
in which unlike sets agree by chance, and still shares another one with every set it is linked with.
Documents that agree in a class are multiplied with each other, overlaps are added up n-gram by n-gram,
and pairs below the bound of their sizes are discarded. No link is lost.

Equal sets count as one row of the matrix. Rows that agree in a class are first multiplied with one of
them, the centre, which joins groups of copies with one comparison each. Only where rows around a centre
still fall into several parts are the smaller parts multiplied with all the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.components import connected_components
from sparkbars.llm.frequent_hashes import SUMMARY_COLUMNS, marked, partition_bits, summaries, surviving
from sparkbars.llm.near_duplicates import shingle_sets
from sparkbars.llm.shared import mix, read_documents, stored, text_steps, texts_of
from sparkbars.llm.words import places

NGRAM_WORDS, LEAST_PERCENT = 3, 90
#: N-grams of the documents on both sides of a block of the product, about, and overlaps that are added up at a time.
BLOCK_NGRAMS, OVERLAPS = 1 << 20, 1 << 23
#: One class is left out for so many that linked sets may differ in, and one more.
SPARE = 4
#: Largest set that the size classes provide for.
MOST_NGRAMS = 1 << 40
CLASS, SIZE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest size of every size class, and in how many n-grams linked sets can differ if the larger one lies in it.

    Linked sets lie in the same size class or in neighbouring ones.
    """
    edges = [1]
    while edges[-1] < MOST_NGRAMS:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges[:-1]), np.array([2 * (edge - 1) * (100 - percent) // (100 + percent) for edge in edges[1:]])


def class_keys(ngrams: np.ndarray, begins: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every set end to end, equal where two sets agree in a class of n-grams, and where each set's keys begin.

    A set has the keys of its own size class and of the next one. Sets too small to be linked with any but their equals have none.
    """
    edges, differ = size_classes(percent)
    sizes = np.diff(begins)
    full = np.flatnonzero(sizes)
    own = np.searchsorted(edges, sizes[full], side="right") - 1
    level = np.stack([own, own + 1], axis=1).ravel()
    spare = differ[level] // SPARE + 1
    classes = differ[level] + spare + 1
    first = np.cumsum(classes) - classes
    keys, held = np.zeros(int(classes.sum()), np.uint64), np.zeros(int(classes.sum()), np.int64)
    spread, row = mix(ngrams + SIZE), np.repeat(np.arange(len(full)), sizes[full])
    for group in (2 * row, 2 * row + 1):
        at = first[group] + ((ngrams >> np.uint64(32)) * classes.astype(np.uint64)[group] >> np.uint64(32)).astype(np.int64)
        np.add.at(keys, at, spread)
        held += np.bincount(at, minlength=len(held))
    group = np.repeat(np.arange(len(level)), classes)
    number = np.arange(len(keys)) - first[group]
    keys = mix(keys + mix(level.astype(np.uint64)[group] * SIZE + number.astype(np.uint64) * CLASS))
    kept = np.zeros(len(keys), bool)
    kept[np.lexsort((held, group))] = (number >= spare[group]) & (differ[level] > 0)[group]
    count = np.bincount(full[group[kept] // 2], minlength=len(sizes))
    return keys[kept], np.append(0, np.cumsum(count))


def signed_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size, digest of the set and class keys of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            ngrams, begins = shingle_sets(batch.column("text"), words)
            keys, first = class_keys(ngrams, begins, percent)
            digests = [hashlib.blake2b(ngrams[one:two].tobytes(), digest_size=16).digest() for one, two in zip(begins, begins[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(begins)), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys.view(np.int64)))],
                ["doc_id", "n_shingles", "digest", "keys"])

    return texts_of(documents).mapInArrow(sign, "doc_id long, n_shingles long, digest binary, keys array<long>")


def shared_keys(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``key`` of the keys that several sets have, and a few others."""
    total = sets.agg(F.sum(F.size("keys"))).first()[0] or 0
    part_bits = partition_bits(total)
    keys_of = lambda batch: batch.column("keys").flatten().to_numpy().view(np.uint64)
    summed = sets.select("keys").mapInArrow(lambda batches: summaries((keys_of(batch) for batch in batches), part_bits), SUMMARY_COLUMNS)
    bits = sets.sparkSession.sparkContext.broadcast(surviving(summed, 2, total))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = keys_of(batch)
            kept = np.flatnonzero(marked(bits.value, keys))
            row = pa.array(np.searchsorted(np.cumsum(batch.column("keys").value_lengths().to_numpy()), kept, side="right"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("n_shingles").take(row), pa.array(keys[kept].view(np.int64))],
                ["doc_id", "n_shingles", "key"])

    return sets.select("doc_id", "n_shingles", "keys").mapInArrow(keep, "doc_id long, n_shingles long, key long")


def product_links(ids: np.ndarray, sets: tuple, other_ids: np.ndarray, others: tuple, percent: int) -> list[tuple[int, int]]:
    """Links between rows and columns of one block, enough of them to join all that are linked."""
    (ngrams, begins), (columns, column_begins) = sets, others
    sizes, column_sizes = np.diff(begins), np.diff(column_begins)
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], np.repeat(np.arange(len(column_sizes)), column_sizes)[order]
    first, last = np.searchsorted(columns, ngrams), np.searchsorted(columns, ngrams, side="right")
    met = np.append(0, np.cumsum(last - first))[begins]
    part, links, row = np.arange(len(other_ids)), [], 0
    while row < len(ids):
        # As many rows at a time as meet a bounded number of columns' n-grams.
        end = max(row + 1, min(int(np.searchsorted(met, met[row] + OVERLAPS, side="right")) - 1, row + max(1, OVERLAPS // len(other_ids))))
        inner = slice(begins[row], begins[end])
        hits = last[inner] - first[inner]
        place = np.repeat(np.repeat(np.arange(end - row), sizes[row:end]), hits) * len(other_ids) + owner[places(first[inner], last[inner])]
        overlap = np.bincount(place, minlength=(end - row) * len(other_ids)).reshape(end - row, -1)
        linked = (100 + percent) * overlap >= percent * (sizes[row:end, None] + column_sizes)
        for at in np.flatnonzero(linked.any(axis=1)):
            reached = np.flatnonzero(linked[at])
            parts, one_each = np.unique(part[reached], return_index=True)
            links += [(int(ids[row + at]), int(other_ids[column])) for column in reached[one_each]]
            part[np.isin(part, parts)] = parts[0]
        row = end
    return links


def multiplied(rows: DataFrame, columns: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) in the blocks of a product, whose sides are given as ``block``, ``doc_id`` and ``n_shingles``."""
    sides = rows.select("block", "doc_id", "n_shingles", F.lit(True).alias("row"), F.lit(False).alias("column")).union(
        columns.select("block", "doc_id", "n_shingles", F.lit(False), F.lit(True)))
    sides = stored(sides.distinct(), "block_sides")
    tasks = (sides.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_NGRAMS + 1
    dealt = sides.groupBy(F.pmod("block", F.lit(tasks)).alias("task"), "doc_id").agg(F.bool_or("row").alias("row"), F.bool_or("column").alias("column"))

    def multiply(group: pa.Table) -> pa.Table:
        sides = [group.filter(group[side]) for side in ("row", "column")]
        links = []
        if all(map(len, sides)):
            ids = [side["doc_id"].to_numpy() for side in sides]
            sets = [shingle_sets(pa.concat_arrays(side["text"].chunks), words) for side in sides]
            links = product_links(ids[0], sets[0], ids[1], sets[1], percent)
        return pa.table({name: pa.array([link[at] for link in links], pa.int64()) for at, name in enumerate("ab")})

    return dealt.join(texts, "doc_id").groupBy("task").applyInArrow(multiply, "a long, b long")


def open_blocks(members: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and columns of the blocks in which members of one key meet that still fall into several parts.

    The members of all keys with the same centre are one group, as documents that agree in one class mostly agree in
    many. All outside a group's largest part meet all of the group. Both sides of a large group are dealt into several blocks.
    """
    grouped = members.where("members > 2").select(F.col("centre").alias("key"), "doc_id", "n_shingles").distinct()
    placed = grouped.join(parts.withColumnRenamed("component_id", "part"), "doc_id", "left")
    placed = stored(placed.select("key", "doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("part")), "placed_members")
    sums = placed.groupBy("key", "part").agg(F.sum("n_shingles").alias("size")).groupBy("key").agg(
        F.max_by("part", F.struct("size", "part")).alias("largest"), F.sum("size").alias("all"), F.max("size").alias("most")).where("all > most")
    bands = lambda size: F.ceil(size / (BLOCK_NGRAMS // 2))
    placed = placed.join(sums.select("key", "largest", bands(F.col("all") - F.col("most")).alias("down"), bands(F.col("all")).alias("across")), "key")
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    block = F.xxhash64("key", "row", "column").alias("block")
    rows = placed.where("part <> largest").withColumn("row", own("down")).withColumn("column", every("across"))
    columns = placed.withColumn("column", own("across")).withColumn("row", every("down"))
    return rows.select(block, "doc_id", "n_shingles"), columns.select(block, "doc_id", "n_shingles")


def ngram_components(documents: DataFrame, words: int = NGRAM_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a document is linked with.

    Two documents are linked if their sets of ``words``-word n-grams have at least ``percent`` (50 to 99) of
    their union in common; components follow chains of links. A text with fewer words is one n-gram as a
    whole. A null, empty or blank text has none and is linked with nothing. Repeated rows count as equal
    texts; other columns are ignored. Texts of any length are read whole.
    """
    signed = stored(signed_sets(documents, words, percent), "signed_sets")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    sets = stored(signed.join(classes.select(F.col("class_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"]), "distinct_sets")
    keys = stored(shared_keys(sets), "shared_keys")
    centre = F.min(F.struct(F.xxhash64("doc_id"), "doc_id", "n_shingles")).alias("centre")
    groups = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), centre).where("members > 1")
    members = stored(keys.join(groups, "key").select("key", "doc_id", "n_shingles", "members", "centre.*").toDF(
        "key", "doc_id", "n_shingles", "members", "_", "centre", "centre_size").drop("_"), "class_members")
    texts = stored(texts_of(documents).join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "member_texts")

    fits = f"100 * least(n_shingles, centre_size) >= {percent} * greatest(n_shingles, centre_size) AND doc_id <> centre"
    share = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") * F.col("centre_size") / BLOCK_NGRAMS))
    to_centre = members.where(fits).withColumn("block", F.xxhash64("centre", share))
    parts = connected_components(multiplied(
        to_centre, to_centre.select("block", F.col("centre").alias("doc_id"), F.col("centre_size").alias("n_shingles")), texts, words, percent))
    between = multiplied(*open_blocks(members, parts), texts, words, percent)

    joined = connected_components(parts.where("doc_id <> component_id").toDF("a", "b").union(between)).withColumnRenamed("doc_id", "class_id")
    classes = classes.join(joined, "class_id", "left").select("digest", F.coalesce("component_id", "class_id").alias("component_id"))
    return signed.where("n_shingles > 0").select("doc_id", "n_shingles", "digest").join(classes, "digest").select("doc_id", "n_shingles", "component_id").union(
        signed.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document over three-word n-grams, nine tenths of them in common."""
    return ngram_components(read_documents(spark, tables_dir))

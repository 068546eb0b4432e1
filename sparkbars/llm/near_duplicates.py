"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under every hash function it keeps both the smallest
and the largest value, so half the evaluations give a signature of full length. Documents that agree
in one band of the signature are candidates, and every link is confirmed on the full sets.

Equal sets are one class from the start. Within a band's bucket, documents are first compared with
one of them, a different one in each bucket, which joins groups of copies with one comparison per
document. Where the members of a bucket still fall into several parts, those outside the bucket's
largest part are compared with all the others tile by tile, and only the links that join parts are
kept. Candidates share a bucket, so no link between parts is lost. Copies are never paired with all
other copies, and unlike documents that chance candidates connect are never compared as one group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.components import connected_components
from sparkbars.llm.shared import byte_view, mix, read_documents, stored, text_steps, texts_of

SHINGLE_WORDS = 5
#: Links have at least this percentage of all their shingles in common.
LEAST_PERCENT = 80
#: A pair at 80 percent shares no band with a chance of 3 in a million.
BANDS, BAND_VALUES = 24, 4
HASHES = BANDS * BAND_VALUES // 2
#: Documents on each side of a tile in which the members of buckets are compared.
TILE_DOCUMENTS = 1024
#: Tasks among which the members of one bucket larger than a tile are dealt when they look up its size.
BUCKET_SHARES = 64
#: Text whose bytes are hashed at a time.
SPAN_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_random = np.random.default_rng(2)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A to Z count as a to z
PLACE, WORD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
FACTORS = _random.integers(1, 1 << 63, HASHES, np.uint64) | np.uint64(1)
SUMMANDS = _random.integers(1, 1 << 63, HASHES, np.uint64)


def word_hashes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and the number of words before each text (one more at the end)."""
    solid = ~SPACE[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    inner = begins[:-1][np.diff(begins) > 0]
    start[inner] = solid[inner]
    starts = np.flatnonzero(start)
    hashed = np.zeros(len(starts), np.uint64)
    cut = np.append(np.searchsorted(starts, np.arange(0, len(data), SPAN_BYTES)), len(starts))
    for first, last in zip(cut[:-1], cut[1:]):
        if first == last:
            continue
        end = starts[last] if last < len(starts) else len(data)
        at = np.flatnonzero(solid[starts[first]:end]) + starts[first]
        bounds = np.searchsorted(at, starts[first:last])
        place = np.arange(len(at)) - np.repeat(bounds, np.diff(np.append(bounds, len(at))))
        powers = np.cumprod(np.full(int(place.max()) + 1, PLACE))
        hashed[first:last] = np.add.reduceat(BYTE_VALUES[data[at]] * powers[place], bounds)
    return mix(hashed), np.searchsorted(starts, begins)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text end to end, and where each set begins.

    Texts with fewer words have their whole sequence as their one shingle; without words, none.
    """
    hashed, begins = word_hashes(*byte_view(column))
    counts = np.diff(begins)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashed)) - begins[row]
    length = np.minimum(counts, words)[row]  # words in the shingle that begins here
    begin = place + length <= counts[row]
    shingle = np.zeros(len(hashed), np.uint64)
    for step in range(words):
        more = np.flatnonzero(begin & (step < length))
        shingle[more] = shingle[more] * WORD + hashed[more + step]
    shingle, row = mix(shingle[begin]), row[begin]
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def signatures(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Smallest, then largest value of each hash function, for every non-empty set."""
    low, high = [], []
    for factor, summand in zip(FACTORS, SUMMANDS):
        values = shingles * factor + summand
        low.append(np.minimum.reduceat(values, begins))
        high.append(np.maximum.reduceat(values, begins))
    return np.stack(low + high, axis=1)


def sign_documents(documents: DataFrame, words: int) -> DataFrame:
    """Set size, a digest of the set and the band keys of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            shingles, begins = shingle_sets(batch.column("text"), words)
            sizes = np.diff(begins)
            full = np.flatnonzero(sizes)
            digests = np.full(len(sizes), None, object)
            digests[full] = [hashlib.blake2b(shingles[begins[at]:begins[at + 1]].tobytes(), digest_size=16).digest() for at in full]
            bands = np.full(len(sizes), None, object)
            if len(full):
                values = mix(signatures(shingles, begins[full]))
                keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for at in range(BAND_VALUES):
                    keys = mix(keys * WORD + values[:, at::BAND_VALUES])
                bands[full] = list(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return texts_of(documents).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have enough in common."""
    left, right = texts.toDF("a", "text"), texts.toDF("b", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            one, one_at = shingle_sets(batch.column("text"), words)
            two, two_at = shingle_sets(batch.column("other"), words)
            linked = []
            for at in range(len(batch)):
                a, b = one[one_at[at]:one_at[at + 1]], two[two_at[at]:two_at[at + 1]]
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other").mapInArrow(compare, "a long, b long")


def tile_sides(members: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents on the two sides of every tile: those outside their bucket's largest part, and all members.

    Only buckets whose members fall into several parts have tiles. Both sides of a large bucket are
    cut into tiles of a bounded number of documents, and small buckets share a tile.
    """
    large = F.col("members") > TILE_DOCUMENTS
    share = F.when(large, F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(BUCKET_SHARES))).otherwise(0).cast("long")
    every_share = F.explode(F.sequence(F.lit(0), F.when(large, BUCKET_SHARES - 1).otherwise(0)).cast("array<long>"))
    # One of two members is the centre, with which the other has been compared.
    placed = members.where("members > 2").select("doc_id", "key", share.alias("share"))
    placed = placed.join(parts.withColumnRenamed("component_id", "part"), "doc_id", "left")
    placed = stored(placed.withColumn("part", F.coalesce("part", "doc_id")), "bucket_parts")
    sizes = placed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("size")).groupBy("key").agg(
        F.max_by("part", F.struct("size", "part")).alias("largest"), F.sum("size").alias("members"),
        (F.sum("size") - F.max("size")).alias("others")).where("others > 0")
    sizes = stored(sizes, "open_buckets")
    tiles = lambda count: F.ceil(F.col(count) / TILE_DOCUMENTS)
    shared = -(-(sizes.agg(F.sum("members")).first()[0] or 0) // TILE_DOCUMENTS)
    home = F.when(large, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(max(shared, 1))))
    placed = placed.join(sizes.withColumn("share", every_share), ["key", "share"]).withColumn("home", home)
    own = lambda count: F.pmod(F.xxhash64("doc_id"), tiles(count)).cast("long")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), tiles(count) - 1))
    columns = ["home", "key", "part", "doc_id"]
    outside = placed.where("part <> largest").select(*columns, own("others").alias("row"), every("members").alias("column"))
    inside = placed.select(*columns, own("members").alias("column"), every("others").alias("row"))
    return outside, inside


def links_between_parts(members: DataFrame, parts: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the parts that the members of a bucket still fall into.

    Everything outside a bucket's largest part is compared with the whole bucket. A document returns
    one link for each part that it reaches, which is all that components need.
    """
    outside, inside = tile_sides(members, parts)

    def compare(outside: pa.Table, inside: pa.Table) -> pa.Table:
        found_a, found_b = [], []
        if len(outside) and len(inside):
            one, one_at = shingle_sets(pa.concat_arrays(outside["text"].chunks), words)
            two, two_at = shingle_sets(pa.concat_arrays(inside["text"].chunks), words)
            size = np.diff(two_at)
            order = np.argsort(two, kind="stable")
            two, owner = two[order], np.repeat(np.arange(len(size)), size)[order]
            key, part, ids = (inside[name].to_numpy() for name in ("key", "part", "doc_id"))
            for at, (own_key, own_part, doc_id) in enumerate(zip(*(outside[name].to_pylist() for name in ("key", "part", "doc_id")))):
                mine = one[one_at[at]:one_at[at + 1]]
                first, last = np.searchsorted(two, mine), np.searchsorted(two, mine, side="right")
                hits = last - first
                common = np.bincount(owner[np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())], minlength=len(size))
                linked = (100 * common >= percent * (len(mine) + size - common)) & (key == own_key) & (part != own_part)
                reached = ids[linked][np.unique(part[linked], return_index=True)[1]]
                found_a += [doc_id] * len(reached)
                found_b += reached.tolist()
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    tile = ["home", "row", "column"]
    return outside.join(texts, "doc_id").groupBy(*tile).cogroup(
        inside.toDF(*(f"{name}_" for name in inside.columns)).join(texts.toDF("doc_id_", "text"), "doc_id_")
        .toDF("doc_id_", *(f"{name}_" for name in inside.columns if name != "doc_id"), "text")
        .groupBy(*(f"{name}_" for name in tile))
    ).applyInArrow(lambda left, right: compare(left, right.rename_columns([name.removesuffix("_") for name in right.column_names])), "a long, b long")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a document is linked with.

    Documents are linked if their sets of ``words``-word shingles have at least ``percent`` of their
    union in common; components follow chains of links. A null or empty text has no shingle and is
    linked with nothing. Repeated rows count as equal texts; other columns are ignored.
    """
    signed = stored(sign_documents(documents, words), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    one_each = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    buckets = one_each.select("doc_id", F.explode("bands").alias("key"))
    centre = F.min(F.struct(F.xxhash64("doc_id", "key"), "doc_id"))["doc_id"]
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("members"), centre.alias("centre")).where("members > 1")
    members = stored(buckets.join(shared, "key"), "bucket_members")
    texts = stored(texts_of(documents).join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidate_texts")

    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    to_centre = members.where("doc_id <> centre").select(*pair("doc_id", "centre")).distinct()
    parts = connected_components(confirmed(to_centre, texts, words, percent))
    between = links_between_parts(members, parts, texts, words, percent)

    links = parts.where("doc_id <> component_id").toDF("a", "b").union(between)
    groups = connected_components(links).withColumnRenamed("doc_id", "class_id")
    classes = classes.join(groups, "class_id", "left").select("digest", F.coalesce("component_id", "class_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document over two-word shingles, and whether it is the one to keep."""
    found = near_duplicates(read_documents(spark, tables_dir), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

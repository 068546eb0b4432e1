"""Helpers of the text operators: reading documents, stored intermediate tables, text as arrays."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.session import stage_root

#: Text that one vectorised step holds at a time; a single longer row is a step of its own.
STEP_BYTES = 4 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def texts_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as an empty one."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def id_fold(column: str, folds: int) -> Column:
    """Fold of an id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the shared stage folder and read it back.

    Cuts the lineage: what follows reads files that every executor can reach, so a lost executor
    costs no recomputation and two readers of the table see the very same rows.
    """
    spark = df.sparkSession
    path = f"{stage_root(spark)}/llm/{uuid.uuid4().hex}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text or binary column end to end, and where each row begins (one more at the end)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[begins[0]:begins[-1]], begins - begins[0]


def steps(begins: np.ndarray, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``limit`` bytes each, or one longer row."""
    first, rows = 0, len(begins) - 1
    while first < rows:
        last = int(np.searchsorted(begins, begins[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def text_steps(batches: Iterator[pa.RecordBatch], limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches with a ``text`` column into batches of bounded text size."""
    for batch in batches:
        _, begins = byte_view(batch.column("text"))
        for first, last in steps(begins, limit):
            yield batch.slice(first, last - first)


def filtered(documents: DataFrame, accepted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``documents`` whose text is accepted, unchanged and without moving them."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            yield batch.filter(pa.array(accepted(batch.column("text").cast(pa.large_string()).fill_null(""))))

    return documents.mapInArrow(keep, documents.schema)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

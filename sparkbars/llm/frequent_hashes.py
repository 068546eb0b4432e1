"""Which of very many hashes may occur often, by mergeable Misra-Gries summaries.

Hashes are dealt into partitions by their first bits, and each partition keeps a summary with a
bounded number of counters, merged from the summaries of all tasks. Its capacity exceeds the
partition's mass divided by the frequency that is asked for, so no frequent hash can be lost, though
some others may stay. What survives is marked in a filter of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Hashes of one partition, about, and hashes that a task summarises at a time.
PARTITION_HASHES, SUMMARY_HASHES = 8 << 20, 4 << 20
#: Counters of a summary for each frequent hash that its partition could hold at most.
CAPACITY = 4
#: Hashes for each bit of the filter, and the most bits (64 MB). Beyond that it lets more rare hashes through.
HASHES_PER_BIT, MOST_FILTER_BITS = 4, 29


def partition_bits(hashes: int) -> int:
    """First bits of a hash that name its partition, for about so many hashes."""
    return max(1, (hashes // PARTITION_HASHES).bit_length())


def summary(hashes: list[np.ndarray], part_bits: int) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
    edges = np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)
    bounds = [*np.searchsorted(keys, edges).tolist(), len(keys)]
    keys, counts = (keys >> np.uint64(32 - part_bits)).astype(np.uint32), counts.astype(np.uint32)
    rows = [(at, keys[one:two].tobytes(), counts[one:two].tobytes()) for at, (one, two) in enumerate(zip(bounds, bounds[1:])) if one < two]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["part", "keys", "counts"])


def summaries(hashes: Iterator[np.ndarray], part_bits: int) -> Iterator[pa.RecordBatch]:
    """``part``, ``keys`` and ``counts`` of all hashes of a task, a row for each partition and summary."""
    held, size = [], 0
    for some in hashes:
        held.append(some)
        size += len(some)
        if size >= SUMMARY_HASHES:
            yield summary(held, part_bits)
            held, size = [], 0
    if size:
        yield summary(held, part_bits)


SUMMARY_COLUMNS = "part long, keys binary, counts binary"


def merged(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Misra-Gries summary of at most ``capacity`` counters, and how much every counter may have lost."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(keys) <= capacity:
        return keys, counts, 0
    lost = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    kept = counts > lost
    return keys[kept], counts[kept] - lost, lost


def frequent_keys(summaries: list[tuple[np.ndarray, np.ndarray]], least: int) -> np.ndarray:
    """Keys of a partition that may occur ``least`` times, every one that does among them."""
    capacity = CAPACITY * sum(int(counts.sum()) for _, counts in summaries) // least + 1
    kept, lost, waiting, size = (np.zeros(0, np.uint32), np.zeros(0, np.int64)), 0, [], 0
    for at, (keys, counts) in enumerate(summaries):
        waiting.append((keys, counts.astype(np.int64)))
        size += len(keys)
        if size >= capacity or at == len(summaries) - 1:
            *kept, more = merged(*(np.concatenate(column) for column in zip(kept, *waiting)), capacity)
            lost, waiting, size = lost + more, [], 0
    return kept[0][kept[1] + lost >= least]


def surviving(summed: DataFrame, least: int, hashes: int) -> np.ndarray:
    """One bit for every range of hashes: whether one that may occur ``least`` times lies in it. ``hashes`` are there about."""
    part_bits = partition_bits(hashes)
    width = max(3, min(MOST_FILTER_BITS, (hashes // HASHES_PER_BIT).bit_length()) - part_bits)

    def mark(group: pa.Table) -> pa.Table:
        numbers = lambda name: [np.frombuffer(value, np.uint32) for value in group[name].to_pylist()]
        bits = np.zeros(1 << width, bool)
        bits[frequent_keys(list(zip(numbers("keys"), numbers("counts"))), least) >> np.uint32(32 - width)] = True
        return pa.table({"part": group["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    found = np.zeros((1 << part_bits, (1 << width) // 8), np.uint8)
    for row in summed.groupBy("part").applyInArrow(mark, "part long, bits binary").toLocalIterator():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each hash."""
    place = hashes >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return (bits[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & 128 > 0

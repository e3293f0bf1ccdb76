"""NumPy helpers for text operators: bytes of Arrow string columns, rolling hashes, and rows that carry whole arrays.

Operators that look at every byte or word of a corpus send arrays, not single values, through Spark's shuffle: a row
holds a bucket number and, for each field, the packed values that fall into that bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Longest stretch that powers of the hash base are kept for.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, one after the other, and the n + 1 offsets between them."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def byte_codes(seed: int) -> np.ndarray:
    """A random odd 64-bit number for each byte value."""
    return np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse, modulo 2**64."""
    if not _powers:
        for base in (BASE, pow(BASE, -1, 2**64)):
            p = np.full(BLOCK + 1, base, dtype=np.uint64)
            p[0] = 1
            _powers.append(np.cumprod(p, dtype=np.uint64))
    return _powers[0], _powers[1]


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of at most BLOCK codes, for ``range_hash``."""
    out = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers()[0][:len(codes)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end], the same wherever the codes stand."""
    return mix((prefix[end] - prefix[start]) * powers()[1][start])


def window_hash(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` codes (a power of two)."""
    h, base, size = codes, BASE, 1
    while size < width:
        h = h[:-size] * np.uint64(base) + h[size:]
        base, size = base * base % 2**64, size * 2
    return mix(h)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:]) if width > size else x


def packed(bucket: np.ndarray, fields: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with the bytes of each field's values."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.empty(0, np.int64)
    ends = np.r_[cuts[1:], len(bucket)].astype(np.int64)
    columns = [pa.array(bucket[cuts].astype(np.int32), pa.int32())]
    for values in fields.values():
        values = values[order]
        columns.append(pa.array([values[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["bucket", *fields])


def packed_schema(fields: dict[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def unpacked(batches: Iterable[pa.RecordBatch], fields: dict[str, type]) -> dict[str, np.ndarray] | None:
    """All values of a partition's packed rows, field by field; None without rows."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in fields}
    for batch in batches:
        for name, kind in fields.items():
            parts[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
    if not parts[next(iter(fields))]:
        return None
    return {name: np.concatenate(values) for name, values in parts.items()}


def buckets(df: DataFrame) -> int:
    """Buckets to deal packed values to: as many as the session's shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def in_slices(batch: pa.RecordBatch, rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column of texts, in order, with A-Z as they are, and the n + 1 offsets between texts.

    Words are what stands between ASCII white space; null and empty texts have none.
    """
    trimmed = pc.ascii_trim_whitespace(column.cast(pa.large_string()).fill_null(""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = np.where(pc.binary_length(trimmed).to_numpy(zero_copy_only=False) > 0, pc.list_value_length(lists).to_numpy(zero_copy_only=False), 0)
    flat = pc.list_flatten(lists)
    return flat.filter(pc.greater(pc.binary_length(flat), 0)), np.r_[0, np.cumsum(counts)].astype(np.int64)


def portions(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text, or of one row, to bound what a task holds in memory."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        portion = np.cumsum(sizes) // most_bytes
        cuts = np.flatnonzero(np.r_[True, portion[1:] != portion[:-1]]).tolist() if batch.num_rows else []
        for i, j in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(i, j - i)

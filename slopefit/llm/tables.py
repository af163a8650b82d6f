"""Written intermediate tables, and runs of equal keys inside sorted Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.session import shared_dir


def cut(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This ends the lineage: a lost executor costs only the tasks that read the table, not the plan
    above it. Every call writes to a new folder, so earlier results stay readable.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/slopefit_llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A written ``table`` of narrow rows, marked for broadcast if it has at most ``most`` of them; a larger one is shuffled."""
    return F.broadcast(table) if table.count() <= most else table


def in_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut where a binary ``column`` reaches another ``most`` bytes, so that what a task makes of each stays small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        edges = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            yield batch.slice(lo, hi - lo)


def forget_long(memo: dict, words: Iterable[str], longest: int = 256) -> None:
    """Drop new ``words`` of more than ``longest`` characters from ``memo``, which is bounded by their number alone."""
    for word in [w for w in words if len(w) > longest]:
        memo.pop(word, None)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal integer ``keys``, from batches sorted by them; one run is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        starts = np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1
        edges = [0, *starts.tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            key = tuple(columns[lo].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def lists_of(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column as its concatenated values and the offsets between rows."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    lengths = [c.value_lengths().to_numpy(zero_copy_only=False) for c in chunks]
    return np.concatenate(values), np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64)


def to_lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """The inverse of :func:`lists_of`, from one array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))

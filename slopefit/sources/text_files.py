"""Tick lines from plain text files, in file order however large files are split for reading."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.shipping import ship_package


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``start``, where a line's split begins, by a number that grows from line to line of the file.

    The n-th line of a split begins at least n bytes after it, so split start plus n never reaches
    the next split's numbers; splits after the first also skip the line they begin in.
    """
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts = (batch.column(c).to_numpy() for c in ("file_id", "start"))
        edges = np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1])) + 1
        numbers = starts + (starts > 0)
        for lo, hi in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            split = (files[lo], starts[lo])
            seen = seen if split == last else 0
            numbers[lo:hi] += np.arange(seen, seen + hi - lo)
            last, seen = split, seen + hi - lo
        yield pa.RecordBatch.from_arrays([batch.column("file_id"), pa.array(numbers), batch.column("value")], ["file_id", "line_no", "value"])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_id, line_no, value`` of every line under ``path``, one text file or a folder of them.

    A file is named after its id (``17.txt``); any other name fails the read, as does a missing path. Lines end
    with a newline. ``line_no`` orders the lines of a file and has gaps.
    """
    name = F.col("_metadata.file_name")
    file_id = F.regexp_extract(name, r"^([0-9]+)(\.[^.]+)*$", 1).try_cast("long")
    named = F.coalesce(file_id, F.raise_error(F.concat(F.lit("not named after a file id: "), name)).cast("long"))
    lines = spark.read.text(path, lineSep="\n").select(named.alias("file_id"), F.col("_metadata.file_block_start").alias("start"), "value")
    ship_package(spark)
    return lines.mapInArrow(_number_lines, "file_id long, line_no long, value string")

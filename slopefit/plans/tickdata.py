"""Shared plan fragments over one folder of input tables.

:class:`TickData` builds, lazily and once per instance, the plans every tick
job starts from: distinct parsed lines, their classification, the cleaned
series with neighbours, and the strict (service) series. Until a job asks for
rows, lines are only counted.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from slopefit.operators import series as sr
from slopefit.operators.sequence import DEFAULT_FAN, DEFAULT_SPAN
from slopefit.session import read_table
from slopefit.sources.lines import parsed_lines

# Formula used by jobs that score "a formula" when the caller names none:
# var_0 times var_1.
DEFAULT_FORMULA = '{"function": "mul", "operands": [{"function": "var_0"}, {"function": "var_1"}]}'


class TickData:
    """Lazily built plans over ``tick_lines`` and ``tick_files`` in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN, file_id: int | None = None, fan: int = DEFAULT_FAN):
        self.spark = spark
        self.tables_dir = tables_dir
        self.span = span
        self.file_id = file_id
        self.fan = fan

    def _only_file(self, df: DataFrame) -> DataFrame:
        """Restrict to one file; the filter reaches the Parquet scan."""
        return df if self.file_id is None else df.where(F.col("file_id") == F.lit(self.file_id))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def tick_lines(self) -> DataFrame:
        return self._only_file(self.table("tick_lines"))

    @cached_property
    def tick_files(self) -> DataFrame:
        return self._only_file(self.table("tick_files"))

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct, parsed lines, for plans that read them once."""
        return parsed_lines(self.tick_lines, self.tick_files, self.span)

    @cached_property
    def parsed(self) -> DataFrame:
        """The same lines persisted, for plans that read them in several branches.

        Without it, every branch (first-line widths, per-file facts, several
        outputs) would rerun the copy-collapsing shuffle and the
        regular-expression parse. The cached plan keeps its hash partitioning
        on ``(file_id, bucket)``; blocks lost with an executor are recomputed
        from the Parquet lineage. Plans over :attr:`lines` that are made later read the persisted ones too.
        """
        return self.lines.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def classified(self) -> DataFrame:
        return sr.classify(self.lines)

    @cached_property
    def series(self) -> DataFrame:
        """Cleaned series with ``row_idx``, ``width`` and neighbour columns."""
        return sr.with_neighbours(sr.good_rows(self.classified), self.span, self.fan)

    @cached_property
    def quarantine(self) -> DataFrame:
        return sr.quarantine(self.classified)

    def strict(self, zone: str | None = None, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
        """Strict series with neighbours and the per-file strict table."""
        rows, files = sr.strict_rows(self.parsed, zone)
        return sr.with_neighbours(rows, self.span, self.fan, materialize), files

    @cached_property
    def widths(self) -> DataFrame:
        """Per registered file: declared width."""
        from slopefit.sources.ticks import layout_width

        return self.tick_files.select("file_id", layout_width(F.col("layout")).alias("width"))

    def series_columns(self, df: DataFrame | None = None) -> DataFrame:
        return (df if df is not None else self.series).select(*sr.SERIES_COLUMNS)

    def for_file(self, file_id: int) -> "TickData":
        return TickData(self.spark, self.tables_dir, self.span, file_id, self.fan)

    def file_id_for_path(self, path: str) -> int:
        """Smallest file_id with exactly this path; raises when none has it."""
        row = self.table("tick_files").where(F.col("path") == F.lit(path)).agg(F.min("file_id").alias("f")).collect()[0]
        if row["f"] is None:
            raise FileNotFoundError(f"no tick file has path {path!r}")
        return int(row["f"])

    def live_file_path(self) -> str:
        """Path of the file still being written (no size yet), else the largest by size.

        Used as the default file of the single-file jobs.
        """
        row = (
            self.table("tick_files").orderBy(F.col("size_bytes").isNotNull(), F.col("size_bytes").desc(), "file_id")
            .select("path")
            .limit(1)
            .collect()
        )
        if not row:
            raise FileNotFoundError("the file registry is empty")
        return row[0]["path"]

    def file_width(self, file_id: int) -> int:
        row = self.widths.where(F.col("file_id") == F.lit(file_id)).collect()
        if not row or row[0]["width"] is None:
            raise FileNotFoundError(f"file {file_id} is not registered")
        return int(row[0]["width"])

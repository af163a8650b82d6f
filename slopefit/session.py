"""Session-level helpers: where tables are read from and where jobs write.

Jobs write their outputs and lineage cuts under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only when that is unset and Spark runs in
local mode (tests, a laptop) is a fresh local folder chosen and set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="slopefit-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def table_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stable output location for table ``name`` derived from one input folder.

    The location depends only on the input folder, so a rerun over the same
    input replaces the earlier output instead of adding a second copy.
    """
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    root = shared_dir(spark).rstrip("/")
    return f"{root}/slopefit_tables/{tag}/{name}"


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table stored at ``path``, or None if nothing has been stored there yet; any other failure is raised.

    A table that may hold no files yet needs its ``schema``.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_back(df: DataFrame, path: str) -> DataFrame:
    """A table just written from ``df``, with the same column types even if it has no rows."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df``; with partition columns, replace only the partitions it holds."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)

"""Jobs over the service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.functions import formula as fm
from slopefit.functions.udfs import request_facts
from slopefit.session import read_back, read_stored, read_table, shared_dir, table_dir, write_partitioned
from slopefit.shipping import ship_package

ANSWERED = ["/register", "/evaluate"]



# Daily requests per route, as plain SQL.
REQUEST_VOLUME_BY_DAY_SQL = """
SELECT CAST(received_at AS DATE) AS day, route,
       count(DISTINCT request_id) AS requests,
       count(DISTINCT client) AS clients,
       count(*) AS log_rows
FROM api_requests
GROUP BY ALL
"""

# The request log without duplicate entries, as plain SQL.
DEDUPE_REQUESTS_SQL = """
SELECT request_id, any_value(received_at) AS received_at, any_value(route) AS route,
       any_value(body) AS body, any_value(client) AS client, count(*) AS copies
FROM api_requests
GROUP BY request_id
"""


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request_id with the number of log rows that carried it."""
    log = read_table(spark, tables_dir, "api_requests")
    return log.groupBy("request_id").agg(
        F.any_value("received_at").alias("received_at"),
        F.any_value("route").alias("route"),
        F.any_value("body").alias("body"),
        F.any_value("client").alias("client"),
        F.count(F.lit(1)).alias("copies"),
    )


def dedupe_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The request log without duplicate entries, written as a table."""
    out = distinct_requests(spark, tables_dir)
    path = out_dir or table_dir(spark, tables_dir, "requests_distinct")
    write_partitioned(out, path)
    return spark.read.parquet(path)


def parsed_requests(spark: SparkSession, tables_dir: str, reqs: DataFrame | None = None) -> DataFrame:
    """Register and evaluate requests with their body decoded into ``q``.

    ``reqs`` defaults to the whole deduplicated log; a stream passes its batch.
    """
    ship_package(spark)
    reqs = (reqs if reqs is not None else distinct_requests(spark, tables_dir)).where(F.col("route").isin(ANSWERED))
    return reqs.withColumn("q", request_facts(F.col("body")))


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows: path, method, canonical formula and unexpected keys."""
    p = parsed_requests(spark, tables_dir)
    evaluate = F.col("route") == "/evaluate"
    return p.select(
        "request_id",
        "route",
        "received_at",
        F.col("q.is_object").alias("is_object"),
        F.col("q.input_file").alias("input_file"),
        F.col("q.numdiff_raw").alias("numdiff_raw"),
        F.when(evaluate & F.col("q.is_object"), F.col("q.method")).alias("method"),
        F.col("q.function_json").alias("function_json"),
        F.col("q.extra_keys").alias("extra_keys"),
    )


def request_rejections(spark: SparkSession, tables_dir: str, reqs: DataFrame | None = None) -> DataFrame:
    """Every register/evaluate request with the first failing check that needs no tick data."""
    p = parsed_requests(spark, tables_dir, reqs)
    paths = read_table(spark, tables_dir, "tick_files").select(F.col("path").alias("_path")).distinct()
    j = p.join(paths, F.col("q.input_file") == F.col("_path"), "left")
    evaluate = F.col("route") == "/evaluate"
    reason = (
        F.when(~F.col("q.is_object") | F.col("q.input_file").isNull() | (evaluate & ~F.col("q.has_function")), F.lit("bad_body"))
        .when(F.col("_path").isNull(), F.lit("no_file"))
        .when(evaluate & F.col("q.method").isNull(), F.lit("bad_method"))
        .when(evaluate & (F.col("q.function_json").isNull() | (F.coalesce("q.function_max_var", F.lit(0)) > fm.MAX_SERIES_VAR)), F.lit("bad_formula"))
    )
    return j.withColumn("reason", reason).drop("_path")


def quarantine_bad_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests failing a body, path, method or formula check, written to a quarantine table."""
    bad = request_rejections(spark, tables_dir).where(F.col("reason").isNotNull()).select("request_id", "route", "reason", "body")
    path = out_dir or table_dir(spark, tables_dir, "request_quarantine")
    write_partitioned(bad, path)
    return spark.read.parquet(path)


def unknown_path_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests naming a path no file has, with the file they most likely meant."""
    p = parse_requests(spark, tables_dir).where(F.col("input_file").isNotNull())
    files = read_table(spark, tables_dir, "tick_files")
    exact = files.select(F.col("path").alias("input_file")).distinct()
    unknown = p.join(exact, "input_file", "left_anti")
    norm = lambda c: F.lower(F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", ""))
    near = files.groupBy(norm(F.col("path")).alias("_norm")).agg(F.min("file_id").alias("near_file_id"))
    out = unknown.withColumn("_norm", norm(F.col("input_file"))).join(near, "_norm", "left")
    return out.select("request_id", "route", F.col("input_file").alias("path"), "near_file_id")


def request_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and route: distinct requests, distinct clients and raw log rows."""
    log = read_table(spark, tables_dir, "api_requests")
    return log.groupBy(F.to_date("received_at").alias("day"), "route").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("client").alias("clients"),
        F.count(F.lit(1)).alias("log_rows"),
    )


def requests_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested path: registers, evaluates, distinct formulas, known flag and time range."""
    p = parse_requests(spark, tables_dir).where(F.col("input_file").isNotNull())
    known = read_table(spark, tables_dir, "tick_files").select(F.col("path").alias("input_file")).distinct().withColumn("known", F.lit(True))
    agg = p.groupBy("input_file").agg(
        F.count(F.when(F.col("route") == "/register", F.col("request_id"))).alias("registers"),
        F.count(F.when(F.col("route") == "/evaluate", F.col("request_id"))).alias("evaluates"),
        F.count_distinct(F.when(F.col("route") == "/evaluate", F.col("function_json"))).alias("formulas"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    out = agg.join(known, "input_file", "left")
    return out.select(
        F.col("input_file").alias("path"), "registers", "evaluates", "formulas",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"), "first_at", "last_at",
    )


def numdiff_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope methods asked for by evaluate requests, as sent, with the effective method.

    Requests that name none share a row with those whose method is not a string; its method is the default.
    """
    p = parse_requests(spark, tables_dir).where((F.col("route") == "/evaluate") & F.col("is_object"))
    return p.groupBy("numdiff_raw").agg(F.max("method").alias("method"), F.count("request_id").alias("requests"))


def files_never_requested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered files whose path no request has named."""
    named = parse_requests(spark, tables_dir).where(F.col("input_file").isNotNull()).select(F.col("input_file").alias("path")).distinct()
    files = read_table(spark, tables_dir, "tick_files")
    return files.join(named, "path", "left_anti").select("file_id", "path", "uploaded_at")


def approx_top_requested_paths(spark: SparkSession, tables_dir: str, support: float = 0.0075) -> DataFrame:
    """Heavily requested evaluate paths with approximate counts.

    Counts are partial-aggregated per path, so every path's count is exact
    and the result carries each path holding at least ``support`` of the
    evaluate requests.
    """
    p = parse_requests(spark, tables_dir).where((F.col("route") == "/evaluate") & F.col("input_file").isNotNull())
    per_path = p.groupBy(F.col("input_file").alias("path")).agg(F.count(F.lit(1)).alias("approx_requests"))
    # The total is a single row, so broadcasting it is bounded.
    total = p.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    out = per_path.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return out.where(F.col("approx_requests") >= F.lit(support) * F.col("_n")).select("path", "approx_requests")


def upsert_dataset_registry(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Merge register and evaluate requests into the registry table; first registration wins.

    The merge keeps, per path, the earliest registering request and adds the
    new distinct request ids, so merging the log in any split or order gives
    the same table.
    """
    p = parse_requests(spark, tables_dir).where(F.col("input_file").isNotNull())
    files = read_table(spark, tables_dir, "tick_files").groupBy(F.col("path").alias("input_file")).agg(F.min("file_id").alias("file_id"))
    incoming = p.join(files, "input_file").select(F.col("input_file").alias("path"), "file_id", "request_id", "received_at")
    path = registry_dir or table_dir(spark, tables_dir, "dataset_registry")
    return merge_registry(spark, incoming, path)


# Hash partitions of the registry and the request history behind it.
REGISTRY_PARTS = 256


def merge_registry(spark: SparkSession, incoming: DataFrame, path: str) -> DataFrame:
    """Merge ``(path, file_id, request_id, received_at)`` rows into the registry table at ``path`` and return it.

    Beside the table, the requests seen per path are kept as distinct ids, so a batch merged twice changes
    nothing. Both are partitioned by a hash of the path. A merge reads and replaces only the partitions
    that its paths fall in, each when its new rows are complete.
    """
    shared_dir(spark)
    seen_path = f"{path}_requests"
    columns = ["path", "file_id", "request_id", "received_at", "_part"]
    rows = incoming.withColumn("_part", F.pmod(F.xxhash64("path"), F.lit(REGISTRY_PARTS)).cast("int")).select(*columns).checkpoint(eager=True)
    touched = [r["_part"] for r in rows.select("_part").distinct().collect()]
    seen = read_stored(spark, seen_path)
    if seen is not None:
        rows = rows.unionByName(seen.where(F.col("_part").isin(touched)).select(*columns))
    merged = rows.groupBy("path", "_part", "request_id").agg(F.min("file_id").alias("file_id"), F.min("received_at").alias("received_at"))
    # The merged rows replace the partitions they were read from, so cut the lineage first.
    merged = merged.checkpoint(eager=True)
    write_partitioned(merged, seen_path, ["_part"])
    first = F.min_by(F.struct("request_id", "received_at"), F.struct("received_at", "request_id"))
    table = merged.groupBy("path", "_part").agg(F.min("file_id").alias("file_id"), first.alias("_first"), F.count("*").alias("requests"))
    table = table.select("path", "file_id", F.col("_first.request_id").alias("first_request_id"), F.col("_first.received_at").alias("first_seen"), "requests", "_part")
    write_partitioned(table, path, ["_part"])
    return read_back(table, path).drop("_part")

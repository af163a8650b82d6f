"""Structured Streaming jobs over the tick line and request logs.

Each job reads its table as a file stream and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off. By default a job
processes what is available now and stops (``trigger(availableNow=True)``); the
returned DataFrame is the job's result table as of that point.

Tick lines are written as they come: the ``series`` and ``quarantine`` tables
only ever grow. What has to be remembered about earlier lines is Spark's
streaming state, kept on the executors' disks and saved with the checkpoint.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from slopefit.functions import formula as fm
from slopefit.operators import scoring as sc
from slopefit.operators import series as sr
from slopefit.operators.sequence import BUCKET, sequence_neighbours, with_bucket
from slopefit.operators.slopes import check_method
from slopefit.plans.tickdata import DEFAULT_FORMULA, TickData
from slopefit.session import read_stored, read_table, shared_dir, table_dir
from slopefit.shipping import ship_package
from slopefit.sources import ticks
from slopefit.sources.lines import file_meta
from slopefit.streaming import tick_state as ts


def _source(spark: SparkSession, path: str, max_files: int | None, schema):
    """A Parquet file stream over a folder, or over one file through a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, mode: str = "append") -> None:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _state_on_disk(stream.sparkSession):
        query = writer.start()
    if available_now:
        query.awaitTermination()


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state on disk, not in the executors' memory, unless the session names a provider."""
    chosen = spark.conf.get(STATE_PROVIDER)
    unset = chosen.endswith("HDFSBackedStateStoreProvider")
    if unset:
        spark.conf.set(STATE_PROVIDER, DISK_PROVIDER)
    try:
        yield
    finally:
        if unset:
            spark.conf.set(STATE_PROVIDER, chosen)


def _state_dir(spark: SparkSession, tables_dir: str, name: str, state_dir: str | None) -> str:
    shared_dir(spark)
    return state_dir or table_dir(spark, tables_dir, name)


def _tick_lines(spark: SparkSession, tables_dir: str, source: str | None, max_files: int | None = None) -> DataFrame:
    """The stream of tick lines, parsed and classified.

    ``source`` is a folder (or file) of tick line Parquet files, by default
    the ``tick_lines`` table of ``tables_dir``.
    """
    schema = read_table(spark, tables_dir, "tick_lines").schema
    lines = _source(spark, source or os.path.join(tables_dir, "tick_lines.parquet"), max_files, schema)
    known = lines.join(file_meta(read_table(spark, tables_dir, "tick_files")), "file_id", "left")
    known = known.withColumn("registered", F.coalesce("registered", F.lit(False)))
    return sr.classify(ticks.parse_line_fields(known))


def _append(rows: DataFrame, base: str, name: str) -> StreamingQuery:
    """Add ``rows`` to the table ``name`` under ``base``, each exactly once."""
    writer = rows.writeStream.format("parquet").option("path", f"{base}/{name}").option("checkpointLocation", f"{base}/progress/{name}")
    with _state_on_disk(rows.sparkSession):
        return writer.trigger(availableNow=True).start()


def stream_ingest_tick_lines(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Ingest tick lines as they land; the series equals the batch ingest.

    Good lines are added to the ``series`` table under ``state_dir`` and bad
    ones, with the reason, to ``quarantine``. A line that arrives again is
    not written again. A late line moves all later rows of its file up by
    one, so the stored rows have no position; ``row_idx`` is worked out here.
    """
    base = _state_dir(spark, tables_dir, "tick_ingest", state_dir)
    lines = _tick_lines(spark, tables_dir, source, max_files).dropDuplicates(["file_id", "line_no"])
    good = sr.good_rows(with_bucket(lines, "line_no")).drop(BUCKET, "source_tz")
    queries = [_append(good, base, "series"), _append(sr.quarantine(lines), base, "quarantine")]
    for query in queries:
        query.awaitTermination()
    stored = read_stored(spark, f"{base}/series", good.schema)
    if stored is None:
        stored = spark.createDataFrame([], good.schema)
    return sequence_neighbours(stored, ["file_id"], "line_no", [], index="row_idx", materialize=False).select(*sr.SERIES_COLUMNS)


def stream_line_quality(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-file line quality counts maintained as lines stream in, in the table ``counts`` under ``state_dir``."""
    base = _state_dir(spark, tables_dir, "line_quality", state_dir)
    lines = _tick_lines(spark, tables_dir, source, max_files).where("registered")
    kind = F.when(F.col("is_comment"), "comments").otherwise(F.coalesce("reason", F.lit("good")))
    distinct = lines.dropDuplicates(["file_id", "line_no"]).select("file_id", kind.alias("kind"))
    # Every delivery counts once more, so that copies are what deliveries have over distinct lines.
    both = distinct.unionByName(lines.select("file_id", F.lit("delivery").alias("kind")))
    kinds = ["comments", "good", "blank", "short", "bad_time", "bad_number"]
    counts = both.groupBy("file_id").agg(
        F.count_if(F.col("kind") != "delivery").alias("lines"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds],
        (2 * F.count_if(F.col("kind") == "delivery") - F.count(F.lit(1))).alias("copies"),
    )

    def store(current: DataFrame, batch_id: int) -> None:
        current.write.mode("overwrite").parquet(f"{base}/counts")

    _run(counts, store, f"{base}/progress", mode="complete")
    stored = read_stored(spark, f"{base}/counts", counts.schema)
    return spark.createDataFrame([], counts.schema) if stored is None else stored


def _run_scores(
    spark: SparkSession, tables_dir: str, tree: Any, method: str, state_dir: str | None, source: str | None, max_files: int | None
) -> DataFrame:
    """Keep the ``scores`` table of one formula current and return its rows for files wide enough for the formula."""
    node = fm.parse_formula(tree, max_var=fm.MAX_SERIES_VAR)
    check_method(method)
    # state of another formula or method must not answer for this one
    base = f"{_state_dir(spark, tables_dir, 'tick_scores', state_dir)}/{fm.formula_key(node, method)}"
    ship_package(spark)
    good = sr.good_rows(with_bucket(_tick_lines(spark, tables_dir, source, max_files), "line_no", ts.STREAM_SPAN))
    rows = good.select("file_id", BUCKET, "width", *ts.VALUES).groupBy("file_id", BUCKET).applyInPandasWithState(
        ts.merge_bucket, ts.BUCKET_ROWS_SCHEMA, ts.STATE_SCHEMA, "update", "NoTimeout"
    )
    buckets = ts.VersionedTable(spark, f"{base}/buckets", ["file_id", BUCKET])
    scores = ts.VersionedTable(spark, f"{base}/scores", ["file_id"])

    def update(touched: DataFrame, batch_id: int) -> None:
        touched = touched.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            buckets.put(ts.bucket_summaries(touched, node, method), batch_id)
            files = buckets.read_at(batch_id).join(touched.select("file_id").distinct(), "file_id", "left_semi")
            scores.put(ts.file_scores(files, node, method), batch_id)
        finally:
            touched.unpersist()

    _run(rows, update, f"{base}/progress", mode="update")
    return scores.read().where(F.col("width") >= max(fm.max_variable(node) or 0, 1))


def stream_running_score(
    spark: SparkSession,
    tables_dir: str,
    tree: Any = DEFAULT_FORMULA,
    method: str = "backward",
    state_dir: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Each file's score of one formula, kept current as lines stream in; a late line updates the slopes around it."""
    return _run_scores(spark, tables_dir, tree, method, state_dir, source, max_files).select("file_id", *sc.SCORE_COLUMNS)


def stream_error_quantiles(
    spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, state_dir: str | None = None, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The median, 90th and 99th percentile of each file's finite errors, kept current as lines stream in.

    Each is one of the errors, and its rank is off by less than 1 % of their number. When a late line lands, the
    errors it changes are replaced. The job shares its state and its table with the running score of the same formula.
    """
    scores = _run_scores(spark, tables_dir, tree, "backward", state_dir, source, max_files)
    return scores.where("n_rows > 0").select("file_id", "n_finite", *ts.QUANTILES)


# Hash partitions of the evaluate stream's results table, by request id.
RESULT_PARTS = 256


def _id_part(column: str):
    return F.pmod(F.xxhash64(column), F.lit(RESULT_PARTS)).cast("int")


def stream_evaluate_requests(spark: SparkSession, tables_dir: str, state_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Answer each distinct evaluate request of the request stream exactly once.

    Files are loaded once, before the stream starts. Each micro-batch answers
    the requests whose id the results table does not hold yet and appends
    them, so a replayed batch adds nothing twice.
    """
    from slopefit.plans.batch_jobs import loaded_files, replay_outcomes
    from slopefit.plans.request_jobs import ANSWERED

    base = _state_dir(spark, tables_dir, "evaluate_stream", state_dir)
    results = f"{base}/results"
    data = TickData(spark, tables_dir)
    rows, per_file = loaded_files(data)
    loaded = (rows.persist(), per_file.persist())
    src = source or os.path.join(tables_dir, "api_requests.parquet")
    columns = ["request_id", "ok", "error", "n_rows", "n_finite", "score", "finite_score"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.where(F.col("route") == "/evaluate").groupBy("request_id").agg(
            *[F.any_value(c).alias(c) for c in ["received_at", "route", "body", "client"]], F.count(F.lit(1)).alias("copies")
        )
        reqs = reqs.withColumn("_part", _id_part("request_id")).checkpoint(eager=True)
        # Results are partitioned by a hash of the request id: only the partitions
        # this batch's ids fall in are read to find the requests already answered.
        touched = [r["_part"] for r in reqs.select("_part").distinct().collect()]
        if not touched:
            return
        done = read_stored(spark, results)
        if done is not None:
            reqs = reqs.join(done.where(F.col("_part").isin(touched)).select("request_id"), "request_id", "left_anti")
        answers = replay_outcomes(spark, tables_dir, reqs.drop("_part"), loaded).where(F.col("route").isin(ANSWERED))
        answers.select(*columns).withColumn("_part", _id_part("request_id")).write.mode("append").partitionBy("_part").parquet(results)

    _run(_source(spark, src, None, read_table(spark, tables_dir, "api_requests").schema), handle, f"{base}/checkpoint")
    return spark.read.parquet(results).select(*columns)


def stream_merge_score_results(spark: SparkSession, tables_dir: str, state_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Upsert the scores of successful evaluate requests as the request stream arrives.

    The streaming form of ``merge_score_results``: each micro-batch answers
    its evaluate requests against files loaded once before the stream starts
    and folds the successful scores into the results table. The table keeps
    the request ids it has merged, so a replayed batch, or a request logged
    twice, is counted once.
    """
    from slopefit.plans.batch_jobs import SCORES, fold_results, loaded_files, replay_outcomes, results_table

    base = _state_dir(spark, tables_dir, "merge_stream", state_dir)
    results = f"{base}/results"
    data = TickData(spark, tables_dir)
    rows, per_file = loaded_files(data)
    loaded = (rows.persist(), per_file.persist())
    src = source or os.path.join(tables_dir, "api_requests.parquet")

    def scores_of(batch: DataFrame) -> DataFrame:
        reqs = batch.where(F.col("route") == "/evaluate").groupBy("request_id").agg(
            *[F.any_value(c).alias(c) for c in ["received_at", "route", "body", "client"]], F.count(F.lit(1)).alias("copies")
        )
        answers = replay_outcomes(spark, tables_dir, reqs, loaded).where(F.col("ok"))
        return answers.select("path", F.col("tree").alias("formula_json"), "method", "request_id", "received_at", *SCORES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_results(spark, scores_of(batch), results)

    requests = read_table(spark, tables_dir, "api_requests")
    _run(_source(spark, src, None, requests.schema), handle, f"{base}/checkpoint")
    return results_table(spark, results, scores_of(requests.limit(0)))


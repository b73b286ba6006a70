"""Health reports built from the download clients' error logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shutterkeep.functions.columns import floor_divide, is_true
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize
from shutterkeep.sources.error_log import parse_error_events, parse_error_log
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.sources.text_files import scan_lines
from shutterkeep.warehouse import Warehouse


def error_log_summary(
    spark: SparkSession,
    log_dir: str,
    out_dir: str | None = None,
    *,
    line_end: str = "\n",
) -> DataFrame:
    """Count the failures in the error log files by host and stage, with first and last timestamps.

    Lines that cannot be parsed as events are written to the ``unparsed_error_lines`` report.
    """
    lines = scan_lines(spark, log_dir, line_end)
    unparsed = (
        parse_error_log(lines)
        .filter(F.col("failed_at").isNull())
        .select("file", "line")
    )
    Warehouse(spark, log_dir, out_dir).report("unparsed_error_lines", unparsed)
    return (
        parse_error_events(lines)
        .groupBy("host", "stage")
        .agg(
            F.count("*").alias("failures"),
            F.min("failed_at").alias("first_at"),
            F.max("failed_at").alias("last_at"),
        )
    )


def crash_loops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pause: int = 300,
    min_failures: int = 3,
) -> DataFrame:
    """Detect crash loops, in which a client fails again after every restart.

    Failures are sessionized per host with a maximum gap of ``max_pause`` seconds. ``main_stage`` is
    the stage that failed most often in the session.
    """
    events = parse_error_events(
        filter_by_kind(Warehouse(spark, data_dir, out_dir).read("log_lines"), "error")
    )
    # Failures in the same max_pause-second bucket share a session, so only buckets need sorting.
    # The number of buckets per host is bounded by the time range, regardless of log volume.
    time_bucket = floor_divide(F.unix_seconds("failed_at"), max_pause)
    time_range_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    total_failures = F.sum("failures").alias("failures")
    stage_counts = materialize(
        events.groupBy("host", time_bucket.alias("tick"), "stage").agg(
            F.min("failed_at").alias("started_at"),
            F.max("failed_at").alias("ended_at"),
            F.count("*").alias("failures"),
        )
    )
    sessions = _sessionize_ticks(
        stage_counts.groupBy("host", "tick").agg(*time_range_aggs), max_pause
    )
    main_stage = F.min_by("stage", F.struct(-F.col("failures"), "stage")).alias(
        "main_stage"
    )
    return (
        lookup_join(stage_counts, sessions, ["host", "tick"], "inner")
        .groupBy("host", "episode", "stage")
        .agg(*time_range_aggs, total_failures)
        .groupBy("host", "episode")
        .agg(*time_range_aggs, total_failures, main_stage)
        .filter(F.col("failures") >= min_failures)
        .drop("episode")
    )


def _sessionize_ticks(buckets: DataFrame, max_pause: int) -> DataFrame:
    """Assign each ``host`` and ``tick`` a session id, ``episode``: the session's first tick."""
    window = Window.partitionBy("host").orderBy("tick")
    gap_seconds = F.unix_seconds("started_at") - F.unix_seconds(
        F.lag("ended_at").over(window)
    )
    with_session_starts = buckets.withColumn(
        "begins", F.when(~is_true(gap_seconds <= max_pause), F.col("tick"))
    )
    return with_session_starts.select(
        "host", "tick", F.max("begins").over(window).alias("episode")
    )

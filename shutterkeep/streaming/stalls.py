"""Detection of stalled downloads, which get no response before a timeout.

A watermarked join would silently drop late rows and hold every attempt for a heavily retried photo
under one state key. State is kept in two narrow tables instead: pending downloads, and attempts
clustered by photo. Each batch reads only the attempts in the key ranges of those downloads.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true
from shutterkeep.operators.downloads import RUNNING
from shutterkeep.operators.keyed import get_max_value
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize
from shutterkeep.sources.tables import stream_table
from shutterkeep.streaming.runner import run_available_batches
from shutterkeep.warehouse import Warehouse

_DOWNLOAD_KEYS = ["photo_id", "downloader", "started"]
_RESPONSE_KEYS = ["photo_id", "downloader", "fetched_at"]
_COMMON_KEY_SCHEMA = "photo_id bigint, downloader string"


def stream_stalled_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    timeout: int = 600,
    lateness: int = 60,
    feeds_ended: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag running downloads as ``stalled`` if they get no response within ``timeout`` seconds.

    Each outcome is written to ``download_verdicts`` once: when the first response arrives, or when
    the latest attempt's event time is more than ``lateness`` seconds past the deadline. Other
    downloads stay pending until a later run, unless ``feeds_ended`` marks the input as complete.

    Late downloads are never dropped. A late response that would have changed a recorded outcome is
    written to the ``late_answers`` table.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    state = _StallState(
        warehouse, timedelta(seconds=timeout), timedelta(seconds=lateness)
    )
    downloads = stream_table(spark, data_dir, "downloads", files_per_batch)
    attempts = stream_table(spark, data_dir, "fetched_images", files_per_batch)
    running = downloads.filter(F.col("status") == RUNNING).select(*_DOWNLOAD_KEYS)
    events = running.unionByName(
        attempts.select(*_RESPONSE_KEYS), allowMissingColumns=True
    )
    run_available_batches(warehouse, "download_events", events, state.take)
    if feeds_ended:
        state.close()
    return state.verdicts.read()


def settle_stalled_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run ``stream_stalled_downloads`` one last time and finalize all pending downloads."""
    return stream_stalled_downloads(
        spark, data_dir, out_dir, feeds_ended=True, **options
    )


class _StallState:
    """Persisted state. A download stays pending until its outcome is stored, so replays are safe."""

    def __init__(self, warehouse: Warehouse, timeout: timedelta, lateness: timedelta):
        download_schema = f"{_COMMON_KEY_SCHEMA}, started timestamp"
        response_schema = f"{_COMMON_KEY_SCHEMA}, fetched_at timestamp"
        outcome_schema = f"{download_schema}, answered_at timestamp, stalled boolean"
        self.verdicts = warehouse.table(
            "download_verdicts", outcome_schema, cluster_by="photo_id"
        )
        self._waiting = warehouse.table(
            "waiting_downloads", download_schema, ["photo_id"]
        )
        self._answers = warehouse.table(
            "seen_answers", response_schema, cluster_by="photo_id"
        )
        self._late = warehouse.table(
            "late_answers", response_schema, cluster_by="photo_id"
        )
        self._clock = warehouse.table("answer_clock", "micros bigint")
        self._deadline = F.col("started") + F.lit(timeout)
        self._lateness = lateness

    def take(self, batch_df: DataFrame) -> None:
        """Record a micro-batch of downloads and attempts, and write any outcomes that are final."""
        events = materialize(batch_df.distinct())
        new_responses = self._answers.append(
            events.filter(F.col("fetched_at").isNotNull())
        )
        self._note_late(new_responses)
        event_times = self._clock.read().union(
            new_responses.select(F.unix_micros("fetched_at"))
        )
        max_event_time = get_max_value(
            self._clock.replace(event_times.agg(F.max("micros").alias("micros"))),
            "micros",
        )

        new_downloads = events.filter(F.col("started").isNotNull()).select(
            *_DOWNLOAD_KEYS
        )
        downloads = materialize(self._waiting.read().union(new_downloads).distinct())
        first_responses = self._in_time(
            self._answers.near(downloads), downloads
        ).groupBy("photo_id")
        first_responses = first_responses.agg(F.min("fetched_at").alias("answered_at"))
        outcomes = materialize(downloads.join(first_responses, "photo_id", "left"))
        is_overdue = (
            F.unix_micros(self._deadline + F.lit(self._lateness)) < max_event_time
        )
        is_resolved = F.col("answered_at").isNotNull() | is_overdue
        self._decide(outcomes.filter(is_resolved), outcomes.filter(~is_resolved))

    def close(self) -> None:
        """Mark all pending downloads as stalled."""
        pending = self._waiting.read().withColumn(
            "answered_at", F.lit(None).cast("timestamp")
        )
        self._decide(pending, pending.limit(0))

    def _decide(self, resolved: DataFrame, pending: DataFrame) -> None:
        new_outcomes = resolved.join(
            self.verdicts.near(resolved), "photo_id", "left_anti"
        )
        self.verdicts.append(
            new_outcomes.withColumn("stalled", F.col("answered_at").isNull())
        )
        self._waiting.upsert(pending, removed=resolved)

    def _in_time(self, responses: DataFrame, downloads: DataFrame) -> DataFrame:
        joined = lookup_join(responses, downloads, ["photo_id", "downloader"], "inner")
        return joined.filter(
            F.col("fetched_at").between(F.col("started"), self._deadline)
        )

    def _note_late(self, new_responses: DataFrame) -> None:
        already_answered = is_true(F.col("answered_at") <= F.col("fetched_at"))
        late_responses = self._in_time(
            new_responses, self.verdicts.near(new_responses)
        ).filter(~already_answered)
        self._late.append(
            late_responses.join(
                self._late.near(new_responses), _RESPONSE_KEYS, "left_anti"
            )
        )

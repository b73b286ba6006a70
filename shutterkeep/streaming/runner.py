"""Helpers for running a stream from its last checkpoint until all available data is processed."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shutterkeep.scratch import scratch_scope
from shutterkeep.session import default_settings
from shutterkeep.warehouse import Warehouse

# Late rows are never dropped by default, so state is unbounded. Keep it on disk, not on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def run_available_batches(
    warehouse: Warehouse,
    query_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass each new micro-batch to ``batch_handler``, and return when all are processed.

    The last batch may be replayed after a restart, so the handler must be idempotent. Scratch data
    is cleaned up after each batch. ``state_partitions`` cannot change after the first run; it
    defaults to the session's shuffle partitions if set, or else to the number of cores.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            batch_handler(batch_df)

    spark = warehouse.spark
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{query_name}")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    num_cores = str(spark.sparkContext.defaultParallelism)
    # A streaming query copies the session config when it starts.
    with default_settings(
        spark, {**_ROCKSDB_STATE_SETTINGS, _SHUFFLE_PARTITIONS_SETTING: num_cores}
    ):
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, state_partitions or original_partitions
        )
        try:
            query = writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_within_partitions(stream_df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch map-side, which streaming deduplication does not do itself.

    Without this, all duplicates of a hot key would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)

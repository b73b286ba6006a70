"""Shared helpers for idempotent inserts into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike
from shutterkeep.operators.keyed import get_max_value, get_new_rows
from shutterkeep.operators.ordering import assign_ids
from shutterkeep.operators.payloads import payload_sizes
from shutterkeep.sources.stored import StoredTable
from shutterkeep.warehouse import Warehouse


def append_with_ids(
    table: StoredTable,
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    id_column: str = "id",
) -> DataFrame:
    """Append rows with sequential ids after the table's maximum id, and return them as stored."""
    next_id = get_max_value(table.read(), id_column) + 1
    return table.append(assign_ids(df, order_by, id_column, next_id))


def append_new_keys(
    table: StoredTable,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    id_column: str = "id",
) -> DataFrame:
    """Append the first row for each new key with a sequential id. This is idempotent."""
    return append_with_ids(
        table, get_new_rows(table.read(), incoming, keys, order_by), order_by, id_column
    )


def get_queue_table(warehouse: Warehouse) -> StoredTable:
    """Return the narrow download queue table: one row per photo, with its ``origin``."""
    schema = "id bigint, photo_id bigint, original_url string, origin string"
    return warehouse.table("queue", schema, cluster_by="photo_id")


def enqueue(
    warehouse: Warehouse,
    photos: DataFrame,
    order_by: Sequence[str],
    origin: str,
    few: bool = False,
) -> None:
    """Append photos to the end of the queue, skipping those already queued.

    Set ``few`` for small batches to read only the matching key ranges of the queue, at the cost of
    evaluating ``photos`` several times.
    """
    queue = get_queue_table(warehouse)
    incoming = photos.select(
        "photo_id", "original_url", *order_by, F.lit(origin).alias("origin")
    )
    new_photos = get_new_rows(
        queue.near(photos) if few else queue.read(), incoming, ["photo_id"], order_by
    )
    queue_rows = assign_ids(
        new_photos, order_by, start=get_max_value(queue.newest(), "id") + 1
    )
    if not queue_rows.isEmpty():
        queue.append(queue_rows)


def read_attempts_with_size(warehouse: Warehouse) -> DataFrame:
    """Read the fetch attempts with ``size`` in place of ``content``.

    Sizes are persisted, so each one is computed only once.
    """
    attempts = warehouse.maintained("fetched_images").read()
    sizes = sizes_table(warehouse)
    sizes.append(payload_sizes(attempts, sizes.read()))
    return attempts.drop("content").distinct().join(sizes.read(), "seq")


def sizes_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of payload ``size`` by attempt ``seq``. A missing payload has size 0."""
    return warehouse.table("payload_sizes", "seq bigint, size bigint")

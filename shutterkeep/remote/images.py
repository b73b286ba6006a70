"""Jobs that fetch original images from the photo service's file servers."""

import math
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from itertools import islice
from time import monotonic
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.operators.catalog import drop_videos, is_video
from shutterkeep.operators.downloads import interrupted_downloads, unstarted_photos
from shutterkeep.operators.keyed import get_max_value, last_per_key
from shutterkeep.operators.ordering import assign_ids
from shutterkeep.operators.skew import lookup_join
from shutterkeep.plans.loading import read_attempts_with_size, sizes_table
from shutterkeep.plans.mirror.storing import finish_downloads
from shutterkeep.remote.client import Client, Request
from shutterkeep.scratch import materialize
from shutterkeep.shipping import map_rows, register_pickle_by_value
from shutterkeep.sources.stored import StoredTable
from shutterkeep.sources.tables import SCHEMAS
from shutterkeep.warehouse import Warehouse

register_pickle_by_value(__name__)

IMAGE_CLIENT = Client(attempts=3, retry_pause=5)
CONNECTIONS = 12
# A lost executor repeats only its running tasks, and an interrupted run at most TASKS_PER_CORE
# tasks per core. Tasks are time-limited because each save costs several Spark jobs, so no fixed
# photo count suits both slow and fast hosts.
SECONDS_PER_TASK = 15
TASKS_PER_CORE = 4
# Cap each task's input, because photos it does not process are repartitioned in the next round.
MAX_PHOTOS_PER_TASK = 50_000
# Each connection flushes its buffered payloads once they reach this size.
BYTES_PER_CONNECTION = 8 << 20
_QUEUED_PHOTOS = 2_000
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def fetch_remote_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    client: Client = IMAGE_CLIENT,
    connections: int = CONNECTIONS,
    photos_per_save: int | None = None,
) -> DataFrame:
    """Fetch the original of every pending photo, and record each attempt in ``fetched_images``.

    Every task keeps ``connections`` requests in flight, and payloads go straight to storage without
    a shuffle. They are saved about once a minute, and after at most ``photos_per_save`` photos.
    Videos and photos whose latest attempt succeeded are skipped, so a rerun resumes an interrupted
    run and retries its failures.

    Returns each pending photo's ``outcome``: ``fetched``, ``failed`` or ``video``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    pending = materialize(
        unstarted_photos(warehouse.read("photos"), warehouse.read("downloads"))
    )
    succeeded = F.col("size") > 0
    fetched = _get_latest_attempts(warehouse).filter(succeeded)
    to_fetch = drop_videos(pending).join(fetched, "photo_id", "left_anti")
    _fetch_and_record(warehouse, to_fetch, ["id"], client, connections, photos_per_save)

    outcome = F.when(is_video(), "video").when(succeeded, "fetched").otherwise("failed")
    return pending.join(_get_latest_attempts(warehouse), "photo_id", "left").select(
        "photo_id",
        "id",
        "original_url",
        outcome.alias("outcome"),
        "http_status",
        "size",
    )


def refetch_interrupted_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    client: Client | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Retry every download left running by an interrupted run, so no ledger row stays open.

    With a ``client``, URLs are fetched from the live host. Without one, each URL uses its latest
    attempt in ``fetched_images`` and fails if it has none. Payloads overwrite any partial file in
    the store. The ledger is written last, so a rerun fetches only downloads still marked running.

    Returns these ledger rows with their new ``status``, and ``filepath`` and ``size`` if stored.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    catalog = warehouse.maintained("photos")
    ledger = warehouse.maintained("downloads")
    interrupted = materialize(
        interrupted_downloads(ledger.read(), warehouse.read("photos"))
    )
    if client is not None:
        by_url = interrupted.dropna(subset="original_url").groupBy("original_url")
        to_fetch = by_url.agg(F.min("photo_id").alias("photo_id"))
        _fetch_and_record(warehouse, to_fetch, ["photo_id"], client, connections)
    attempts = warehouse.maintained("fetched_images").read()
    latest_seq_by_url = attempts.groupBy("original_url").agg(F.max("seq").alias("seq"))
    downloads = lookup_join(interrupted, latest_seq_by_url, ["original_url"])
    return finish_downloads(
        downloads, attempts, catalog, ledger, warehouse.root
    ).select(
        "photo_id",
        "downloader",
        "started",
        "original_url",
        "status",
        "filepath",
        "size",
    )


def _get_attempts_table(warehouse: Warehouse) -> StoredTable:
    """Return ``fetched_images`` with two extra columns that only this module populates."""
    extra_cols = {
        "http_status": F.lit(None).cast("int"),
        "size": F.lit(None).cast("bigint"),
    }
    return warehouse.table(
        "fetched_images", warehouse.given("fetched_images").withColumns(extra_cols)
    )


def _get_latest_attempts(warehouse: Warehouse) -> DataFrame:
    statuses = (
        _get_attempts_table(warehouse).read().select("photo_id", "seq", "http_status")
    )
    sizes = read_attempts_with_size(warehouse).select("seq", "size")
    return last_per_key(statuses, ["photo_id"], ["seq"]).join(sizes, "seq")


def _fetch_and_record(
    warehouse: Warehouse,
    photos: DataFrame,
    order_by: list[str],
    client: Client,
    connections: int,
    photos_per_save: int | None = None,
) -> None:
    attempts = _get_attempts_table(warehouse)
    num_cores = warehouse.spark.sparkContext.defaultParallelism
    batch_size = photos_per_save or MAX_PHOTOS_PER_TASK * TASKS_PER_CORE * num_cores
    first_seq = get_max_value(attempts.read(), "seq") + 1
    numbered = materialize(assign_ids(photos, order_by, "seq", first_seq))
    stop = first_seq + numbered.count()
    for start in range(first_seq, stop, batch_size):
        remaining = min(batch_size, stop - start)
        in_range = F.col("seq").between(start, start + remaining - 1)
        while remaining > 0:
            recorded = attempts.read().filter(in_range).select("seq")
            pending = numbered.filter(in_range).join(recorded, "seq", "left_anti")
            num_partitions = min(
                TASKS_PER_CORE * num_cores, math.ceil(remaining / connections)
            )
            partitioned = pending.repartition(
                num_partitions, "seq"
            ).sortWithinPartitions("seq")
            saved = attempts.append(
                _fetch(partitioned, client, connections, SECONDS_PER_TASK)
            )
            remaining -= sizes_table(warehouse).append(saved).count()


def _fetch(
    photos: DataFrame, client: Client, connections: int, seconds: float
) -> DataFrame:
    """Fetch each partition's photos until ``seconds`` elapse, always attempting at least one."""
    downloader = photos.sparkSession.sparkContext.applicationId

    def fetch_photo(photo: dict) -> dict:
        response = client.call(
            Request("GET", quote(photo["original_url"], safe=_URL_PUNCTUATION))
        )
        return {
            **photo,
            "downloader": downloader,
            "fetched_at": datetime.now(timezone.utc),
            "content": response.body if response.ok else None,
            "http_status": response.status,
            "size": len(response.body) if response.ok else 0,
        }

    def fetch_batch(queue: deque[dict], deadline: float) -> list[dict]:
        batch, buffered_bytes = [], 0
        while not batch or (
            buffered_bytes < BYTES_PER_CONNECTION and monotonic() < deadline
        ):
            try:
                photo = queue.popleft()
            except IndexError:
                break
            batch.append(fetch_photo(photo))
            buffered_bytes += batch[-1]["size"]
        return batch

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        queue = deque(islice(rows, _QUEUED_PHOTOS))
        deadline = monotonic() + seconds
        with ThreadPoolExecutor(connections) as pool:
            while queue:
                for batch in pool.map(
                    lambda _: fetch_batch(queue, deadline), range(connections)
                ):
                    yield from batch
                if monotonic() >= deadline:
                    break
                queue.extend(islice(rows, _QUEUED_PHOTOS - len(queue)))
        # Drain the iterator: Spark reuses a Python worker only if it has consumed all its input.
        deque(rows, maxlen=0)

    schema = f"{SCHEMAS['fetched_images']}, http_status int, size bigint"
    return map_rows(photos, fetch_partition, schema, batch_rows=4 * connections)

"""Jobs that call the photo service and the archive from the executors.

Spark computes and partitions the pending work; tasks only make the requests. Results are saved
incrementally and requests are idempotent, so a lost executor or interrupted run costs only time.
"""

from shutterkeep.remote.images import fetch_remote_images, refetch_interrupted_downloads
from shutterkeep.remote.items import fetch_archive_items
from shutterkeep.remote.searches import run_remote_searches
from shutterkeep.remote.uploads import send_archive_uploads

__all__ = [
    "fetch_archive_items",
    "fetch_remote_images",
    "refetch_interrupted_downloads",
    "run_remote_searches",
    "send_archive_uploads",
]

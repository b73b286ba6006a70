"""Write the per-batch URL lists and manifests that download clients consume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.encoding import csv_record
from shutterkeep.functions.layout import numbered_path, format_numbered_path
from shutterkeep.functions.text import replace_each
from shutterkeep.operators.attribution import MANIFEST_COLUMNS
from shutterkeep.sources.files import (
    explode_files,
    collect_ordered_lines,
    write_text_files,
)
from shutterkeep.sources.manifests import URLS_FILE

_BATCHES_DIR = "/batches/"


def batch_folder() -> Column:
    """Build a row's batch folder path from ``start_offset``, relative to the output folder."""
    return F.concat(F.lit(_BATCHES_DIR), numbered_path("start_offset"))


def get_batch_folder_path(out_dir: str, start_offset: int) -> str:
    """Return the folder path of the batch that starts at ``start_offset``."""
    return f"{out_dir}{_BATCHES_DIR}{format_numbered_path(start_offset)}"


def write_batch_files(
    batches: DataFrame,
    root: str,
    file_names: Sequence[str],
    folder: Column | None = None,
) -> DataFrame:
    """Write the files in ``file_names`` for each batch, with rows ordered by ``position``.

    ``urls.txt`` contains the URL list; any other file contains the manifest. ``folder`` is the
    batch's path under ``root`` and defaults to ``batch_folder``. Returns the ``batch_id`` and
    ``path`` of every file.
    """
    url = replace_each("original_url", {"\n": "%0A", "\r": "%0D"})
    lines = (
        url if name == URLS_FILE else csv_record(*MANIFEST_COLUMNS)
        for name in file_names
    )
    rendered = batches.select(
        "position",
        "batch_id",
        (batch_folder() if folder is None else folder).alias("folder"),
        F.struct(*(line.alias(name) for name, line in zip(file_names, lines))).alias(
            "lines"
        ),
    )
    grouped = rendered.groupBy("batch_id").agg(
        F.first("folder").alias("folder"),
        collect_ordered_lines("position", F.col("lines")).alias("lines"),
    )
    contents = {name: F.col("lines")[name] for name in file_names}
    for name in set(file_names) - {URLS_FILE}:
        contents[name] = F.array_prepend(contents[name], ",".join(MANIFEST_COLUMNS))
    return write_text_files(
        grouped.select("batch_id", explode_files(F.col("folder"), contents)), root
    )

"""Write image payloads from the fetch attempts table to files without sorting or shuffling them.

Payloads are thousands of times larger than their keys. Jobs therefore select attempts by ``seq``
using only narrow columns, and the selected keys are broadcast to the payload scan.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import zero_if_null
from shutterkeep.operators.ordering import assign_ids
from shutterkeep.sources.files import write_files

# Maximum number of keys per broadcast. Each is a number and a path of a few hundred bytes.
MAX_BROADCAST_KEYS = 250_000


def join_payloads_in_chunks(
    selected: DataFrame, attempts: DataFrame
) -> Iterator[DataFrame]:
    """Join ``content`` to the selected rows on ``seq``, yielding at least one chunk.

    Duplicate attempts produce duplicate rows. Each chunk broadcasts a bounded number of rows and
    scans only their ``seq`` range, so the query plan is the same for any input size.
    """
    ranked = assign_ids(selected, ["seq", *selected.columns], "_rank", start=0)
    chunks = ranked.groupBy(F.floor(F.col("_rank") / MAX_BROADCAST_KEYS))
    bounds = chunks.agg(
        F.min("_rank"), F.max("_rank"), F.min("seq"), F.max("seq")
    ).collect()
    for _, min_rank, max_rank, min_seq, max_seq in sorted(bounds) or [
        (0, 0, -1, 0, -1)
    ]:
        in_range = F.col("seq").between(min_seq, max_seq)
        chunk = ranked.filter(
            in_range & F.col("_rank").between(min_rank, max_rank)
        ).drop("_rank")
        yield attempts.filter(in_range).select("seq", "content").join(
            F.broadcast(chunk), "seq"
        )


def write_payloads(selected: DataFrame, attempts: DataFrame, root: str) -> DataFrame:
    """Eagerly write the payload of each ``seq`` to its ``path``, reading it only once.

    Returns ``seq``, ``path``, the payload's ``size`` and ``md5``, and ``error``, which is null if
    the file is in place. An empty payload or a null path is an error.
    """
    size = zero_if_null(F.length("content")).cast("bigint")
    content = F.when(size > 0, F.col("content"))
    payload_columns = {"size": size, "md5": F.md5("content"), "content": content}
    chunks = join_payloads_in_chunks(
        selected.select("seq", "path").distinct(), attempts
    )
    results = reduce(
        DataFrame.union,
        (write_files(df.withColumns(payload_columns), root) for df in chunks),
    )
    return results.groupBy("seq", "path", "size", "md5").agg(
        F.max("error").alias("error")
    )


def payload_sizes(attempts: DataFrame, known_sizes: DataFrame) -> DataFrame:
    """Return ``seq`` and ``size`` of attempts not in ``known_sizes``, skipping older payloads."""
    new_attempts = (
        attempts.select("seq").distinct().join(known_sizes, "seq", "left_anti")
    )
    min_seq, max_seq = new_attempts.agg(F.min("seq"), F.max("seq")).first()
    size = zero_if_null(F.length("content")).cast("bigint").alias("size")
    sizes = attempts.filter(F.col("seq").between(min_seq, max_seq)).select("seq", size)
    return sizes.distinct().join(known_sizes, "seq", "left_anti")

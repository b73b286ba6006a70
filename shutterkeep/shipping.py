"""Helpers for running Python file and network I/O on executors."""

import sys
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors need not install the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Stream each partition's rows through ``func``, holding one Arrow batch in memory at a time.

    Output keys that are not in ``schema`` are dropped, and missing columns are set to null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while output_rows := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)

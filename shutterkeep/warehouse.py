"""Access to a job's input tables and output storage."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.scratch import create_scratch_folder
from shutterkeep.sources.folders import Folder
from shutterkeep.sources.stored import StoredTable, get_live_loads
from shutterkeep.sources.tables import SCHEMAS, get_key_column, read_table


class Warehouse:
    """The read-only input tables in ``data_dir`` and all job output and state in ``out_dir``.

    Jobs that share an ``out_dir`` see each other's changes and resume their own work. Without one,
    a job is a dry run: it writes to a scratch directory that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._root = None if out_dir is None else Folder(spark, out_dir).uri
        self._lock = Lock()

    @property
    def root(self) -> str:
        """The output directory. For a dry run, it is created lazily on first access."""
        with self._lock:
            if self._root is None:
                self._root = create_scratch_folder(self.spark)
            return self._root

    def read(self, name: str) -> DataFrame:
        """Read an input table, including any changes made by earlier jobs."""
        if self._root is None or not self.has_stored(name):
            return read_table(self.spark, self.data_dir, name)
        return self.maintained(name).read()

    def given(self, name: str) -> DataFrame:
        """Read the unmodified input table from ``data_dir``, or an empty one if it is missing."""
        if Folder(self.spark, self.data_dir).has(f"{name}.parquet"):
            return read_table(self.spark, self.data_dir, name)
        return self._no_rows(SCHEMAS[name])

    def maintained(self, name: str, cluster_by: str | None = None) -> StoredTable:
        """Open an input table for writing. It does not have to exist in ``data_dir`` yet.

        Only the changes are stored; the input is never copied.
        """
        return self.table(name, self.given(name), [get_key_column(name)], cluster_by)

    def table(
        self,
        name: str,
        base: DataFrame | str,
        keys: Sequence[str] = (),
        cluster_by: str | None = None,
    ) -> StoredTable:
        """Open a stored table. ``base`` is its initial rows, or a DDL schema to start empty."""
        if isinstance(base, str):
            base = self._no_rows(base)
        return StoredTable(f"{self.root}/tables/{name}", base, keys, cluster_by)

    def has_stored(self, name: str) -> bool:
        """Return whether any job has written to this table."""
        return (
            get_live_loads(Folder(self.spark, f"{self.root}/tables/{name}")) is not None
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a derived table and return the stored rows."""
        return self.table(name, df).replace(df)

    def stored(self, name: str, keys: Sequence[str] = ()) -> DataFrame:
        """Read the rows that jobs have written to a table. Upserted tables require ``keys``."""
        return StoredTable.existing(
            self.spark, f"{self.root}/tables/{name}", keys
        ).read()

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows to a report for manual review. Each run gets its own numbered directory."""
        return StoredTable(f"{self.root}/reports/{name}", df).replace(df)

    def new_folder(self, name: str) -> str:
        """Return the path of the next unused numbered directory under ``name``."""
        parent = Folder(self.spark, f"{self.root}/{name}")
        return f"{parent.uri}/{parent.next_number()}"

    def _no_rows(self, schema: str) -> DataFrame:
        null_struct = F.lit(None).cast(f"struct<{schema}>").alias("row")
        return (
            self.spark.range(0).select(null_struct).select("row.*").filter(F.lit(False))
        )

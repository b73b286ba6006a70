"""Parquet tables with atomic commits, which stay consistent if a job is interrupted."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from shutterkeep.operators.keyed import key_ranges, last_per_key
from shutterkeep.sources.folders import Folder

# Tiered compaction merges this many loads of one kind and tier into one load of the next tier. A
# table of n loads is then read from O(log n) folders, and each row is rewritten O(log n) times.
LOADS_PER_MERGE = 8
_LOADS_FILE = "_LOADS"
_REMOVED = "_removed"


class Load(NamedTuple):
    """A numbered folder of ``full``, ``append`` or ``upsert`` rows."""

    number: str
    kind: str
    tier: int

    def is_peer_of(self, other: "Load") -> bool:
        """Return whether both loads share a kind and tier, and so are compacted together."""
        return (self.kind, self.tier) == (other.kind, other.tier)


def get_live_loads(folder: Folder) -> list[Load] | None:
    """Return the loads in a table's latest commit, oldest first, or None if it has no commits."""
    if (number := _find_latest_commit(folder)) is None:
        return None
    entries = map(str.split, folder.read_note(f"{number}/{_LOADS_FILE}").splitlines())
    return [Load(load_number, kind, int(tier)) for load_number, kind, tier in entries]


def _find_latest_commit(folder: Folder) -> str | None:
    numbers = folder.numbers_newest_first()
    return next(
        (number for number in numbers if folder.has(f"{number}/{_LOADS_FILE}")), None
    )


class StoredTable:
    """A table made of initial rows plus subsequent loads, each stored in a numbered folder.

    A load is committed once its folder contains the list of live loads, so an interrupted write
    leaves the table unchanged. Files are never overwritten or deleted, so a DataFrame read earlier
    remains a valid snapshot and can feed the next load. Loads are cast to the table schema, with
    missing columns set to null. With ``cluster_by``, they are sorted by that integer column so that
    ``near`` can skip data. Concurrent writers are not supported.
    """

    def __init__(
        self,
        path: str,
        initial_df: DataFrame,
        keys: Sequence[str] = (),
        cluster_by: str | None = None,
    ):
        self._spark = initial_df.sparkSession
        self._folder = Folder(self._spark, path)
        self._opening = initial_df
        self._schema = initial_df.schema.toNullable()
        self._keys = list(keys)
        self._cluster_by = cluster_by

    @classmethod
    def existing(
        cls, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> "StoredTable":
        """Open the table at ``path``, with the schema of its latest load and no initial rows."""
        if (number := _find_latest_commit(Folder(spark, path))) is None:
            raise FileNotFoundError(f"no job has written {path} yet")
        return cls(
            path, spark.read.parquet(f"{path}/{number}").drop(_REMOVED).limit(0), keys
        )

    @property
    def uri(self) -> str:
        """The URI of the table's root folder."""
        return self._folder.uri

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        loads = self._loads()
        full_loads, appends, upserts = (
            [load for load in loads if load.kind == kind]
            for kind in ("full", "append", "upsert")
        )
        df = self._scan(full_loads) if full_loads else self._opening
        if appends:
            df = df.unionByName(self._scan(appends))
        if upserts:
            changes = self._changes(upserts)
            unchanged = df.join(changes, self._keys, "left_anti").select(*df.columns)
            df = unchanged.unionByName(
                changes.filter(F.col(_REMOVED).isNull()).drop(_REMOVED)
            )
        return df

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows whose cluster key is in ``keys_df``, pruning other ranges."""
        if not self._loads():
            return self._opening
        return self.read().filter(key_ranges(keys_df, self._cluster_by))

    def newest(self) -> DataFrame:
        """Read a subset of the table that includes the most recently appended rows."""
        insert_loads = [load for load in self._loads() if load.kind != "upsert"]
        return self._scan(insert_loads[-1:]) if insert_loads else self._opening

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows with new keys, and return them as stored."""
        return self._write(df, "append")

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Update or insert rows, one per key, and return them as stored.

        Keys in ``removed`` are deleted in the same commit and must not also appear in ``df``.
        """
        if not self._keys:
            raise ValueError(f"{self.uri} has no key to upsert by")
        if removed is not None:
            tombstones = removed.select(*self._keys, F.lit(True).alias(_REMOVED))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return self._write(df, "upsert").filter(F.col(_REMOVED).isNull()).drop(_REMOVED)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, and return the rows as stored."""
        return self._write(df, "full")

    def _loads(self) -> list[Load]:
        return get_live_loads(self._folder) or []

    def _schema_of(self, kind: str) -> StructType:
        tombstone_fields = (
            [StructField(_REMOVED, BooleanType())] if kind == "upsert" else []
        )
        return StructType([*self._schema, *tombstone_fields])

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        paths = [f"{self.uri}/{load.number}" for load in loads]
        return self._spark.read.schema(self._schema_of(loads[0].kind)).parquet(*paths)

    def _changes(self, upserts: Sequence[Load]) -> DataFrame:
        """Return the latest change for each key."""
        changes = self._scan(upserts)
        if len(upserts) == 1:
            return changes
        load_path = F.substring_index("_metadata.file_path", "/", -2)
        return last_per_key(
            changes.withColumn("_load", load_path), self._keys, ["_load"]
        ).drop("_load")

    def _write(self, df: DataFrame, kind: str) -> DataFrame:
        load = self._store(df, kind, tier=0)
        stored_df = self._scan([load])
        loads = (
            [load]
            if kind == "full"
            else self._loads() + ([] if stored_df.isEmpty() else [load])
        )
        self._commit(load, loads)
        while (
            len(peers := [other for other in loads if other.is_peer_of(load)])
            >= LOADS_PER_MERGE
        ):
            merged_df = self._changes(peers) if kind == "upsert" else self._scan(peers)
            sort_key = self._cluster_by or self._schema.names[0]
            sorted_df = merged_df.repartitionByRange(sort_key).sortWithinPartitions(
                sort_key
            )
            load = self._store(sorted_df, kind, load.tier + 1)
            loads = [other for other in loads if other not in peers] + [load]
            self._commit(load, loads)
        return stored_df

    def _store(self, df: DataFrame, kind: str, tier: int) -> Load:
        load = Load(self._folder.next_number(), kind, tier)
        schema = self._schema_of(kind)
        missing_columns = {
            name: F.lit(None) for name in schema.names if name not in df.columns
        }
        typed_df = df.withColumns(missing_columns).select(
            *(F.col(f.name).cast(f.dataType) for f in schema)
        )
        if self._cluster_by is not None:
            typed_df = typed_df.sortWithinPartitions(self._cluster_by)
        typed_df.write.parquet(f"{self.uri}/{load.number}")
        return load

    def _commit(self, load: Load, loads: Sequence[Load]) -> None:
        commit_text = "".join(
            f"{number} {kind} {tier}\n" for number, kind, tier in loads
        )
        self._folder.write_note(f"{load.number}/{_LOADS_FILE}", commit_text)

import os
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shutterkeep.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from shutterkeep.sources import files
from shutterkeep.sources.folders import Folder
from shutterkeep.sources.stored import StoredTable
from tests.support import snapshot_files, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key int, value string")


@pytest.fixture
def table(rows, tmp_path):
    return StoredTable(str(tmp_path / "a table"), rows((1, "opening")), ["key"])


def test_loads_accumulate_and_reads_are_snapshot_isolated(table, rows):
    table.append(rows((2, "added")))
    snapshot_df = table.read()
    table.upsert(rows((1, "changed"), (3, "new")))
    table.upsert(rows((1, "changed again")))
    assert collect_sorted_rows(table.read()) == [
        (1, "changed again"),
        (2, "added"),
        (3, "new"),
    ]
    table.replace(rows((9, "alone")))
    assert collect_sorted_rows(table.read()) == [(9, "alone")]
    assert collect_sorted_rows(snapshot_df) == [(1, "opening"), (2, "added")]


def test_uncommitted_loads_are_ignored(table, rows, tmp_path):
    rows((2, "half")).write.parquet(str(tmp_path / "a table" / "0000000001"))
    with pytest.raises(PySparkException):
        table.append(rows((3, "")).withColumn("value", F.raise_error("lost")))
    table.append(rows((4, "whole")))
    assert collect_sorted_rows(table.read()) == [(1, "opening"), (4, "whole")]


def test_loads_are_compacted_and_empty_loads_are_skipped(table, rows, monkeypatch):
    monkeypatch.setattr("shutterkeep.sources.stored.LOADS_PER_MERGE", 2)
    for n in range(2, 6):
        table.append(rows((n, "added")))
        table.upsert(rows((n % 2, f"change {n}")), removed=rows((2, "")))
    table.append(rows())
    assert len({os.path.dirname(file) for file in table.read().inputFiles()}) == 2
    assert collect_sorted_rows(table.read()) == [
        (0, "change 4"),
        (1, "change 5"),
        (3, "added"),
        (4, "added"),
        (5, "added"),
    ]


def test_lookup_pushes_down_key_range_filters(spark, tmp_path, capsys):
    table = StoredTable(str(tmp_path), spark.range(0), cluster_by="id")
    table.append(spark.range(100_000))
    pruned_df = table.near(spark.createDataFrame([(7,), (9,), (90_000,)], "id long"))
    assert collect_sorted_rows(pruned_df) == [(7,), (8,), (9,), (90_000,)]
    pruned_df.explain("formatted")
    assert "GreaterThanOrEqual(id,90000)" in capsys.readouterr().out


def test_scratch_scope_deletes_all_but_retained_data(spark, tmp_path):
    with scratch_scope() as retain:
        temp_df = materialize(spark.range(3))
        retained_df = retain(temp_df)
    assert not os.path.exists(urlsplit(temp_df.inputFiles()[0]).path)
    assert retained_df.count() == 3
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_temporary()


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert get_shared_folder(spark) in create_scratch_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def write(spark, root, contents):
    df = spark.createDataFrame(contents.items(), "path string, content binary")
    return {row.path: row.error for row in files.write_files(df, str(root)).collect()}


def test_invalid_paths_fail_individually_and_cannot_escape_root(spark, tmp_path):
    root = tmp_path / "root"
    write(spark, root, {"/taken": b"file"})
    errors = write(
        spark, root, {"/a/b.gz": b"raw", "/../out": b"x", "/taken/c": b"x", "/\0": b"x"}
    )
    assert [path for path, error in errors.items() if error is None] == ["/a/b.gz"]
    assert snapshot_files(tmp_path) == {"root/a/b.gz": b"raw", "root/taken": b"file"}


def test_only_changed_files_are_rewritten(spark, tmp_path):
    write(spark, tmp_path, {"/same": b"aa", "/changed": b"aa"})
    os.utime(tmp_path / "same", (5, 5))
    write(spark, tmp_path, {"/same": b"aa", "/changed": b"bb"})
    assert (tmp_path / "same").stat().st_mtime == 5
    assert snapshot_files(tmp_path) == {"same": b"aa", "changed": b"bb"}


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    size_col = F.when(F.col("id") == 7, 3 << 20).otherwise(1 << 18)
    files_df = spark.range(100, numPartitions=1).select(
        F.concat(F.lit("/"), "id").alias("path"),
        F.repeat(F.lit("x"), size_col).cast("binary").alias("content"),
    )
    original_map_in_arrow = type(files_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 8 << 20:
            raise MemoryError(f"{batch.nbytes} bytes at once")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_with_size_check)
    assert (
        collect_sorted_rows(files.write_files(files_df, str(tmp_path)), "error")
        == [(None,)] * 100
    )
    sizes = {name: len(content) for name, content in snapshot_files(tmp_path).items()}
    assert sizes == {str(n): 3 << 20 if n == 7 else 1 << 18 for n in range(100)}
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_write_text_files_raises_on_write_failure(spark, tmp_path):
    text_files_df = spark.createDataFrame(
        [("/..", ["a"])], "path string, lines array<string>"
    )
    with pytest.raises(OSError):
        files.write_text_files(text_files_df, str(tmp_path))


def test_multi_pass_scan_finds_empty_and_hidden_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "LISTINGS_PER_DIRECTORY", 2)
    contents = {f"/{n % 2}/{n % 3}/{n}/f": b"x" * n for n in range(12)} | {
        "/_a": b"",
        "/.b é": b"1",
    }
    write(spark, tmp_path, contents)
    listing_df = files.scan_files(spark, str(tmp_path))
    assert collect_sorted_rows(listing_df, "path", "size") == sorted(
        (path, len(contents[path])) for path in contents
    )

import csv
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shutterkeep.sources import manifests
from tests.support import collect_sorted_rows

CSV_TEXTS = st.lists(st.text('a é,,""\r\n', max_size=30), min_size=60, max_size=60)


def reference_csv_records(content):
    """Parse records with the stdlib CSV reader, replacing line breaks in cells with spaces."""
    records = csv.reader(io.StringIO(content, newline=""))
    return [[re.sub(r"\r\n|\r|\n", " ", cell) for cell in record] for record in records]


def make_manifests_with_header(spark, *contents):
    df = spark.createDataFrame(enumerate(contents), "folder int, content string")
    return manifests.with_header(df)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(CSV_TEXTS)
def test_parsed_records_match_stdlib_csv_reader(spark, contents):
    rows_df = manifests.parse_manifest_rows(
        make_manifests_with_header(spark, *contents)
    )
    assert collect_sorted_rows(rows_df, "folder", "row_no", "cells") == [
        (folder, row_no, record)
        for folder, content in enumerate(contents)
        for row_no, record in enumerate(reference_csv_records(content))
        if row_no > 0 and "".join(record).strip()
    ]


def test_long_cells_and_wide_records_are_not_truncated(spark):
    content = 'a\n"' + 'x""' * 200_000 + '"' + ",y" * 20_000
    [row] = manifests.parse_manifest_rows(
        make_manifests_with_header(spark, content)
    ).collect()
    assert row.cells == ['x"' * 200_000, *["y"] * 20_000]


def test_cells_are_mapped_to_header_names(spark):
    rows_df = manifests.parse_manifest_rows(
        make_manifests_with_header(spark, "a[1],,b\r , \r1,2,3,4\r5")
    )
    assert collect_sorted_rows(
        manifests.explode_named_cells(rows_df).drop("folder")
    ) == [
        (2, 1, "a", "1"),
        (2, 3, "b", "3"),
        (3, 1, "a", "5"),
        (3, 3, "b", ""),
    ]
    assert collect_sorted_rows(manifests.unnamed_values(rows_df).drop("folder")) == [
        (2, 2, "2"),
        (2, 4, "4"),
    ]

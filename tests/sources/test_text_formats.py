import random

from pyspark.sql import functions as F

from shutterkeep.sources.archive_items import parse_archived_metadata
from shutterkeep.sources.dump import extract_dump
from shutterkeep.sources.error_log import parse_error_log
from shutterkeep.sources.journal import (
    journal_line,
    get_latest_journal_entries,
    read_journal,
)
from shutterkeep.sources.text_files import export_tsv, load_tsv, read_lines
from tests.support import (
    make_timestamp,
    make_dump_line,
    error_line,
    collect_sorted_rows,
)


def make_random_texts(alphabet, count):
    rng = random.Random(9)
    return ["".join(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in range(count)]


def test_tsv_round_trip_preserves_values_and_order(stressed, tmp_path):
    texts = ["﻿a", None, "", "\\N", *make_random_texts('\\\t\n\r tnN"é﻿', 400)]
    rows = [(index, text, index % 3 or None, text) for index, text in enumerate(texts)]
    df = stressed.createDataFrame(
        rows, "place int, a string, b int, c string"
    ).repartition(5)
    export_tsv(df, ["a", "b", "c"], ["place"], str(tmp_path / "export"))

    loaded_df = load_tsv(
        stressed, str(tmp_path / "export"), "a string, b int, c string", {"d": F.lit(1)}
    )
    ordered_rows = loaded_df.orderBy("line_no").drop("line_no", "line").collect()
    assert [tuple(row) for row in ordered_rows] == [(*row[1:], 1) for row in rows]


def test_read_lines_preserves_order_across_splits_and_numbered_files(spark, tmp_path):
    for part in (8, 9, 10):
        (tmp_path / f"dump-{part}").write_text(
            "".join(f"{part * 1000 + n}\n" for n in range(1000))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = read_lines(session, str(tmp_path)).orderBy("line_no").collect()
    assert [int(row.line) for row in lines] == list(range(8000, 11000))


def test_sort_keys_are_numeric_regardless_of_file_name(stressed, tmp_path):
    names = ["a b", "a+b", "a%20b", "café #1 of many"]
    for name in names:
        (tmp_path / name).write_text(f"{name}\n" * 3)
    lines_df = read_lines(stressed, str(tmp_path))
    assert "string" not in dict(lines_df.dtypes)["line_no"]
    assert collect_sorted_rows(lines_df, "line_no.file_rank", "line") == sorted(
        [*enumerate(["a+b", "a b", "a%20b", "café #1 of many"])] * 3
    )


def test_lenient_parsing_accepts_space_delimiters_but_shifts_fields_on_double_spaces(
    spark,
):
    space_delimited_line = make_dump_line(
        1, "url", dict.fromkeys(range(2, 15), "x")
    ).replace("\t", "   ")
    double_space_line = make_dump_line(2, "url", {7: "a  b", 14: "page"})
    lines_df = spark.createDataFrame(
        [(space_delimited_line,), (double_space_line,)], ["line"]
    )

    def collect_accepted_rows(lenient):
        return collect_sorted_rows(
            extract_dump(lines_df, lenient).filter("accepted"),
            "photo_id",
            "original_url",
        )

    assert collect_accepted_rows(lenient=True) == [(1, "url"), (2, "page")]
    assert collect_accepted_rows(lenient=False) == [(2, "url")]


def test_journal_round_trip_preserves_file_names(spark):
    names = make_random_texts(" +%2F~*/é🌅\n", 200)
    uploads = [("/a", name, 5, "item", name, seq) for seq, name in enumerate(names)]
    df = spark.createDataFrame(
        uploads, ["folder", "file", "mtime", "item", "filename", "seq"]
    )
    lines_df = df.select("folder", "seq", journal_line().alias("line"))
    assert collect_sorted_rows(read_journal(lines_df)) == sorted(uploads)


def test_latest_journal_entry_is_selected_by_seq_not_mtime(spark):
    lines = ["U a%2Fb 9 first b", "U a/b 3 second b", "U a/b 4 cut", "X a/b 5 other b"]
    df = spark.createDataFrame(
        [("/a", *line) for line in enumerate(lines)], ["folder", "seq", "line"]
    )
    assert collect_sorted_rows(get_latest_journal_entries(df)) == [
        ("/a", "a/b", 3, "second", "b", 1, 2)
    ]


def test_error_timestamps_use_logged_time_zone(stressed):
    expected = {
        error_line("15:50:00", day="Mar 12", zone="PST"): make_timestamp().timestamp(),
        error_line("16:50:00", day="Mar 12", zone="PDT"): make_timestamp().timestamp(),
        error_line("23:50:00", day="Mar  2"): make_timestamp(-10 * 86_400).timestamp(),
        error_line("10:00:00", day="Feb 30"): None,
        error_line("10:00:60"): None,
        error_line("10:00:00", zone="CET"): None,
        error_line("10:00:00", stage=""): None,
    }
    parsed_df = parse_error_log(
        stressed.createDataFrame([(line,) for line in expected], ["line"])
    )
    assert (
        dict(parsed_df.select("line", F.unix_seconds("failed_at")).collect())
        == expected
    )


def test_archive_metadata_distinguishes_missing_items_from_failed_lookups(spark):
    responses = [
        "{}",
        '{"a": ""}',
        '{"a": "x", "b": ["y", "x"], "c": [], "d": 5}',
        '{"a": "x"',
        "[]",
        None,
    ]
    df = spark.createDataFrame(enumerate(responses), "item int, metadata string")
    assert collect_sorted_rows(parse_archived_metadata(df)) == [
        (0, False, False, {}),
        (1, False, True, {}),
        (2, False, True, {"a": ["x"], "b": ["y", "x"]}),
        *((item, True, False, None) for item in (3, 4, 5)),
    ]

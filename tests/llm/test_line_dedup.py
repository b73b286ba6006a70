from shutterkeep.llm import specs
from shutterkeep.llm.line_dedup import drop_boilerplate_lines
from shutterkeep.llm.queries import documents_without_boilerplate
from tests.support import collect_sorted_rows


def run_line_dedup(spark, pages, **options):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    df = spark.createDataFrame(rows, "id long, host string, text string")
    result = drop_boilerplate_lines(df, **{"max_ratio": 0.5, "min_pages": 2} | options)
    return [
        row[1:]
        for row in collect_sorted_rows(result, "id", "text", "n_lines", "n_dropped")
    ]


def test_line_frequency_is_computed_per_host(stressed):
    pages = [
        ("a", "Home\none\nhalf"),
        ("a", "two\n Home\r\n\nhalf\nHome"),
        ("a", "Home"),
        ("a", "own\nown\nown\n"),
        ("b", "Home\nthree"),
        ("b", "four"),
    ]
    assert run_line_dedup(stressed, pages) == [
        ("one\nhalf", 3, 1),
        ("two\n\nhalf", 5, 2),
        ("", 1, 1),
        ("own\nown\nown\n", 4, 0),
        ("Home\nthree", 2, 0),
        ("four", 1, 0),
    ]


def test_handles_nulls_blank_lines_and_empty_input(spark):
    pages = [
        (None, "x"),
        (None, "x"),
        ("a", None),
        ("a", ""),
        ("a", " \n"),
        ("a", " \n"),
    ]
    assert run_line_dedup(spark, pages, max_ratio=0.1) == [
        ("x", 1, 0),
        ("x", 1, 0),
        (None, 0, 0),
        ("", 1, 0),
        (" \n", 2, 0),
        (" \n", 2, 0),
    ]
    assert run_line_dedup(spark, []) == []


def test_duplicate_pages_can_be_counted_once(spark):
    pages = [("a", "menu\nstory")] * 3 + [("a", "menu\nother")]
    assert [text for text, *_ in run_line_dedup(spark, pages)] == ["", "", "", "other"]
    result = run_line_dedup(spark, pages, copies_count_once=True)
    assert [text for text, *_ in result] == ["story", "story", "story", "other"]


def test_long_pages_are_processed_in_full(spark):
    shared_lines = "\n".join(map(str, range(60_000)))
    pages = [("a", f"{shared_lines}\nlast {n}") for n in range(2)]
    assert run_line_dedup(spark, pages) == [
        (f"last {n}", 60_001, 60_000) for n in range(2)
    ]


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    schema = (
        "host string, text string, n_lines int, keys int, row int, kept map<int, int>"
    )
    pages = spark.createDataFrame([("a", "x", 9, 1, 2, {3: 4})] * 5, schema)
    result = drop_boilerplate_lines(pages)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert list(map(tuple, result.collect())) == [("a", "", 1, 1, 2, {3: 4}, 1)] * 5


def test_sample_matches_reference_sql(assert_matches_sql):
    assert_matches_sql(
        documents_without_boilerplate, specs.DOCUMENTS_WITHOUT_BOILERPLATE
    )

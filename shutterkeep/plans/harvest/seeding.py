"""Jobs that seed and activate the search tasks for a harvest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.operators.keyed import get_max_value, get_new_rows
from shutterkeep.operators.ordering import assign_ids
from shutterkeep.operators.skew import lookup_join
from shutterkeep.operators.tasks import (
    HARVEST_START,
    HARVEST_STOP,
    SEARCH_PARAMETERS,
    SLICE_SECONDS,
    initial_cursor,
    restore_cursors,
    build_license_prefix_grid,
    build_time_slices,
)
from shutterkeep.operators.terms import (
    filter_query_log,
    find_frequent_values,
    term_rejection_reason,
    count_logged_terms,
    shuffle_terms,
    normalize_term,
    deduplicate_lines,
)
from shutterkeep.plans.loading import append_with_ids, append_new_keys
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.sources.text_files import scan_lines
from shutterkeep.warehouse import Warehouse


def seed_prefix_tasks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``prefix_tasks``, with one search per two-letter title prefix and open license.

    The API caps the number of results per search, so each license is harvested in small shards.
    Searches already in progress keep their cursor.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return _seed_tasks(warehouse, "prefix", build_license_prefix_grid(spark))


def seed_slice_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: int = HARVEST_START,
    stop: int = HARVEST_STOP,
    stride: int = SLICE_SECONDS,
) -> DataFrame:
    """Write ``slice_tasks``, with one search per ten minutes of upload time since the dump ended.

    Searches already in progress keep their cursor. Rerunning with different bounds adds slices
    with new ids.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    grid = build_time_slices(spark, start, stop, stride)
    return _seed_tasks(warehouse, "slice", grid)


def _seed_tasks(warehouse: Warehouse, kind: str, grid: DataFrame) -> DataFrame:
    """Append the grid's new searches to the existing ones and refresh all cursors."""
    table_name = f"{kind}_tasks"
    join_keys = SEARCH_PARAMETERS[kind]
    id_column = grid.columns[0]
    seeded = grid.withColumns({**initial_cursor(), "is_new": F.lit(True)})
    if warehouse.has_stored(table_name):
        existing = warehouse.stored(table_name)
        new_tasks = seeded.join(existing, join_keys, "left_anti")
        seeded = existing.unionByName(
            assign_ids(
                new_tasks,
                [id_column],
                id_column,
                get_max_value(existing, id_column) + 1,
            )
        )
    tasks = filter_by_kind(warehouse.maintained("search_tasks").read(), kind)
    return warehouse.publish(table_name, restore_cursors(seeded, tasks, join_keys))


def seed_term_tasks(
    spark: SparkSession,
    log_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = 42,
    keep: str = "singletons",
    ignore_case: bool = False,
    line_end: str = "\n",
) -> DataFrame:
    """Write ``term_tasks``, with one search per normalized term in the log files, in random order.

    By default only lines that occur once are kept, which targets the long tail of user queries;
    ``keep="distinct"`` also includes repeated lines. Existing terms are not added again.
    """
    table = Warehouse(spark, log_dir, out_dir).table(
        "term_tasks",
        "query_id bigint, query string, worker string, page_total int, page_current int",
    )
    lines = deduplicate_lines(
        filter_query_log(scan_lines(spark, log_dir, line_end)), keep
    )
    term = F.lower("query") if ignore_case else F.col("query")
    order_by = ["shuffle_key", "line"]
    new_terms = get_new_rows(
        table.read().withColumn("term", term),
        shuffle_terms(lines, seed).withColumn("term", term),
        ["term"],
        order_by,
    )
    append_with_ids(
        table,
        new_terms.drop("term").withColumns(initial_cursor()),
        order_by,
        "query_id",
    )
    return table.read()


def activate_seeded_tasks(
    spark: SparkSession, data_dir: str, out_dir: str, *, kind: str
) -> DataFrame:
    """Append the seeded searches of one ``kind`` to ``search_tasks`` for workers to pick up.

    Seeding is a separate step so that the list can be reviewed before it consumes API quota.
    Returns the added tasks; searches that already have a task are skipped.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    seeded = warehouse.stored(f"{kind}_tasks")
    tasks = seeded.withColumn("kind", F.lit(kind))
    key_columns = ["kind", *SEARCH_PARAMETERS[kind]]
    order_by = seeded.columns[:1]
    return append_new_keys(
        warehouse.maintained("search_tasks"), tasks, key_columns, order_by, "task_id"
    )


def top_up_term_tasks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add a task for each logged term that has none (case-insensitive), most frequent first.

    Returns the added tasks with their number of ``searches``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    tasks_table = warehouse.maintained("search_tasks")
    existing_terms = (
        filter_by_kind(tasks_table.read(), "term")
        .select(F.lower("query").alias("term"))
        .distinct()
    )
    term_counts = count_logged_terms(
        filter_by_kind(warehouse.read("log_lines"), "query")
    )
    new_tasks = assign_ids(
        term_counts.join(existing_terms, "term", "left_anti"),
        [F.desc("searches"), "seq"],
        "task_id",
        start=get_max_value(tasks_table.read(), "task_id") + 1,
    )
    tasks_table.append(
        new_tasks.withColumns({"kind": F.lit("term"), **initial_cursor()})
    )
    return new_tasks.select("task_id", "query", "searches")


def query_log_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each query log line using the rules of ``seed_term_tasks``.

    ``verdict`` is either ``kept`` or the rejection reason.
    """
    lines = filter_by_kind(
        Warehouse(spark, data_dir, out_dir).read("log_lines"), "query"
    )
    line_counts = lines.groupBy("line").agg(F.count("*").alias("occurrences"))
    verdict = F.coalesce(
        term_rejection_reason(),
        F.when(F.col("occurrences") > 1, "repeated"),
        F.lit("kept"),
    )
    return lookup_join(
        lines.select("seq", "line"), line_counts, ["line"], "inner"
    ).select("seq", "occurrences", verdict.alias("verdict"))


def frequent_search_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    share: float = 0.002,
) -> DataFrame:
    """Find the terms (case-insensitive) that make up at least ``share`` of all valid searches."""
    lines = filter_by_kind(
        Warehouse(spark, data_dir, out_dir).read("log_lines"), "query"
    )
    terms = filter_query_log(lines).select(F.lower(normalize_term()).alias("term"))
    return find_frequent_values(terms, "term", share, "searches")

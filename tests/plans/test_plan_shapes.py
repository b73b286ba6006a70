"""Check physical plans for scalability problems that small test datasets would not expose."""

import pytest

from shutterkeep.cli import JOBS
from shutterkeep.operators.search import match_slices
from shutterkeep.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["attribution_html", "manifest_header_check", "task_status", "url_parts"]
)
def test_row_level_jobs_have_no_shuffle_or_python_udf(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir()))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["item_metadata", "metadata_headers", "journal_latest"]
)
def test_aggregation_jobs_shuffle_once(stressed, sample_dir, plan_of, name):
    assert plan_of(JOBS[name](stressed, sample_dir())).count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "name",
    ["archive_backlog", "queue_id_gaps", "search_by_license", "slice_coverage_gaps"],
)
def test_ordering_avoids_single_partition_exchange(stressed, sample_dir, plan_of, name):
    assert "SinglePartition" not in plan_of(JOBS[name](stressed, sample_dir()))


def test_match_slices_uses_equi_join_and_prunes_columns(stressed, sample_dir, plan_of):
    photos_df, tasks_df = (
        read_table(stressed, sample_dir(), name) for name in ("photos", "search_tasks")
    )
    plan = plan_of(match_slices(photos_df, tasks_df))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "title" not in plan

"""Compare sketch estimates with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel

from shutterkeep.models.classifier import with_probability
from shutterkeep.models.features import with_url_features
from shutterkeep.models.upload_time import with_upload_estimate
from shutterkeep.operators.catalog import first_catalog_rows
from shutterkeep.plans import catalog, harvest, mirror, predictions
from shutterkeep.sources.tables import read_table
from shutterkeep.specs import inline_shared_sql
from tests.support import (
    read_report_rows,
    collect_sorted_rows,
    run_duckdb_query,
    write_tables,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir("0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def get_sql_rows(data_dir, sql):
    return sorted(
        zip(*run_duckdb_query(data_dir, inline_shared_sql(sql)).to_pydict().values())
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = get_sql_rows(
        data_dir,
        """-- uses: harvested
        SELECT coalesce(source, 'all'), coalesce(label, 'all'), count(*),
            count(DISTINCT photo_id), count(DISTINCT owner)
        FROM (SELECT *, coalesce(license::VARCHAR, 'unknown') AS label FROM harvested)
        WHERE photo_id IS NOT NULL AND priority > 0
        GROUP BY CUBE (source, label)
        """,
    )
    approx_rows = collect_sorted_rows(catalog.approx_catalog_counts(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_approx_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_rows = get_sql_rows(
        data_dir,
        r"""
        SELECT regexp_extract(path, '^/(mirror|store|stage)/', 1) AS area,
            lower(regexp_extract(path, '\.([^./]*)$', 1)), list(size ORDER BY size)
        FROM (SELECT DISTINCT * FROM file_listing) WHERE area <> '' GROUP BY ALL
        """,
    )
    approx_rows = collect_sorted_rows(
        mirror.approx_file_size_quantiles(spark, data_dir)
    )
    assert [row[:4] for row in approx_rows] == [
        (*key, len(sizes), sum(sizes)) for *key, sizes in exact_rows
    ]
    for row, (*_, sizes) in zip(approx_rows, exact_rows):
        rank_tolerance = 0.005 * len(sizes) + 1
        for quantile, size in zip((0.5, 0.9, 0.99), row[4:]):
            assert size in sizes
            assert bisect_left(sizes, size) + 1 - rank_tolerance <= quantile * len(
                sizes
            )
            assert quantile * len(sizes) <= bisect_right(sizes, size) + rank_tolerance


def test_prefilter_has_no_false_negatives(spark, data_dir):
    exact_rows = get_sql_rows(
        data_dir,
        """-- uses: storable_entries
        SELECT photo_id, count(*), photo_id IN (SELECT photo_id FROM photos)
        FROM storable_entries GROUP BY photo_id
        """,
    )
    prefilter_rows = collect_sorted_rows(harvest.known_photo_prefilter(spark, data_dir))
    assert [row[:2] for row in prefilter_rows] == [row[:2] for row in exact_rows]
    outcomes = [
        (row[2], exact_row[2]) for row, exact_row in zip(prefilter_rows, exact_rows)
    ]
    assert (False, True) not in outcomes
    assert outcomes.count((True, False)) <= 0.02 * outcomes.count((False, False)) + 5


def test_upload_estimates_are_monotonic_in_photo_id_and_fit_test_set(
    spark, data_dir, out_dir
):
    result_df = predictions.estimate_upload_time(spark, data_dir, out_dir)
    photos_pdf = result_df.toArrow().to_pandas().sort_values("photo_id")
    assert photos_pdf.photo_id.is_unique
    assert (
        photos_pdf.estimated_at.notna().all()
        and photos_pdf.estimated_at.is_monotonic_increasing
    )
    if (photos_pdf.role == "train").sum() >= 1000:
        test_pdf = photos_pdf[photos_pdf.role == "test"]
        assert (
            test_pdf.estimated_at - test_pdf.uploaded_at
        ).abs().median() <= 7 * SECONDS_PER_DAY

    model = IsotonicRegressionModel.load(f"{out_dir}/models/upload_time/0000000001")
    assert collect_sorted_rows(
        with_upload_estimate(result_df.drop("estimated_at"), model)
    ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize(
    ("job", "report", "least_area"),
    [
        (predictions.predict_download_failure, "download_failure_quality", 0.75),
        (predictions.predict_term_yield, "term_yield_quality", 0.7),
    ],
)
def test_classifiers_meet_minimum_auc_on_test_set(
    spark, data_dir, out_dir, job, report, least_area
):
    rows = collect_sorted_rows(job(spark, data_dir, out_dir))
    assert all(0 <= score <= 1 for *_, score in rows)
    positive_scores, negative_scores = (
        sorted(
            score
            for _, role, label, score in rows
            if role == "test" and label is outcome
        )
        for outcome in (True, False)
    )
    if min(len(positive_scores), len(negative_scores)) >= 30:
        u_statistic = (
            sum(
                bisect_left(negative_scores, score)
                + bisect_right(negative_scores, score)
                for score in positive_scores
            )
            / 2
        )
        auc = u_statistic / len(positive_scores) / len(negative_scores)
        assert auc >= least_area
        assert read_report_rows(out_dir, report, "area_under_roc") == [
            (pytest.approx(auc),)
        ]


def test_saved_risk_model_has_no_test_label_leakage(
    spark, sample_dir, tmp_path, out_dir
):
    source_dir = Path(sample_dir("0.01"))
    photos, downloads = (
        pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in ("photos", "downloads")
    )
    relabeled_downloads = [
        row | {"status": 1} if row["photo_id"] % 5 == 0 else row for row in downloads
    ]
    altered_dir = write_tables(
        tmp_path / "altered", photos=photos, downloads=relabeled_downloads
    )
    predictions.predict_download_failure(spark, altered_dir, out_dir)

    model = PipelineModel.load(f"{out_dir}/models/download_failure/0000000001")
    catalog_df = first_catalog_rows(
        read_table(spark, str(source_dir), "photos"), "original_url", "license"
    )
    scored_df = with_probability(with_url_features(catalog_df), model, "risk")
    expected_df = predictions.predict_download_failure(spark, str(source_dir))
    assert dict(collect_sorted_rows(scored_df, "photo_id", "risk")) == pytest.approx(
        dict(collect_sorted_rows(expected_df, "photo_id", "risk")), abs=1e-4
    )

"""Prediction jobs trained on past harvests and downloads.

Each job fits a model on the ``train`` split, saves it in a numbered folder under ``models``,
reports evaluation metrics on the ``test`` split, and returns a prediction for every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.models.classifier import fit_classifier, evaluate_auc, with_probability
from shutterkeep.models.features import (
    TERM_FEATURES,
    URL_FEATURES,
    with_term_features,
    with_url_features,
)
from shutterkeep.models.holdout import assign_split, filter_split
from shutterkeep.models.upload_time import fit_upload_time, with_upload_estimate
from shutterkeep.operators.catalog import first_catalog_rows, with_numeric_id
from shutterkeep.operators.downloads import DONE, FETCH_ERROR
from shutterkeep.operators.tasks import is_done
from shutterkeep.scratch import materialize
from shutterkeep.sources.tables import filter_by_kind
from shutterkeep.warehouse import Warehouse

__all__ = ["estimate_upload_time", "predict_download_failure", "predict_term_yield"]


def estimate_upload_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate every photo's upload time from its id, since search results do not include it."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    known_upload_time = F.when(F.col("uploaded_at") > 0, F.col("uploaded_at"))
    harvested_ids = (
        with_numeric_id(warehouse.read("source_photos")).select("photo_id").dropna()
    )
    photos = materialize(
        warehouse.read("photos")
        .unionByName(harvested_ids, allowMissingColumns=True)
        .groupBy("photo_id")
        .agg(F.min(known_upload_time).alias("uploaded_at"))
        .select(
            "photo_id",
            assign_split("photo_id", "uploaded_at").alias("role"),
            "uploaded_at",
        )
    )
    model = fit_upload_time(filter_split(photos, "train"))
    model.save(warehouse.new_folder("models/upload_time"))

    predictions = with_upload_estimate(photos, model)
    abs_error = F.abs(F.col("estimated_at") - F.col("uploaded_at"))
    metrics = filter_split(predictions, "test").agg(
        F.count("*").alias("photos"),
        F.percentile_approx(abs_error, 0.5).alias("median_error_seconds"),
        F.percentile_approx(abs_error, 0.9).alias("p90_error_seconds"),
    )
    warehouse.report("upload_time_quality", metrics)
    return predictions


def predict_download_failure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each photo's ``risk`` of a fetch error, so risky ones can be repaired or deferred."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    labels = (
        warehouse.read("downloads")
        .filter(F.col("status").isin(DONE, FETCH_ERROR))
        .select("photo_id", (F.col("status") == FETCH_ERROR).alias("failed"))
    )
    photos = first_catalog_rows(warehouse.read("photos"), "original_url", "license")
    features_df = with_url_features(photos).join(labels, "photo_id", "left")
    return _classify(
        warehouse,
        "download_failure",
        features_df,
        "photo_id",
        URL_FEATURES,
        "failed",
        "risk",
    )


def predict_term_yield(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each search term's ``chance`` of returning results, to prioritize the API quota."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    terms = filter_by_kind(warehouse.read("search_tasks"), "term").select(
        "task_id",
        "query",
        F.when(is_done(), F.col("page_total") > 0).alias("has_results"),
    )
    features_df = with_term_features(terms, warehouse.read("photos"))
    return _classify(
        warehouse,
        "term_yield",
        features_df,
        "task_id",
        TERM_FEATURES,
        "has_results",
        "chance",
    )


def _classify(
    warehouse: Warehouse,
    name: str,
    features_df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    label_col: str,
    score: str,
) -> DataFrame:
    split = assign_split(key, label_col).alias("role")
    dataset = materialize(features_df.select(key, split, label_col, *feature_cols))
    model = fit_classifier(filter_split(dataset, "train"), feature_cols, label_col)
    model.save(warehouse.new_folder(f"models/{name}"))
    scored = with_probability(dataset, model, score).drop(*feature_cols)
    warehouse.report(
        f"{name}_quality", evaluate_auc(filter_split(scored, "test"), score, label_col)
    )
    return scored

"""Isotonic regression of upload time on photo id, since the service assigns ids sequentially."""

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_KNOTS = 2048
MIN_PHOTOS_PER_KNOT = 25


def fit_upload_time(train_df: DataFrame) -> IsotonicRegressionModel:
    """Fit ``uploaded_at`` as a function of ``photo_id``. With empty input, the model predicts 0.

    The model is fitted on the medians of quantile buckets of ids, which makes it robust to bad
    dates and outlier ids, and limits the regression input to ``MAX_KNOTS`` points.
    """
    points = train_df.select(
        F.col("photo_id").cast("double").alias("_id"), "uploaded_at"
    )
    num_knots = min(MAX_KNOTS, points.count() // MIN_PHOTOS_PER_KNOT)
    if num_knots > 1:
        discretizer = QuantileDiscretizer(
            numBuckets=num_knots,
            inputCol="_id",
            outputCol="range",
            relativeError=0.25 / num_knots,
        )
        grouped = discretizer.fit(points).transform(points).groupBy("range")
    else:
        grouped = points.groupBy()
    medians = grouped.agg(
        *(
            F.percentile_approx(name, 0.5, 1000).alias(name)
            for name in ("_id", "uploaded_at")
        )
    )
    regression = IsotonicRegression(featuresCol="_id", labelCol="uploaded_at")
    return regression.fit(medians.fillna(0))


def with_upload_estimate(
    photos: DataFrame, model: IsotonicRegressionModel
) -> DataFrame:
    """Add ``estimated_at``, the predicted upload time in epoch seconds."""
    scored = model.transform(photos.withColumn("_id", F.col("photo_id").cast("double")))
    return scored.select(
        *photos.columns, F.rint("prediction").cast("bigint").alias("estimated_at")
    )

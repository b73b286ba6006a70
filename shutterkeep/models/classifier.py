"""Binary classification with logistic regression on named feature columns."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import zero_if_null
from shutterkeep.operators.ordering import sum_preceding, with_window_measures
from shutterkeep.scratch import materialize

# String features are hashed, which keeps the model size fixed regardless of their cardinality.
NUM_HASHED_FEATURES = 1 << 12
REG_PARAM = 1e-4
MAX_ITERATIONS = 20


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a model that predicts the probability that the boolean ``label_col`` is true.

    Duplicate examples are collapsed into weighted rows, so each iteration processes them once. One
    featureless example per class is added as a prior, which also allows fitting on empty or
    single-class data.
    """
    examples = train_df.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).count()
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(1).alias("count")
    )
    weighted = materialize(examples.unionByName(prior, allowMissingColumns=True))
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count", regParam=REG_PARAM, maxIter=MAX_ITERATIONS
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(weighted))])


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_auc(predictions: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with ``positives``, ``negatives`` and the exact ``area_under_roc``.

    The AUC is null unless both classes are present.
    """
    counts_by_score = predictions.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    ranked = with_window_measures(
        counts_by_score, [], [score_col], lower=sum_preceding("negatives")
    )
    u_statistic = F.sum(F.col("positives") * (F.col("lower") + F.col("negatives") / 2))
    positives = zero_if_null(F.sum("positives"))
    negatives = zero_if_null(F.sum("negatives"))
    return ranked.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )

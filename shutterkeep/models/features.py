"""Feature engineering for the photo and search term classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import zero_if_null
from shutterkeep.functions.text import distinct_words
from shutterkeep.functions.urls import extension, is_scaled_copy
from shutterkeep.operators.catalog import filter_licensed
from shutterkeep.operators.mirror import with_url_parts
from shutterkeep.operators.skew import lookup_join

URL_FEATURES = (
    "host",
    "license_code",
    "extension",
    "scaled",
    "video",
    "own_id",
    "odd_url",
)
TERM_FEATURES = ("no_words", "word_count", "unseen_word", "rarest_word", "mean_word")


def with_url_features(photos: DataFrame) -> DataFrame:
    """Add ``URL_FEATURES``: the photo's host, license and file type, and URL validity flags."""
    url = F.col("original_url")
    features = {
        "host": F.regexp_extract(url, r"://([^/?#]*)", 1),
        "license_code": F.col("license").cast("string"),
        "extension": extension("filename"),
        "scaled": is_scaled_copy("filename"),
        "video": url.rlike("(?i)video"),
        "own_id": F.col("url_photo_id").eqNullSafe(F.col("photo_id")),
        "odd_url": url.rlike(r"[\s?#]"),
    }
    return (
        with_url_parts(photos)
        .withColumns(features)
        .select(*photos.columns, *URL_FEATURES)
    )


def with_term_features(terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``TERM_FEATURES``: the word count of each ``query`` and its words' title frequencies."""
    title_words = filter_licensed(catalog).select(
        F.explode(distinct_words("title")).alias("word")
    )
    term_words = terms.select(
        "task_id", F.explode_outer(distinct_words("query")).alias("word")
    )
    log_frequency = F.log1p(zero_if_null("count"))
    features = (
        lookup_join(term_words, title_words.groupBy("word").count(), ["word"])
        .groupBy("task_id")
        .agg(
            (F.count("word") == 0).alias("no_words"),
            F.log1p(F.count("word")).alias("word_count"),
            (F.min(log_frequency) == 0).alias("unseen_word"),
            F.round(F.min(log_frequency), 1).alias("rarest_word"),
            F.round(F.avg(log_frequency), 1).alias("mean_word"),
        )
    )
    return terms.join(features, "task_id")

"""Pipeline that turns raw documents into one shuffled epoch of token ids.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are checkpointed to Parquet between stages, so executor loss never reruns an earlier stage.

Edge cases follow each operator's documented behavior. All stages process untruncated text and
return empty output for empty input; all but the last pass other columns through unchanged,
regardless of name. Null text fails the quality rules and is otherwise treated as empty. Rows with a
null ``source`` have no lines removed and are mixed as a separate source. A row with a null
``doc_id`` is never considered a duplicate. Duplicate rows are retained until the third stage, which
keeps one of them and breaks ties by lowest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.llm.bpe import encode_texts, load_vocabulary
from shutterkeep.llm.columns import WORD, nest_input_columns, unnest_input_columns
from shutterkeep.llm.jaccard import drop_near_duplicates
from shutterkeep.llm.line_dedup import drop_boilerplate_lines
from shutterkeep.llm.mixing import mix_sources
from shutterkeep.llm.quality import apply_quality_rules
from shutterkeep.llm.queries import read_corpus
from shutterkeep.scratch import scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    evaluated_df = apply_quality_rules(
        _isolate_columns(docs, "text", "lang"), language="lang"
    )
    return evaluated_df.filter(F.col("kept")).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's frequent lines and drop documents left without words as a result.

    Duplicates count once, so a widely copied article stays intact for the deduplication stage.
    """
    nested_df = _isolate_columns(docs, "text", "source")
    cleaned_df = drop_boilerplate_lines(
        nested_df, host="source", copies_count_once=True
    )
    filtered_df = cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(WORD)
    )
    return unnest_input_columns(
        filtered_df, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle, weighting each source by the square root of its total text size."""
    nested_df = _isolate_columns(docs, "doc_id", "source", "text")
    return mix_sources(nested_df, size=F.octet_length("text")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text; ``lossless`` indicates whether decoding reproduces the original."""
    texts_df = docs.select("doc_id", "source", "text")
    return encode_texts(texts_df, load_vocabulary(), verify=True).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def _isolate_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Expose only the given columns to an operator so its output cannot overwrite the others."""
    return nest_input_columns(docs, **{name: F.col(name) for name in column_names})

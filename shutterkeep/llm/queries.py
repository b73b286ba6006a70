"""Queries that run the operators with production settings on a data directory's corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from shutterkeep.llm.html_extraction import extract_main_text
from shutterkeep.llm.jaccard import jaccard_components
from shutterkeep.llm.line_dedup import drop_boilerplate_lines
from shutterkeep.llm.mixing import mix_sources
from shutterkeep.llm.quality import BASE_RULES, apply_quality_rules
from shutterkeep.llm.vector_search import top_k_search

NEIGHBOURS = 5
PROBE_EVERY = 50
FIXED_POINT_SCALE = 256


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules; ``base_failed`` flags documents that are too short or repetitive."""
    quality_df = apply_quality_rules(
        read_corpus(spark, data_dir, "documents"), language="lang"
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself.

    Components are quantized by rounding down to multiples of 1/256, so scores are integers that
    are reproducible on any machine.
    """
    vectors_df = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", _to_fixed_point).alias("embedding")
    )
    queries_df = vectors_df.filter(F.col("vec_id") % PROBE_EVERY == 0)
    return top_k_search(queries_df, vectors_df, NEIGHBOURS, skip_own_id=True)


def _to_fixed_point(component: Column) -> Column:
    scaled = component.cast("double") * FIXED_POINT_SCALE
    return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are frequent within a document's site, using ``source`` as the host."""
    cleaned_df = drop_boilerplate_lines(
        read_corpus(spark, data_dir, "documents"), host="source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests for comparing tokenizers."""
    vocabulary = load_vocabulary()
    encoded_df = encode_texts(
        read_corpus(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return decode_tokens(
        encoded_df.select("doc_id", "n_tokens", "token_ids"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_components(read_corpus(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes."""
    mixed_df = mix_sources(
        read_corpus(spark, data_dir, "documents"), size=F.octet_length("text")
    )
    return mixed_df.select("doc_id", "copy_no", "source", "rate", "shuffle_key", "text")

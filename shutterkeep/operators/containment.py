"""Set-containment join that matches each query to the texts containing all of its words."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.text import distinct_words
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize

# Upper bound on the false-positive candidate queries that a single probe is verified against.
MAX_QUERIES_PER_KEY = 64


def distinct_queries(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate term tasks that differ only in case, whitespace or word order.

    Returns the queries, as ``query_id`` and ``words``, and a mapping from ``task_id`` to
    ``query_id``, which is the id of the oldest task with the same words.
    """
    tasks = terms.select("task_id", distinct_words("query").alias("words"))
    queries = materialize(
        tasks.groupBy("words").agg(F.min("task_id").alias("query_id"))
    )
    return queries, lookup_join(tasks, queries, ["words"], "inner").drop("words")


def join_contained(texts: DataFrame, queries: DataFrame) -> DataFrame:
    """Join each text to every query whose words it contains, replacing ``words`` with ``query_id``.

    Both inputs have an array of distinct ``words`` and are scanned several times. Texts must have a
    unique ``text_id``, and their other columns should be narrow, since they are copied to every
    probe. Queries must have distinct word sets, and an empty query matches nothing.

    This uses prefix filtering: each query is indexed by its rarest word, and each text probes the
    index with all of its words. A hot key, shared by too many queries, is repeatedly extended with
    each query's next rarest word. This avoids a cross product of texts and queries on common words
    without missing any match. Only queries with words beyond their key are verified against the
    text.
    """
    text_words = texts.select("text_id", "words")
    pending = _sort_words_by_rarity(queries, texts).withColumn("_key", F.lit(""))
    probes = _extend_probes(texts.withColumn("_key", F.lit("")))
    has_more_words = F.size("_rest") > 0
    index_dfs, probe_dfs = [], []
    while True:
        pending = pending.withColumns(
            {
                "_key": _extend_key(F.col("_rest")[0]),
                "_rest": F.slice("_rest", 2, F.size("_rest")),
            }
        )
        key_counts = pending.filter(has_more_words).groupBy("_key").count()
        hot_keys = materialize(key_counts.filter(F.col("count") > MAX_QUERIES_PER_KEY))
        probe_dfs.append(probes)
        if hot_keys.isEmpty():
            index_dfs.append(pending)
            break
        flagged = lookup_join(pending, hot_keys, ["_key"])
        needs_longer_key = has_more_words & F.col("count").isNotNull()
        index_dfs.append(flagged.filter(~needs_longer_key).drop("count"))
        pending = materialize(flagged.filter(needs_longer_key).drop("count"))
        hot_probes = materialize(lookup_join(probes, hot_keys, ["_key"], "left_semi"))
        probes = _extend_probes(
            lookup_join(hot_probes, text_words, ["text_id"], "inner")
        )

    query_index = reduce(DataFrame.unionByName, index_dfs)
    candidates = lookup_join(
        reduce(DataFrame.unionByName, probe_dfs), query_index, ["_key"], "inner"
    )
    verified = (
        candidates.filter(has_more_words)
        .join(text_words, "text_id")
        .filter(F.size(F.array_except("_rest", "words")) == 0)
        .drop("words")
    )
    return (
        candidates.filter(~has_more_words).unionByName(verified).drop("_key", "_rest")
    )


def _extend_key(word: Column) -> Column:
    return F.concat("_key", word, F.lit(" "))


def _extend_probes(keyed_texts: DataFrame) -> DataFrame:
    """Extend each probe key with every word of its text that is not already in the key.

    The ``words`` column is dropped, since keeping it would make the output size quadratic in the
    number of words.
    """
    next_word = F.explode(F.array_except("words", F.split("_key", " ")))
    exploded = keyed_texts.withColumn("_word", next_word)
    return exploded.withColumn("_key", _extend_key(F.col("_word"))).drop(
        "words", "_word"
    )


def _sort_words_by_rarity(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each query's words as ``_rest``, sorted by ascending document frequency.

    Queries with a word that appears in no text are dropped.
    """
    frequencies = texts.select(F.explode("words").alias("word")).groupBy("word").count()
    query_words = queries.select("query_id", F.explode("words").alias("word"))
    sorted_words = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    return materialize(
        lookup_join(query_words, frequencies, ["word"])
        .groupBy("query_id")
        .agg(
            sorted_words.alias("_rest"), F.every(F.isnotnull("count")).alias("possible")
        )
        .filter("possible")
        .drop("possible")
    )

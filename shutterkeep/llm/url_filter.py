"""URL filtering by explicit rules, falling back to link graph scores when no rule matches.

Trust is personalised PageRank from trusted hosts along outgoing links (Gyöngyi et al., "Combating
Web Spam with TrustRank", 2004). Distrust is the same random walk from blocked hosts on the reversed
graph (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006), so a host is penalised
for its outgoing links, not its incoming ones. Both walks share one join and one aggregation per
iteration, over pre-aggregated host edges. Each iteration is materialized, so losing an executor
only recomputes that iteration.
"""

import string
from collections.abc import Sequence
from itertools import count
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.llm.columns import (
    nest_input_columns,
    text_or_empty,
    unnest_input_columns,
)
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize, scratch_scope

# Damping factor from the TrustRank paper.
DAMPING = 0.85
TOLERANCE = 1e-3
# A host is blocked if its distrust exceeds both MAX_DISTRUST_RATIO times its trust and MIN_DISTRUST
# times the mean distrust. The minimum prevents a single stray link from blocking a host.
MAX_DISTRUST_RATIO = 2.0
MIN_DISTRUST = 0.1

_ANCHOR = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _ascii_lower(F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def host_links(pages: DataFrame, *, url: str = "url", html: str = "html") -> DataFrame:
    """Return ``source, target, weight`` edges counting a host's pages that link to another host."""
    anchor_hosts = F.regexp_extract_all(text_or_empty(html), F.lit(_ANCHOR), 1)
    targets = F.array_distinct(F.transform(anchor_hosts, _ascii_lower))
    links = pages.select(
        url_host(F.col(url)).alias("source"), F.explode(targets).alias("target")
    )
    external_links = links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    )
    return external_links.groupBy("source", "target").agg(F.count("*").alias("weight"))


def seeds_from_rules(
    pages: DataFrame, rules: Sequence[UrlRule], *, url: str = "url"
) -> DataFrame:
    """Return ``host, trusted, blocked`` seeds: the fractions of pages the rules allow and block."""
    parsed_urls = pages.select(
        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    labeled_urls = parsed_urls.filter(F.col("host") != "").withColumn(
        "verdict", _match_rule(rules).verdict
    )
    fractions = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int")).alias(name)
        for name, verdict in (("trusted", "allow"), ("blocked", "block"))
    )
    return labeled_urls.groupBy("host").agg(*fractions)


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_steps: int | None = None,
) -> DataFrame:
    """Eagerly compute ``trust`` and ``distrust`` for each ``host`` reached from the seeds.

    ``links`` and ``seeds`` have the schemas returned by ``host_links`` and ``seeds_from_rules``.
    Each walk starts with a total mass of 1, distributed over its seeds by weight; mass that reaches
    a dangling node is not redistributed. Iteration stops after ``max_steps``, if given, or when
    each walk's total score change is within ``tolerance`` times the blocking threshold
    (``MIN_DISTRUST`` times the mean score).

    Weights of duplicate links or seeds are summed. Nulls, non-positive weights and self-loops are
    ignored. The result is empty if there are no seeds.
    """
    if max_steps is None and not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "without max_steps, damping must lie in [0, 1) and tolerance be positive"
        )
    with scratch_scope() as materialize_output:
        valid_links = links.filter(
            (F.col("source") != F.col("target")) & (F.col("weight") > 0)
        )
        both_directions = F.stack(
            F.lit(2), F.lit(True), "source", "target", F.lit(False), "target", "source"
        )
        edges = valid_links.select(
            both_directions.alias("trusting", "host", "next"), "weight"
        )
        edges = _normalize_weights(edges, ["trusting", "host"], "next")
        trusted, blocked = (
            F.col(name).cast("double") for name in ("trusted", "blocked")
        )
        stacked_weights = F.stack(F.lit(2), F.lit(True), trusted, F.lit(False), blocked)
        seed_weights = seeds.select(
            "host", stacked_weights.alias("trusting", "weight")
        ).dropna()
        seed_weights = _normalize_weights(
            seed_weights.filter(F.col("weight") > 0), ["trusting"], "host"
        )
        scores = seed_weights.withColumnRenamed("share", "score")
        for step in count() if max_steps is None else range(max_steps):
            scores = materialize(_propagate_step(scores, edges, seed_weights, damping))
            if _has_converged(scores, tolerance, max_change=2 * damping**step):
                break
        totals = (
            F.sum(
                F.when(F.col("trusting") == is_trust, F.col("score")).otherwise(0.0)
            ).alias(name)
            for name, is_trust in (("trust", True), ("distrust", False))
        )
        return materialize_output(scores.groupBy("host").agg(*totals))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    scores: DataFrame,
    *,
    url: str = "url",
    max_distrust_ratio: float = MAX_DISTRUST_RATIO,
    min_distrust: float = MIN_DISTRUST,
) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust``, using scores from ``propagate_trust``.

    The longest matching rule applies, with ``block`` winning ties. If no rule matches, ``rule`` is
    null and the host's scores determine the verdict; a host without scores, or exactly at a
    threshold, is allowed. A URL that is null or has no ``://`` gets an empty host and path.

    Returns one row per input row, including duplicates, so empty input gives empty output.
    Existing columns with an output column's name are overwritten.
    """
    distrust_threshold = min_distrust * (
        scores.agg(F.avg("distrust")).first()[0] or 0.0
    )
    parsed_pages = nest_input_columns(
        pages, host=url_host(F.col(url)), path=url_path(F.col(url))
    )
    scored_pages = lookup_join(
        parsed_pages, scores.select("host", "trust", "distrust"), ["host"]
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    is_distrusted = (distrust > max_distrust_ratio * trust) & (
        distrust > distrust_threshold
    )
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("fitting.rule"),
        "verdict": F.coalesce(
            "fitting.verdict", F.when(is_distrusted, "block").otherwise("allow")
        ),
        "trust": trust,
        "distrust": distrust,
    }
    return unnest_input_columns(
        scored_pages.withColumn("fitting", _match_rule(rules)), output_columns
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the best ``rule, verdict`` match for the ``host`` and ``path`` columns, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    matches = (
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_weights(
    df: DataFrame, group_cols: list[str], item_col: str
) -> DataFrame:
    """Sum ``weight`` per item and return it as a ``share`` of its group's total."""
    weights = materialize(
        df.groupBy(*group_cols, item_col).agg(F.sum("weight").alias("weight"))
    )
    totals = weights.groupBy(*group_cols).agg(F.sum("weight").alias("total"))
    share = (F.col("weight") / F.col("total")).alias("share")
    return materialize(
        lookup_join(weights, totals, group_cols, "inner").select(
            *group_cols, item_col, share
        )
    )


def _propagate_step(
    scores: DataFrame, edges: DataFrame, seed_weights: DataFrame, damping: float
) -> DataFrame:
    """Compute the next ``score`` and its ``change`` per walk and host. Skewed hosts are salted."""
    zero = F.lit(0.0)
    scored_edges = lookup_join(edges, scores, ["trusting", "host"], "inner")
    contributions = (
        scores.select(
            "trusting", "host", zero.alias("mass"), F.col("score").alias("before")
        )
        .union(
            scored_edges.select(
                "trusting", "next", damping * F.col("score") * F.col("share"), zero
            )
        )
        .union(
            seed_weights.select(
                "trusting", "host", (1 - damping) * F.col("share"), zero
            )
        )
    )
    change = F.abs(F.sum("mass") - F.sum("before")).alias("change")
    return contributions.groupBy("trusting", "host").agg(
        F.sum("mass").alias("score"), change
    )


def _has_converged(scores: DataFrame, tolerance: float, max_change: float) -> bool:
    """Return whether each walk's last change is within tolerance of its blocking threshold.

    Changes are summed (L1 norm) because many small ones can later accumulate in a single host.
    ``max_change`` is the theoretical maximum for this iteration; any excess is rounding error and
    must not prevent convergence.
    """
    walk_stats = (
        scores.groupBy("trusting")
        .agg(F.sum("change"), F.sum("score"), F.count("*"))
        .collect()
    )
    # A host in both walks counts twice, which only makes the bound stricter.
    n_hosts = sum(n for *_, n in walk_stats)
    return all(
        min(change, max_change) <= tolerance * MIN_DISTRUST * mass / n_hosts
        for _, change, mass, _ in walk_stats
    )

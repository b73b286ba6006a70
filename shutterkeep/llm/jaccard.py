"""Near-duplicate detection with a Jaccard similarity self-join on word n-gram shingles.

PartEnum signatures guarantee that every similar pair shares a candidate group (see
``signature_groups``). Each group is then verified exactly, in tiles of bounded size. All texts are
shuffled once; after that, only the texts of group members are shuffled, once per tile.

Groups too large for one tile avoid an all-pairs comparison. Two rounds of random tiling first
connect their dense clusters. Each member then probes only the tiles that could yield a new link:
those of other components whose sets are small enough to match, given the shingles it can share.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.llm.arrays import pack_by_address, split_batches, unpack_column
from shutterkeep.llm.columns import text_or_empty
from shutterkeep.llm.shingles import compute_intersection_sizes, shingle_sets
from shutterkeep.llm.signature_groups import (
    SHINGLES_PER_SHARD,
    SimilarityConfig,
    find_candidates,
    group_members,
    profile_sets,
)
from shutterkeep.operators.components import connected_components
from shutterkeep.operators.skew import MIN_HOT_ROWS_SETTING, lookup_join
from shutterkeep.scratch import materialize, scratch_scope
from shutterkeep.session import default_settings
from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WIDTH = 5
THRESHOLD = 0.75
# Target shingle count per tile. Each set adds ``_SET_WEIGHT`` of overhead to bound the row count.
TILE_WEIGHT = 500_000
_SET_WEIGHT = 1_000
_SIZE_CLASS_RATIO = 1.05
_MULTIPLE_OWNERS = -1
_SPARK_CONF = {
    # Every step is materialized, so shuffle files can be removed without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Duplicate clusters are common in a corpus, so salt even moderately skewed keys.
    MIN_HOT_ROWS_SETTING: "200",
}


class SimilarDocuments(NamedTuple):
    """A similarity join result in which exact duplicates are not expanded into pairs."""

    members: DataFrame
    """``doc_id, n_shingles, representative_id`` (the minimum id with the same non-empty set)."""
    pairs: DataFrame
    """``doc_id < other_id, n_common, n_union`` for every similar pair of representatives."""


def jaccard_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WIDTH,
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster documents into the connected components of their Jaccard similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the component.

    A document's shingle set holds its distinct n-grams of ``width`` words, ignoring ASCII case. A
    shorter document is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``. There are no false negatives; shingles are compared by 64-bit hash.

    Text that is null or has no words has an empty set and matches nothing. Texts are never
    truncated. Each input row produces one output row: rows with the same integer ``key`` share the
    links of all their texts, and a row with a null key has no links and a null component. Empty
    input produces empty output, and other columns are ignored.
    """
    with default_settings(docs.sparkSession, _SPARK_CONF), scratch_scope() as keep:
        sim_join = _SimilarityJoin(docs, key, text, threshold, width, tile_weight)
        oversized_df = sim_join.members.filter(F.col("tiles") > 1)
        links_df = sim_join.links(
            _assign_tiles(sim_join.members, 0).unionByName(
                _assign_tiles(oversized_df, 1)
            ),
            spanning=True,
        )
        if not oversized_df.isEmpty():
            initial_components_df = connected_components(
                links_df, "doc_id", "other_id"
            ).toDF("doc_id", "other_id")
            labelled_df = oversized_df.join(
                initial_components_df.toDF("doc_id", "component"), "doc_id", "left"
            )
            new_links_df = sim_join.links(sim_join.visits(labelled_df), spanning=True)
            links_df = initial_components_df.unionByName(
                new_links_df.select(*initial_components_df.columns)
            )
        duplicate_links_df = sim_join.representatives().select(
            "doc_id", "representative_id"
        )
        edges_df = links_df.select("doc_id", "other_id").union(duplicate_links_df)
        components_df = connected_components(edges_df, "doc_id", "other_id").toDF(
            "doc_id", "component"
        )
        labelled_df = lookup_join(
            sim_join.profiles.select("doc_id", "n_shingles"), components_df, ["doc_id"]
        )
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return keep(labelled_df.select("doc_id", "n_shingles", component_id))


def jaccard_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WIDTH,
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_weight: int = TILE_WEIGHT,
) -> SimilarDocuments:
    """Return the similar pairs underlying ``jaccard_components``, with the same edge-case handling.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer
    ``jaccard_components`` when clusters may be very large.
    """
    with default_settings(docs.sparkSession, _SPARK_CONF), scratch_scope() as keep:
        sim_join = _SimilarityJoin(docs, key, text, threshold, width, tile_weight)
        oversized_df = sim_join.members.filter(F.col("tiles") > 1)
        tiles_df = _assign_tiles(sim_join.members.filter(F.col("tiles") == 1), 0)
        if not oversized_df.isEmpty():
            unlabelled_df = oversized_df.withColumn(
                "component", F.lit(None).cast("long")
            )
            tiles_df = tiles_df.unionByName(sim_join.visits(unlabelled_df))
        pairs_df = sim_join.links(tiles_df, spanning=False).distinct()
        return SimilarDocuments(keep(sim_join.representatives()), keep(pairs_df))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WIDTH,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the minimum-id document of each ``jaccard_components`` cluster.

    All columns are preserved. If several rows share that id, only one is kept. Rows with a null id
    are always kept.
    """
    components_df = jaccard_components(docs, threshold, width, key=key, text=text)
    id_counts_df = components_df.groupBy(
        F.col("doc_id").alias("id"), "component_id"
    ).count()
    is_canonical = (F.col("id") == F.col("component_id")).alias("stays")
    duplicate_ids_df = materialize(
        id_counts_df.filter(~is_canonical | (F.col("count") > 1)).select(
            "id", is_canonical
        )
    )
    rows_df = docs.select(
        F.struct("*").alias("row"), F.col(key).cast("long").alias("id")
    )
    deduplicated_df = _shuffle_hash_join(
        rows_df, duplicate_ids_df, "id", "left_anti"
    ).select("row")
    tied_ids_df = duplicate_ids_df.filter("stays")
    if not tied_ids_df.isEmpty():
        ties_by_id = lookup_join(rows_df, tied_ids_df, ["id"], "left_semi").groupBy(
            "id"
        )
        deduplicated_df = deduplicated_df.union(
            ties_by_id.agg(F.min_by("row", F.to_json("row")).alias("row")).select("row")
        )
    return deduplicated_df.select("row.*")


class _SimilarityJoin:
    """Materialized state of a similarity join, up to the candidate groups with multiple members."""

    def __init__(
        self,
        docs: DataFrame,
        key: str,
        text: str,
        threshold: float,
        width: int,
        tile_weight: int,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError("threshold must lie in (0, 1], and width be positive")
        texts_df = docs.select(F.col(key).cast("long"), text_or_empty(text)).toDF(
            "doc_id", "text"
        )
        self.scheme = SimilarityConfig(
            width, Fraction(threshold).limit_denominator(10**6)
        )
        self.tile_weight = tile_weight
        self.profiles = profile_sets(texts_df, self.scheme)
        candidates_df = find_candidates(texts_df, self.profiles, self.scheme)
        members_df = group_members(candidates_df)
        group_sizes_df = members_df.groupBy("group").agg(
            F.count("*").alias("size"), self._tiles("tiles")
        )
        grouped_df = lookup_join(
            members_df, group_sizes_df.filter("size > 1"), ["group"], "inner"
        )
        candidate_texts_df = candidates_df.select("set_id", "text")
        self.members = materialize(
            _shuffle_hash_join(candidate_texts_df, grouped_df, "set_id", "inner")
        )

    def representatives(self) -> DataFrame:
        """Map each document to its representative, as in ``SimilarDocuments.members``."""
        sets_df = self.profiles.drop("crowded")
        min_ids_df = (
            sets_df.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("id"))
        )
        representative_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id")
        )
        joined_df = lookup_join(sets_df, min_ids_df, ["fingerprint"])
        return joined_df.select(
            "doc_id", "n_shingles", representative_id.alias("representative_id")
        )

    def links(self, tiles_df: DataFrame, spanning: bool) -> DataFrame:
        """Find similar pairs within each ``tile``, or only a star per component if ``spanning``."""
        config = self.scheme
        return tiles_df.groupBy("tile").applyInArrow(
            lambda tile: _find_tile_links(tile, config, spanning),
            "doc_id long, other_id long, n_common long, n_union long",
        )

    def visits(self, members_df: DataFrame) -> DataFrame:
        """Build tiles covering every possible link between members not known to share a ``component``.

        The smaller set of a pair is indexed in a cell keyed by group, size class and ``clan`` (its
        component, if that exceeds one tile). The larger set probes every cell it could match.
        """
        component_sizes_df = members_df.groupBy("group", "component").agg(
            self._tiles("filled")
        )
        large_components_df = component_sizes_df.filter("filled > 1").withColumn(
            "clan", F.col("component")
        )
        texts_df = materialize(members_df.select("set_id", "doc_id", "text").distinct())
        bounds_df = self._with_reach(members_df.drop("text"), texts_df)
        sets_df = materialize(
            lookup_join(bounds_df, large_components_df, ["group", "component"])
        )
        size = F.col("n_shingles")
        index_df = sets_df.filter(F.col("reach") >= size).withColumn(
            "class", _size_class(size)
        )
        index_df = index_df.withColumn("cell", F.xxhash64("group", "class", "clan"))
        cells_df = index_df.groupBy(
            "group", "class", F.col("clan").alias("host"), "cell"
        ).agg(
            F.min(size).alias("smallest"),
            F.max("reach").alias("farthest"),
            self._tiles("rows"),
        )
        min_size = F.floor(size * float(self.scheme.threshold))
        max_size = F.least(size, "reach")
        size_classes = F.explode(
            F.sequence(_size_class(min_size), _size_class(max_size))
        )
        probe_keys_df = sets_df.filter(max_size >= min_size).withColumn(
            "class", size_classes
        )
        probes_df = materialize(
            lookup_join(probe_keys_df, cells_df, ["group", "class"], "inner")
            .filter((F.col("smallest") <= max_size) & (F.col("farthest") >= size))
            .filter(F.col("host").isNull() | ~F.col("host").eqNullSafe(F.col("clan")))
        )
        grids_df = probes_df.groupBy("cell").agg(
            F.max("rows").alias("rows"), self._tiles("columns")
        )

        def assign_grid_tiles(
            side_df: DataFrame, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            joined_df = lookup_join(
                side_df.select("cell", "set_id"), grids_df, ["cell"], "inner"
            )
            tiled_df = joined_df.withColumn(
                hash_axis, F.pmod(F.xxhash64("set_id"), hash_axis) + 1
            )
            tiled_df = tiled_df.withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(1).cast("long"), replicate_axis)),
            )
            return tiled_df.select(
                F.xxhash64("cell", "rows", "columns").alias("tile"), "set_id"
            )

        tiles_df = assign_grid_tiles(index_df, "rows", "columns").union(
            assign_grid_tiles(probes_df, "columns", "rows")
        )
        return tiles_df.distinct().join(texts_df, "set_id").drop("set_id")

    def _with_reach(self, members_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Add ``reach``, the maximum set size each member could match given its shared shingles."""
        width = self.scheme.width
        n_shards = math.ceil(
            members_df.agg(F.sum("n_shingles")).first()[0] / SHINGLES_PER_SHARD
        )

        def shard_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = shingle_sets(batch["text"], width)
                hashes, owners = _find_hash_owners(
                    sets.hashes, batch["set_id"].to_numpy()[sets.owners]
                )
                yield pack_by_address(
                    hashes % np.uint64(n_shards), hashes=hashes, holders=owners
                )

        def count_unshared_shingles(shard: pa.Table) -> pa.Table:
            postings = unpack_column(shard["hashes"], np.uint64), unpack_column(
                shard["holders"], np.int64
            )
            owners, counts = np.unique(
                _find_hash_owners(*postings)[1], return_counts=True
            )
            return pa.table({"set_id": owners, "private": counts})

        shards_df = texts_df.mapInArrow(
            shard_shingles, "address long, hashes binary, holders binary"
        )
        counts_df = shards_df.groupBy("address").applyInArrow(
            count_unshared_shingles, "set_id long, private long"
        )
        unshared_df = counts_df.groupBy("set_id").agg(F.sum("private").alias("private"))
        numerator, denominator = self.scheme.threshold.as_integer_ratio()
        max_overlap = F.col("n_shingles") - F.zeroifnull("private")
        max_match_size = F.floor(
            max_overlap * (numerator + denominator) / numerator
        ) - F.col("n_shingles")
        return materialize(
            members_df.join(unshared_df, "set_id", "left").withColumn(
                "reach", max_match_size
            )
        )

    def _tiles(self, alias: str) -> Column:
        return F.ceil(
            F.sum(F.col("n_shingles") + _SET_WEIGHT) / self.tile_weight
        ).alias(alias)


def _shuffle_hash_join(
    texts_df: DataFrame, metadata_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join texts to per-document metadata with a shuffle hash join.

    The metadata grows with the corpus, so it must not be broadcast, and a sort-merge join would
    have to sort the texts.
    """
    return texts_df.join(metadata_df.hint("shuffle_hash"), key, how)


def _assign_tiles(members_df: DataFrame, seed: int) -> DataFrame:
    """Distribute each group's members across its tiles using a seeded hash."""
    tile_idx = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "tiles")
    return members_df.select(
        F.xxhash64("group", F.lit(seed), tile_idx).alias("tile"), "doc_id", "text"
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log(_SIZE_CLASS_RATIO, F.greatest(size, F.lit(1))))


def _find_hash_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and the sole owner of each, or ``_MULTIPLE_OWNERS`` if shared."""
    unique_hashes, first_idx, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return unique_hashes, np.where(counts == 1, owners[first_idx], _MULTIPLE_OWNERS)


def _find_tile_links(
    tile: pa.Table, config: SimilarityConfig, spanning: bool
) -> pa.Table:
    doc_ids = tile["doc_id"].to_numpy()
    sets = shingle_sets(tile["text"].combine_chunks(), config.width)
    intersection_sizes = compute_intersection_sizes(sets)
    union_sizes = sets.sizes[:, None] + sets.sizes - intersection_sizes
    adjacency = (
        intersection_sizes * config.threshold.denominator
        >= union_sizes * config.threshold.numerator
    )
    if spanning:
        right_idx = np.arange(len(doc_ids))
        left_idx = _label_components(adjacency)
        mask = left_idx != right_idx
    else:
        left_idx, right_idx = np.nonzero(adjacency)
        mask = doc_ids[left_idx] < doc_ids[right_idx]
    pairs = left_idx[mask], right_idx[mask]
    columns = [
        doc_ids[pairs[0]],
        doc_ids[pairs[1]],
        intersection_sizes[pairs],
        union_sizes[pairs],
    ]
    return pa.table(columns, ["doc_id", "other_id", "n_common", "n_union"])


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the minimum row index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]

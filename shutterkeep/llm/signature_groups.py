"""Candidate generation for the Jaccard join: group documents that share a PartEnum signature.

Signature frequencies are counted across all documents. Prefix filtering then keeps just enough of
each document's rarest signatures that any similar document must share one. Common passages
therefore produce no candidates, and most documents keep no shared signature at all. A signature's
*leader* is the minimum id of the documents that contain it, and documents whose kept signatures
have the same leader form a group. Every similar pair falls within some group, without any pairs
being enumerated.

Signatures are sharded by hash and packed into binary payloads for the shuffle. Hot signatures,
which are frequent within a single batch, bypass the shuffle and are looked up in a size-limited
broadcast table, so that a huge cluster of duplicates does not cause skew.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.llm.arrays import (
    to_list_array,
    pack_by_address,
    run_starts,
    split_batches,
    unpack_column,
)
from shutterkeep.llm.partenum import Signatures, compute_signatures
from shutterkeep.llm.shingles import ShingleSets, shingle_sets
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize
from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLES_PER_SHARD = 1_500_000
SHINGLES_PER_HOME = 600_000
# A signature is hot if at least this many documents in one batch contain it. Up to ``MAX_CROWDED``
# hot signatures (24 bytes each) are broadcast; the remainder are shuffled and counted as usual.
HOT_SIGNATURE_THRESHOLD = 6
MAX_CROWDED = 250_000
_HOT_SIGNATURE_COUNT = 1 << 40
_MERGE_PASSES = 2
_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "leaders": pa.list_(pa.int64()),
    }
)


class SimilarityConfig(NamedTuple):
    """The shingle width in words and the minimum Jaccard similarity for a match."""

    width: int
    threshold: Fraction

    def signed(self, docs: pa.RecordBatch) -> tuple[ShingleSets, Signatures]:
        """Compute the shingle sets and signatures for a batch of documents."""
        sets = shingle_sets(docs["text"], self.width)
        return sets, compute_signatures(sets, self.threshold)


def profile_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute ``n_shingles``, ``fingerprint`` and hot signatures (``crowded``) for each row.

    Each hot signature is reported only on the first row of the batch that contains it.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets, signatures = config.signed(batch)
            is_indexed = signatures.posted()
            values = signatures.values[is_indexed]
            sorted_values = np.sort(values)
            hot_values = np.unique(
                sorted_values[HOT_SIGNATURE_THRESHOLD - 1 :][
                    sorted_values[HOT_SIGNATURE_THRESHOLD - 1 :]
                    == sorted_values[: 1 - HOT_SIGNATURE_THRESHOLD]
                ]
            )
            hot_indices = np.flatnonzero(_lookup_indices(values, hot_values) >= 0)
            first_indices = np.sort(
                hot_indices[np.unique(values[hot_indices], return_index=True)[1]]
            )
            n_hot_per_doc = np.bincount(
                signatures.owners_of(is_indexed)[first_indices], minlength=len(batch)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "fingerprint": sets.fingerprints(),
                    "crowded": to_list_array(
                        values[first_indices].view(np.int64), n_hot_per_doc
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, crowded array<long>"
    return materialize(docs.mapInArrow(profile_batches, schema))


def find_candidates(
    docs: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the documents that may have a match, with their ``leaders`` and a unique ``set_id``.

    Documents are bucketed by id (the ``home`` column), and each bucket is cogrouped with the counts
    of its shared signatures. Identical sets are deduplicated per bucket, keeping the minimum id.
    """
    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 1
    n_shards = math.ceil(n_shingles / SHINGLES_PER_SHARD)
    n_buckets = _next_prime(math.ceil(n_shingles / SHINGLES_PER_HOME))
    hot_signatures = docs.sparkSession.sparkContext.broadcast(
        _find_hot_signatures(profiles)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            signatures = config.signed(batch)[1]
            should_emit = signatures.posted() & (
                _lookup_indices(signatures.values, hot_signatures.value[0]) < 0
            )
            codes = _encode_signatures(signatures.values[should_emit], n_shards)
            doc_ids = batch["doc_id"].to_numpy()[signatures.owners_of(should_emit)]
            yield pack_by_address(
                codes >> 32, keys=codes.astype(np.uint32), holders=doc_ids
            )

    def select_candidates(bucket_docs: pa.Table, stats: pa.Table) -> pa.Table:
        codes = _expand_shard_ids(stats) << 32 | unpack_column(stats["keys"], np.uint32)
        shared = (
            codes,
            unpack_column(stats["counts"], np.int32),
            unpack_column(stats["leaders"], np.int64),
        )
        batches = split_batches(bucket_docs.to_batches())
        candidate_batches = (
            _find_batch_candidates(
                batch, config, n_shards, shared, hot_signatures.value
            )
            for batch in batches
        )
        candidates = pa.Table.from_batches(
            candidate_batches, _CANDIDATE_SCHEMA
        ).sort_by("doc_id")
        return candidates.take(
            pc.index_in(candidates["fingerprint"].unique(), candidates["fingerprint"])
        )

    valid_df = docs.filter(F.col("doc_id").isNotNull())
    postings_df = valid_df.mapInArrow(
        emit_postings, "address long, keys binary, holders binary"
    )
    stats_df = postings_df.groupBy("address").applyInArrow(
        lambda shard: _find_shared_signatures(shard, n_buckets),
        "address long, keys binary, counts binary, leaders binary, shard long",
    )
    buckets = valid_df.withColumn("home", F.pmod("doc_id", F.lit(n_buckets))).groupBy(
        "home"
    )
    candidates_df = buckets.cogroup(stats_df.groupBy("address")).applyInArrow(
        select_candidates,
        "doc_id long, text string, n_shingles long, fingerprint binary, leaders array<long>",
    )
    return materialize(
        candidates_df.withColumn("set_id", F.monotonically_increasing_id())
    )


def group_members(candidates: DataFrame) -> DataFrame:
    """Return ``group, set_id, doc_id, n_shingles``, keeping the minimum id for each distinct set.

    A cluster of near-duplicates has many leaders. Label propagation merges their groups by
    relabelling each with the minimum group id of any of its members. This can only add candidate
    pairs, never lose them.
    """
    representative_id = F.min_by("set_id", "doc_id").alias("set_id")
    deduplicated_df = candidates.join(
        candidates.groupBy("fingerprint").agg(representative_id), "set_id", "left_semi"
    )
    member_cols = ["set_id", "doc_id", "n_shingles"]
    sets_df = materialize(
        deduplicated_df.select(*member_cols, F.col("leaders").alias("groups"))
    )
    for _ in range(_MERGE_PASSES):
        memberships_df = sets_df.select(
            *member_cols,
            F.array_min("groups").alias("least"),
            F.explode("groups").alias("group"),
        )
        labels_df = memberships_df.groupBy("group").agg(F.min("least").alias("name"))
        labels_by_member = lookup_join(
            memberships_df, labels_df, ["group"], "inner"
        ).groupBy(*member_cols)
        sets_df = materialize(
            labels_by_member.agg(F.collect_set("name").alias("groups"))
        )
    return sets_df.select(F.explode("groups").alias("group"), *member_cols)


def _find_hot_signatures(
    profiles: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the values, counts and leaders of the hottest signatures.

    Counts are only used for ranking, so they must be consistent across tasks but need not be exact.
    """
    hot_df = profiles.select("doc_id", F.explode("crowded").alias("value")).fillna(
        {"doc_id": 0}
    )
    totals_df = hot_df.groupBy("value").agg(
        F.count("*").alias("slices"), F.min("doc_id")
    )
    top_signatures = (
        totals_df.orderBy(F.desc("slices"), "value").limit(MAX_CROWDED).toArrow()
    )
    values, batch_counts, leaders = (
        column.to_numpy() for column in top_signatures.columns
    )
    return values.view(np.uint64), _HOT_SIGNATURE_COUNT + batch_counts, leaders


def _encode_signatures(values: np.ndarray, n_shards: int) -> np.ndarray:
    """Encode signatures as a shard id and a 32-bit key. Collisions only cause false positives."""
    shards = ((values >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)
    return shards.view(np.int64) << 32 | values.astype(np.uint32)


def _expand_shard_ids(stats: pa.Table) -> np.ndarray:
    lengths = pc.binary_length(stats["keys"]).to_numpy() // np.dtype(np.uint32).itemsize
    return np.repeat(stats["shard"].to_numpy(), lengths)


def _find_shared_signatures(postings: pa.Table, n_buckets: int) -> pa.Table:
    """Count one shard's signatures and route each shared one to the buckets of its documents."""
    keys = unpack_column(postings["keys"], np.uint32)
    doc_ids = unpack_column(postings["holders"], np.int64)
    key_bucket_pairs = keys.astype(np.int64) << 31 | doc_ids % n_buckets
    order = np.argsort(key_bucket_pairs)
    keys = keys[order]
    doc_ids = doc_ids[order]
    key_bucket_pairs = key_bucket_pairs[order]
    starts = np.flatnonzero(run_starts(keys))
    sizes = np.diff(starts, append=len(keys))
    counts = np.repeat(sizes.astype(np.int32), sizes)
    leaders = np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    selected = np.flatnonzero((counts > 1) & run_starts(key_bucket_pairs))
    # Sort by leader, because runs of the same value compress well.
    selected = selected[np.argsort(leaders[selected])]
    stats = pack_by_address(
        doc_ids[selected] % n_buckets,
        keys=keys[selected],
        counts=counts[selected],
        leaders=leaders[selected],
    )
    return pa.table(stats).append_column(
        "shard", pa.repeat(postings["address"][0], len(stats))
    )


def _find_batch_candidates(
    docs: pa.RecordBatch,
    config: SimilarityConfig,
    n_shards: int,
    shared: tuple,
    crowded: tuple,
) -> pa.RecordBatch:
    sets, signatures = config.signed(docs)
    counts = np.ones(signatures.values.shape, np.int64)
    leaders = np.zeros_like(counts)
    codes = _encode_signatures(signatures.values, n_shards)
    for lookup_keys, table in ((codes, shared), (signatures.values, crowded)):
        indices = _lookup_indices(lookup_keys, table[0])
        found = indices >= 0
        counts[found], leaders[found] = (
            table[1][indices[found]],
            table[2][indices[found]],
        )
    in_prefix = signatures.rarest(counts)
    doc_indices = signatures.owners_of(in_prefix)
    leaders = leaders[in_prefix]
    order = np.lexsort((leaders, doc_indices))
    unique_indices = order[run_starts(doc_indices[order], leaders[order])]
    n_leaders = np.bincount(doc_indices[unique_indices], minlength=len(docs))
    columns = [docs["doc_id"], docs["text"], sets.sizes, sets.fingerprints()]
    batch = pa.record_batch(
        [*columns, to_list_array(leaders[unique_indices], n_leaders)], _CANDIDATE_SCHEMA
    )
    return batch.filter(n_leaders > 0)


def _lookup_indices(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``table``, or -1 if it is missing."""
    indices = pc.index_in(pa.array(values.ravel()), pa.array(table))
    return indices.fill_null(-1).to_numpy().reshape(values.shape)


def _next_prime(minimum: int) -> int:
    """Return the smallest prime that is at least ``minimum``.

    A prime bucket count distributes ids evenly even when they increase by a fixed stride.
    """
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )

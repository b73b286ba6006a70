"""Greedy maximum coverage: select a limited number of sets to cover the most elements."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import long_array
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize

# Number of largest sets compared per pass, which collects up to 2**CONTENDERS counts to the driver.
CONTENDERS = 20


def greedy_cover(
    memberships: DataFrame, set_id: str, element_col: str, picks: int
) -> DataFrame:
    """Greedily select up to ``picks`` sets by marginal gain, breaking ties by lowest id.

    Returns the 1-based ``pick``, the set's id, its ``gain`` and the running total ``covered``.
    """
    selected = _select_sets(memberships, set_id, element_col, picks)
    gains = [gain for _, gain in selected]
    columns = {
        "pick": pa.array(range(1, len(selected) + 1), pa.int32()),
        set_id: pa.array([identifier for identifier, _ in selected], pa.int64()),
        "gain": pa.array(gains, pa.int64()),
        "covered": pa.array(list(accumulate(gains)), pa.int64()),
    }
    return memberships.sparkSession.createDataFrame(pa.table(columns))


def _select_sets(
    memberships: DataFrame, set_id: str, element_col: str, picks: int
) -> list[tuple[int, int]]:
    """Return the ids of the selected sets with their marginal gains.

    Each pass counts the overlaps among the largest sets, then selects from those candidates until
    a non-candidate could rank higher. Marginal gains never increase, so the result is identical to
    selecting one set per pass.
    """
    uncovered = materialize(memberships.select(set_id, element_col).distinct())
    selected = []
    while True:
        sizes = uncovered.groupBy(set_id).count().orderBy(F.desc("count"), set_id)
        largest = [tuple(row) for row in sizes.take(CONTENDERS + 1)]
        if not largest:
            return selected
        candidate_ids = [identifier for identifier, _ in largest[:CONTENDERS]]
        best_excluded = largest[CONTENDERS] if len(largest) > CONTENDERS else None
        masks, counts = _count_overlaps(uncovered, set_id, element_col, candidate_ids)
        batch = _pick_from_candidates(candidate_ids, masks, counts, best_excluded)
        selected += batch
        if len(selected) >= picks or best_excluded is None:
            return selected[:picks]
        batch_members = uncovered.filter(
            F.col(set_id).isin([identifier for identifier, _ in batch])
        )
        covered = batch_members.select(element_col).distinct()
        uncovered = materialize(
            lookup_join(uncovered, covered, [element_col], "left_anti")
        )


def _count_overlaps(
    memberships: DataFrame, set_id: str, element_col: str, candidate_ids: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Count the elements in each combination of candidate sets, encoded as a bitmask."""
    bits = long_array(1 << index for index in range(len(candidate_ids)))
    bit = F.map_from_arrays(long_array(candidate_ids), bits)[F.col(set_id)]
    mask_counts = (
        memberships.filter(F.col(set_id).isin(candidate_ids))
        .groupBy(element_col)
        .agg(F.bit_or(bit).alias("mask"))
        .groupBy("mask")
        .count()
        .toArrow()
    )
    return mask_counts["mask"].to_numpy(), mask_counts["count"].to_numpy()


def _pick_from_candidates(
    candidate_ids: list[int],
    masks: np.ndarray,
    counts: np.ndarray,
    best_excluded: tuple[int, int] | None,
) -> list[tuple[int, int]]:
    """Greedily select candidates for as long as they outrank the largest non-candidate set."""
    selected = []
    while len(masks):
        in_set = {
            set_id: (masks >> index) & 1 == 1
            for index, set_id in enumerate(candidate_ids)
        }
        best = max(
            ((set_id, int(counts[in_set[set_id]].sum())) for set_id in candidate_ids),
            key=_candidate_sort_key,
        )
        if best_excluded is not None and _candidate_sort_key(
            best
        ) < _candidate_sort_key(best_excluded):
            break
        selected.append(best)
        is_uncovered = ~in_set[best[0]]
        masks, counts = masks[is_uncovered], counts[is_uncovered]
    return selected


def _candidate_sort_key(candidate: tuple[int, int]) -> tuple[int, int]:
    identifier, gain = candidate
    return gain, -identifier

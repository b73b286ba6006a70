"""Exact top-k search with vector-approximation files (VA-files).

See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search
Methods in High-Dimensional Spaces" (VLDB 1998). Each dimension is quantized into cells, and a
vector is approximated by its cell indices. A search scans the approximations to bound every score,
then scores exact vectors in descending order of upper bound until no remaining candidate can enter
the top k.

Vectors and queries are both hash-partitioned by id into blocks of bounded size, so duplicate
vectors do not cause skew. Each query block is searched against each file, and only the top k rows
per query and file are shuffled.
"""

import math
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shutterkeep.llm.arrays import to_list_array, list_lengths
from shutterkeep.scratch import materialize
from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Metric = Literal["inner_product", "euclidean"]

CELLS = 64
# Target number of vector components per file, and of queries per block.
COMPONENTS_PER_FILE = 1 << 19
QUERIES_PER_BLOCK = 8192
_BOUNDS_PER_SCAN = 1 << 21


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    metric: Metric = "inner_product",
    skip_own_id: bool = False,
    key: str = "vec_id",
    vector: str = "embedding",
    components_per_file: int = COMPONENTS_PER_FILE,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` vectors (all if fewer) as ``query_id, rank, vec_id, score``.

    Both tables need an integer ``key`` and an array ``vector``; other columns are ignored. The
    score is the inner product or the negative squared distance. It is an exact long if both tables
    hold integers, and a double otherwise. Results are ranked by descending score, then by id.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    norm is large enough for scores to overflow. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. If either table is empty, so
    is the result.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    element_types = (
        df.select(vector).schema[0].dataType.elementType for df in (queries, vectors)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    valid_queries, valid_vectors = (
        _filter_valid_vectors(df, key, vector, numeric_type, metric)
        for df in (queries, vectors)
    )
    n_queries, query_dim = _get_shape(valid_queries)
    n_vectors, vector_dim = _get_shape(valid_vectors)
    dim = max(query_dim, vector_dim, 1)
    n_files = max(1, math.ceil(n_vectors * dim / components_per_file))
    n_blocks = max(1, math.ceil(n_queries / queries_per_block))

    def build_va_file(rows: pa.Table) -> pa.Table:
        va_file = _build_approximation_file(
            rows["id"].to_numpy(), _to_matrix(rows["vector"], dim)
        )
        return va_file.append_column("file", rows["file"][:1])

    def search_va_file(query_block: pa.Table, va_file: pa.Table) -> pa.Table:
        hits = (
            list(_search(query_block, va_file, dim, k, metric, skip_own_id))
            if len(va_file)
            else []
        )
        score_type = pa.int64() if numeric_type == "long" else pa.float64()
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        )
        return pa.Table.from_pylist(hits, schema)

    file_schema = f"ids array<long>, edges array<double>, exact array<{numeric_type}>, cells binary, file long"
    va_files = (
        valid_vectors.withColumn("file", _hashed(n_files))
        .groupBy("file")
        .applyInArrow(build_va_file, file_schema)
    )
    file_side = va_files.withColumn("block", _explode_block_ids(n_blocks))
    query_side = valid_queries.withColumn("block", _hashed(n_blocks)).withColumn(
        "file", _explode_block_ids(n_files)
    )
    # Each (file, block) group is small but compute-heavy, so avoid size-based partition coalescing.
    n_partitions = min(
        n_files * n_blocks, 64 * vectors.sparkSession.sparkContext.defaultParallelism
    )
    query_side, file_side = (
        df.repartition(n_partitions, "file", "block").groupBy("file", "block")
        for df in (query_side, file_side)
    )
    hits = query_side.cogroup(file_side).applyInArrow(
        search_va_file, f"query_id long, vec_id long, score {numeric_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(
    df: DataFrame, key: str, vector: str, numeric_type: str, metric: Metric
) -> DataFrame:
    """Drop invalid or overflow-prone vectors and deduplicate by id.

    An inner product is bounded by the larger squared norm, and a squared distance by four times it.
    """
    max_squared_norm = (2.0**63 if numeric_type == "long" else 1e300) / (
        4 if metric == "euclidean" else 1
    )
    components = F.col(vector).cast("array<double>")
    squared_norm = F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = df.filter(
        F.col(key).isNotNull() & (squared_norm < max_squared_norm)
    ).select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast(f"array<{numeric_type}>").alias("vector"),
    )
    return materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _get_shape(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first())


def _hashed(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    components = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), dim), components.dtype)
    matrix[np.arange(dim) < list_lengths(list_array)[:, None]] = components
    return matrix


def _build_approximation_file(ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """Build a single-row table of ids, per-dimension quantile edges, vectors and cell indices."""
    edges = np.quantile(vectors.astype(float), np.linspace(0, 1, CELLS + 1), axis=0)
    cells = [
        np.searchsorted(dim_edges[1:-1], values)
        for dim_edges, values in zip(edges.T, vectors.T)
    ]
    arrays = {"ids": ids, "edges": edges, "exact": vectors}
    columns = {
        name: to_list_array(array.ravel(), [array.size])
        for name, array in arrays.items()
    }
    return pa.table(
        {**columns, "cells": [np.stack(cells, axis=1).astype(np.uint8).tobytes()]}
    )


def _search(
    query_block: pa.Table,
    va_file: pa.Table,
    dim: int,
    k: int,
    metric: Metric,
    skip_own_id: bool,
) -> Iterator[dict]:
    ids = va_file["ids"][0].values.to_numpy()
    edges = va_file["edges"][0].values.to_numpy().reshape(-1, dim)
    vectors = va_file["exact"][0].values.to_numpy().reshape(-1, dim)
    cells = np.frombuffer(va_file["cells"][0].as_py(), np.uint8).reshape(-1, dim)
    cell_min = edges[cells, np.arange(dim)]
    cell_max = edges[cells + 1, np.arange(dim)]
    batch_size = max(1, _BOUNDS_PER_SCAN // len(ids))
    for start in range(0, len(query_block), batch_size):
        batch = query_block.slice(start, batch_size)
        queries = _to_matrix(batch["vector"], dim)
        batch_lower, batch_upper = _score_bounds(
            queries.astype(float), cell_min, cell_max, metric
        )
        for query_id, query, lower_bounds, upper_bounds in zip(
            batch["id"].to_pylist(), queries, batch_lower, batch_upper
        ):
            candidates = (
                np.flatnonzero(ids != query_id) if skip_own_id else np.arange(len(ids))
            )
            if len(candidates) > k:
                kth_lower_bound = np.partition(lower_bounds[candidates], -k)[-k]
                candidates = candidates[upper_bounds[candidates] >= kth_lower_bound]
            rows, scores = _refine_candidates(
                query, vectors, ids, candidates, upper_bounds, k, metric
            )
            for vec_id, score in zip(ids[rows].tolist(), scores.tolist()):
                yield {"query_id": query_id, "vec_id": vec_id, "score": score}


def _score_bounds(
    queries: np.ndarray, cell_min: np.ndarray, cell_max: np.ndarray, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each query's score with any point in each vector's cell.

    Both bounds are widened by a margin that far exceeds floating-point rounding error.
    """
    centres = (cell_min + cell_max) / 2
    radii = (cell_max - cell_min) / 2 + 1e-9 * np.abs(centres)
    products = queries @ centres.T
    if metric == "inner_product":
        margin = np.abs(queries) @ radii.T
        return products - margin, products + margin
    squared_norm_sums = (queries**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    distances = np.sqrt(np.maximum(squared_norm_sums - 2 * products, 0))
    margin = np.linalg.norm(radii, axis=1) + 1e-6 * np.sqrt(squared_norm_sums)
    return -((distances + margin) ** 2), -(np.maximum(distances - margin, 0) ** 2)


def _refine_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and exact scores of the top ``k`` candidates.

    The batch size doubles on each iteration to handle cells with many near ties efficiently.
    """
    remaining = candidates[np.argsort(-upper_bounds[candidates])]
    rows = remaining[:0]
    scores = np.zeros(0, vectors.dtype)
    batch_size = 2 * k
    while len(remaining) and (
        len(rows) < k or upper_bounds[remaining[0]] >= scores[-1]
    ):
        batch = remaining[:batch_size]
        remaining = remaining[batch_size:]
        batch_size = 2 * batch_size
        if metric == "inner_product":
            batch_scores = vectors[batch] @ query
        else:
            batch_scores = -((vectors[batch] - query) ** 2).sum(axis=1)
        rows = np.concatenate([rows, batch])
        scores = np.concatenate([scores, batch_scores])
        top_k = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[top_k], scores[top_k]
    return rows, scores

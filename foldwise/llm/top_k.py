"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is scored in one
task. The score matrix is never shuffled: a task emits only a histogram over each query's current score
interval. The histograms are summed, and the interval narrows to the bin containing the k-th highest
score. Once that score is known, a final pass selects the rows at or above it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.batches import flatten_with_row_indices, get_positions_in_group
from foldwise.llm.exchange import bucket_count
from foldwise.session import ScratchTable, materialize_to_storage

# Below the first bound, doubles represent every partial sum exactly. Below the second, intervals fit in 64 bits.
_EXACT_IN_DOUBLES, _MAX_SCORE = 2.0**52, 2.0**61
_MAX_SCORES_PER_CHUNK = 1 << 20


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null, NaN and infinite components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = True,
    bins: int = 512,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ids and components are integers, so scores are exact. Ties are broken by the smaller id, and a query
    with fewer than ``k`` candidates returns all of them. With ``skip_own``, candidates with the query's
    id are excluded. Rows with a null id, a null vector or a null component are dropped. Shorter vectors
    are zero-padded. Duplicate candidates are retained, while queries are deduplicated by id, keeping
    the lexicographically greatest vector. Other columns are ignored, and the result is empty if either
    input is empty. Raises ``ValueError`` if the norms are so large that a score could overflow 62 bits.
    """
    if k < 1 or bins < 2 or block_rows < 1:
        raise ValueError(
            "k and block_rows must be positive, and a histogram needs two bins."
        )
    valid_candidates = materialize_to_storage(
        _filter_valid_vectors(candidates, id_col, vector_col)
    )
    unique_queries = materialize_to_storage(
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    (n_candidates, max_candidate_norm), (n_queries, max_query_norm) = (
        df.agg(F.count("*"), F.coalesce(F.max(_norm("vector")), F.lit(0.0))).first()
        for df in (valid_candidates, unique_queries)
    )
    if max_candidate_norm * max_query_norm >= _MAX_SCORE:
        raise ValueError(
            "These vectors' inner products could overflow; quantise them more coarsely."
        )
    tiling = _Tiling(
        query_blocks=n_queries // block_rows + 1,
        candidate_blocks=bucket_count(
            valid_candidates.sparkSession, n_candidates, block_rows
        ),
        number_type=(
            np.float64
            if max_candidate_norm * max_query_norm < _EXACT_IN_DOUBLES
            else np.int64
        ),
        skip_own=skip_own,
    )

    score_bound = F.ceil(_norm("vector") * max_candidate_norm * (1 + 1e-9))
    intervals = ScratchTable(
        unique_queries.withColumns(
            {"low": -score_bound, "high": score_bound, "wanted": F.lit(k).cast("long")}
        )
    )
    while not intervals.rows.filter("low < high").isEmpty():
        next_intervals = ScratchTable(
            _narrow_intervals(intervals.rows, valid_candidates, tiling, bins)
        )
        intervals.discard()
        intervals = next_intervals

    top_candidates = tiling.apply(
        intervals.rows, valid_candidates, _select_top_k_candidates, ["vec_id", "score"]
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = top_candidates.select(
        F.col("id").alias("query_id"), rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        df[id_col].cast("long").alias("id"),
        df[vector_col].cast("array<long>").alias("vector"),
    )
    return typed_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _norm(vector_col: str) -> Column:
    return F.sqrt(
        F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


@dataclass(frozen=True)
class _Tiling:
    """Partitions queries and candidates into blocks and scores every pair of blocks."""

    query_blocks: int
    candidate_blocks: int
    number_type: type
    skip_own: bool

    def apply(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        summarise: Callable,
        columns: list[str],
    ) -> DataFrame:
        """Apply ``summarise(queries, candidate ids, scores)`` to each tile, returning query ``id`` and ``columns``."""
        schema = pa.schema([(name, pa.int64()) for name in ("id", *columns)])

        def process_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            scored_chunks = (
                self._scores(query_table, candidate_table.sort_by("id"))
                if len(query_table) and len(candidate_table)
                else ()
            )
            return pa.Table.from_batches(
                [pa.record_batch(summarise(*chunk), schema) for chunk in scored_chunks],
                schema,
            )

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            other_block_col: str,
            n_other_blocks: int,
        ):
            partitioned = df.withColumn(
                block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
            )
            replicated = partitioned.withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))),
            )
            return replicated.groupBy("query_block", "candidate_block")

        by_query = ("query_block", self.query_blocks)
        by_candidate = ("candidate_block", self.candidate_blocks)
        tiles = group_by_tile(queries, *by_query, *by_candidate).cogroup(
            group_by_tile(candidates, *by_candidate, *by_query)
        )
        return tiles.applyInArrow(
            process_tile, ", ".join(f"{name} long" for name in schema.names)
        )

    def _scores(
        self, query_table: pa.Table, candidate_table: pa.Table
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        n_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_table, candidate_table)
        )
        candidate_matrix = self._padded(candidate_table, n_dims).T
        ids = candidate_table["id"].to_numpy()
        chunk_size = max(1, _MAX_SCORES_PER_CHUNK // max(len(ids), 1024))
        for start in range(0, len(query_table), chunk_size):
            chunk = query_table.slice(start, chunk_size)
            queries = {
                name: chunk[name].to_numpy() for name in ("id", "low", "high", "wanted")
            }
            scores = (self._padded(chunk, n_dims) @ candidate_matrix).astype(np.int64)
            if self.skip_own:
                scores[queries["id"][:, None] == ids] = np.iinfo(np.int64).min
            yield queries, ids, scores

    def _padded(self, table: pa.Table, n_dims: int) -> np.ndarray:
        row_indices, components = flatten_with_row_indices(table["vector"])
        vectors = np.zeros((len(table), n_dims), self.number_type)
        vectors[row_indices, get_positions_in_group(row_indices)] = (
            components.to_numpy()
        )
        return vectors


def _narrow_intervals(
    intervals: DataFrame, candidates: DataFrame, tiling: _Tiling, bins: int
) -> DataFrame:
    """Narrow each unresolved interval to the bin of its ``wanted``-th highest score, or its lowest if it has fewer."""

    def compute_histogram(
        queries: dict, _: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        low, high = queries["low"], queries["high"]
        in_range = (scores >= low[:, None]) & (scores <= high[:, None])
        query_indices = np.repeat(np.arange(len(low)), in_range.sum(axis=1))
        flat_indices = (
            query_indices * bins
            + (high[query_indices] - scores[in_range])
            // ((high - low) // bins + 1)[query_indices]
        )
        counts = np.bincount(flat_indices, minlength=len(low) * bins).reshape(-1, bins)
        # Bins are numbered from the highest score. Those past a tile's local k-th score cannot hold the global one.
        query_indices, bin_indices = np.nonzero(
            (counts > 0) & (counts.cumsum(axis=1) - counts < queries["wanted"][:, None])
        )
        return [
            queries["id"][query_indices],
            bin_indices,
            counts[query_indices, bin_indices],
        ]

    unresolved = intervals.filter("low < high")
    counts = (
        tiling.apply(unresolved, candidates, compute_histogram, ["bin", "n"])
        .groupBy("id", "bin")
        .agg(F.sum("n").alias("n"))
    )
    n_above = F.sum("n").over(Window.partitionBy("id").orderBy("bin")) - F.col("n")
    histograms = (
        counts.withColumn("above", n_above)
        .groupBy("id")
        .agg(F.collect_list(F.struct("bin", "above")).alias("bins"))
    )
    target_bin = F.array_max(
        F.filter("bins", lambda entry: entry["above"] < F.col("wanted"))
    )
    bin_width = F.expr(f"(high - low) div {bins}") + 1
    high = F.col("high") - target_bin["bin"] * bin_width
    narrowed = unresolved.join(histograms, "id").withColumns(
        {
            "low": F.greatest("low", high - bin_width + 1),
            "high": high,
            "wanted": F.col("wanted") - target_bin["above"],
        }
    )
    return narrowed.drop("bins").unionByName(intervals.filter("low = high"))


def _select_top_k_candidates(
    queries: dict, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select the candidates above each query's k-th score, plus the first ``wanted`` ties in id order."""
    kth_score = queries["low"][:, None]
    is_tied = scores == kth_score
    query_indices, candidate_indices = np.nonzero(
        (scores > kth_score)
        | (is_tied & (is_tied.cumsum(axis=1) <= queries["wanted"][:, None]))
    )
    return [
        queries["id"][query_indices],
        ids[candidate_indices],
        scores[query_indices, candidate_indices],
    ]

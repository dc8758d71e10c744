"""SimHash fingerprints and a pigeonhole join for near-duplicates (Manku, Jain and Das Sarma, 2007).

Two fingerprints that differ in at most ``r`` bits match on one of any ``r + 1`` blocks, and again on
one of ``r + 1`` blocks of the remaining bits. The primary block partitions fingerprints across tasks,
and the secondary block is applied within each task, which gives long join keys with little replication.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm import text
from foldwise.llm.exchange import (
    bucket_count,
    packed_schema,
    rebatch,
    scatter,
    unpack_column,
)

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_MAX_BYTE_COUNT = 255
# Buckets with more fingerprints than this skip the pairwise search and are emitted unfiltered.
_CROWDED = 4096


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each n-gram."""
    return ngrams * np.uint64(0x9E3779B97F4A7C15) >> 32


def compute_simhashes(
    data: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Compute the 64-bit SimHash of the distinct byte n-grams in each non-empty run of ``data``.

    N-grams are truncated at the end of a run. They are deduplicated because a language's most frequent
    n-grams would otherwise dominate, giving all long lines in that language similar fingerprints.
    """
    ngrams = text.sliding_uint64(data) & text.LOW_BYTE_MASKS[ngram_size]
    lengths = np.diff(offsets)
    for n_remaining in range(1, ngram_size):
        ngrams[
            offsets[1:][lengths >= n_remaining] - n_remaining
        ] &= text.LOW_BYTE_MASKS[n_remaining]
    run_prefixes = np.arange(len(offsets), dtype=np.uint64) << 32
    keys = np.sort(np.repeat(run_prefixes[:-1], lengths) | hash_ngrams(ngrams))
    keys = keys[text.run_starts(keys)]
    hashes = text.mix64(keys & text.LOW_BYTE_MASKS[4])
    offsets = np.searchsorted(keys, run_prefixes)
    lengths = np.diff(offsets)

    # Sum eight of the 64 bit counters at once, one per byte lane, in chunks small enough to avoid overflow.
    n_chunks = -(-lengths // _MAX_BYTE_COUNT)
    run_ids, chunk_indices = text.expand_runs(n_chunks)
    starts = offsets[run_ids] + chunk_indices * _MAX_BYTE_COUNT
    lanes = np.stack(
        [
            np.add.reduceat((hashes >> shift) & _BYTE_LSB_MASK, starts)
            for shift in range(8)
        ],
        axis=1,
    )
    bit_counts = np.add.reduceat(
        lanes.view(np.uint8), text.lengths_to_offsets(n_chunks)[:-1], dtype=np.int64
    )
    return (
        np.packbits(2 * bit_counts > lengths[:, None], axis=1).view(np.uint64).ravel()
    )


def pigeonhole_masks(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the primary block masks and, for each one, its union with every secondary block mask."""

    def make_block_masks(bits: list[int]) -> list[int]:
        return [
            sum(1 << bit for bit in bits[start :: radius + 1])
            for start in range(radius + 1)
        ]

    primary_masks = make_block_masks(list(range(64)))
    combined_masks = [
        [
            primary | secondary
            for secondary in make_block_masks(
                [bit for bit in range(64) if not primary >> bit & 1]
            )
        ]
        for primary in primary_masks
    ]
    return np.array(primary_masks, np.uint64), np.array(combined_masks, np.uint64)


def build_candidate_buckets(
    items: DataFrame, radius: int, max_distance: int, task_fingerprints: int
) -> DataFrame:
    """Return ``bucket`` and ``fingerprint`` rows such that any two ``items`` within ``radius`` bits share a bucket.

    Pairs within ``max_distance`` bits also share a bucket if they match on a primary and a secondary block.
    ``items`` has a unique ``node`` and its ``fingerprint``; most items with no near-duplicate are dropped.
    Primary blocks are hash-partitioned into cells. To handle skew, an oversized cell is split into slices,
    and each pair of slices (a tile) is compared in its own task.
    """
    primary_masks, combined_masks = pigeonhole_masks(radius)
    cells_per_block = bucket_count(
        items.sparkSession, 2 * items.count(), task_fingerprints
    )
    cell_exprs = [
        F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(int(mask))),
            F.lit(cells_per_block),
        )
        + block_index * cells_per_block
        for block_index, mask in enumerate(primary_masks.view(np.int64))
    ]
    items_by_cell = items.select(
        "node", "fingerprint", F.explode(F.array(*cell_exprs)).alias("cell")
    )
    oversized_cells = (
        items_by_cell.groupBy("cell")
        .count()
        .filter(F.col("count") > task_fingerprints)
        .toArrow()
    )
    n_slices = np.ones(len(primary_masks) * cells_per_block, np.int64)
    n_slices[oversized_cells["cell"].to_numpy()] = -(
        -oversized_cells["count"].to_numpy() // task_fingerprints
    )
    tile_offsets = text.lengths_to_offsets(n_slices**2)

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            tuple(column.to_numpy() for column in batch.columns) for batch in batches
        )
        for nodes, fingerprints, cell_ids in rebatch(
            columns, task_fingerprints // n_slices.max()
        ):
            row_indices, other_slice = text.expand_runs(n_slices[cell_ids])
            slice_counts = n_slices[cell_ids[row_indices]]
            own_slice = (nodes % n_slices[cell_ids])[row_indices]
            tile_ids = (
                tile_offsets[cell_ids[row_indices]]
                + np.minimum(own_slice, other_slice) * slice_counts
                + np.maximum(own_slice, other_slice)
            )
            yield scatter(tile_ids, fingerprint=fingerprints[row_indices])

    def search_tile(tile: pa.Table) -> pa.Table:
        block_index = (
            np.searchsorted(tile_offsets, tile["bucket"][0].as_py(), "right") - 1
        ) // cells_per_block
        fingerprints = unpack_column(tile, "fingerprint")
        tables = range(
            block_index * len(primary_masks), (block_index + 1) * len(primary_masks)
        )
        return pa.concat_tables(
            [
                _find_near_fingerprints(
                    fingerprints, combined_masks.ravel(), table, max_distance
                )
                for table in tables
            ]
        )

    tiles = items_by_cell.mapInArrow(
        assign_tiles, packed_schema("fingerprint")
    ).groupBy("bucket")
    return tiles.applyInArrow(search_tile, "bucket long, fingerprint long").distinct()


def _find_near_fingerprints(
    fingerprints: np.ndarray, masks: np.ndarray, table: int, max_distance: int
) -> pa.Table:
    """Return the fingerprints with a near-duplicate that matches under ``masks[table]`` and no earlier mask."""
    sorted_fingerprints = fingerprints[np.argsort(fingerprints & masks[table])]
    keys = sorted_fingerprints & masks[table]
    starts = text.run_starts(keys)
    sizes = np.diff(starts, append=len(keys))
    is_candidate = np.repeat(sizes > _CROWDED, sizes)
    ends = np.repeat(starts + sizes, sizes)
    active, step = np.flatnonzero(~is_candidate), 1
    while len(active := active[active + step < ends[active]]):
        matches = active[
            np.bitwise_count(
                sorted_fingerprints[active] ^ sorted_fingerprints[active + step]
            )
            <= max_distance
        ]
        differing_bits = (
            sorted_fingerprints[matches] ^ sorted_fingerprints[matches + step]
        )
        matches = matches[(differing_bits[:, None] & masks[:table] != 0).all(axis=1)]
        is_candidate[matches] = is_candidate[matches + step] = True
        step += 1
    buckets = text.mix64(keys[is_candidate]) + np.uint64(table)
    return pa.table(
        {
            "bucket": buckets.view(np.int64),
            "fingerprint": sorted_fingerprints[is_candidate].view(np.int64),
        }
    )

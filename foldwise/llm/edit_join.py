"""An edit-similarity self-join based on the pigeonhole principle (after Li, Deng, Wang and Feng, 2011).

If a string is split into ``n`` segments, ``k`` edits leave at least ``n - k`` intact and near their original position.
Only pairs with that many matches are verified, so the filter has no false negatives. Segments are short and
also match by chance, so the cost is quadratic in the number of strings of similar length.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import shipped
from foldwise.llm import text
from foldwise.llm.edit_distance import is_within_edit_distance
from foldwise.llm.exchange import bucket_count
from foldwise.session import pin

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1 << 18
# A string with more segment matches than this is paired with all others instead of enumerating its matches.
_CROWDED = 1 << 22
_SIGNATURE_GRAM = 4
# The index takes 12 bytes per character, so a tile's strings are indexed in chunks of about this many characters.
_INDEXED_AT_ONCE = 1 << 22
_IPC_WRITE_OPTIONS = {"compression": "zstd", "use_threads": False}


def find_similar_links(
    strings: DataFrame, lengths: DataFrame, similarity: float, slice_characters: int
) -> DataFrame:
    """Return edges ``a``-``b`` that connect the groups of any two similar ``strings``.

    ``strings`` has a non-empty ``text`` and its known ``group``, and ``lengths`` has the ``length`` of each
    distinct string. Strings are partitioned into slices by length, and each pair of slices with close enough
    lengths is compared as a tile. Slices are stored once and read by their tiles, which avoids copies on disk.
    Each slice is a single compressed value, because the JVM holds several copies while passing it to a tile.
    """
    # Checkpointing preserves one partition per slice, whereas a scan would pack several small files into one task.
    slices = pin(_slices(strings, lengths, slice_characters))
    low, high = (
        slices.toDF(*[f"{side}_{name}" for name in slices.columns])
        for side in ("low", "high")
    )
    lengths_compatible = F.col("low_longest") >= F.floor(
        similarity * F.col("high_shortest")
    )
    tiles = low.join(
        high.hint("shuffle_replicate_nl"),
        (F.col("low_own") <= F.col("high_own")) & lengths_compatible,
    )
    high_strings = F.when(F.col("low_own") < F.col("high_own"), F.col("high_strings"))

    def find_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in zip(*batch.columns):
                slice_tables = (
                    _deserialize_slice(side.as_buffer())
                    for side in sides
                    if side.is_valid
                )
                link_iter = _find_spanning_links(
                    _build_tile(list(slice_tables), similarity), similarity
                )
                links = np.array(list(link_iter), np.int64).reshape(-1, 2)
                yield pa.record_batch({"a": links[:, 0], "b": links[:, 1]})

    return tiles.select("low_strings", high_strings.alias("high_strings")).mapInArrow(
        shipped(find_tile_links), "a long, b long"
    )


def _slices(strings: DataFrame, lengths: DataFrame, slice_characters: int) -> DataFrame:
    """Return one row per slice: its id (``own``), distinct ``strings``, and ``shortest`` and ``longest`` lengths."""
    spark = strings.sparkSession
    chars_per_length = (
        lengths.groupBy("length")
        .agg(F.sum("length").alias("size"))
        .toArrow()
        .sort_by("length")
    )
    offsets = text.lengths_to_offsets(chars_per_length["size"].to_numpy())
    n_slices = bucket_count(spark, int(offsets[-1]), slice_characters)
    length_ranges = spark.createDataFrame(
        chars_per_length.append_column("start", pa.array(offsets[:-1]))
    )
    with_ranges = strings.withColumn("length", F.length("text")).join(
        F.broadcast(length_ranges), "length"
    )
    slice_id = F.expr(
        f"int((start + pmod(xxhash64(text), size)) div {int(offsets[-1]) // n_slices + 1})"
    )
    longest_first = n_slices - 1 - F.col("own")
    by_slice = with_ranges.select(
        slice_id.alias("own"), "group", "text"
    ).repartitionById(n_slices, longest_first)
    return by_slice.mapInArrow(
        shipped(_serialize_slices),
        "own int, strings binary, shortest long, longest long",
    )


def _serialize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each slice in a partition to one row, deduplicating strings as they are read."""
    slices = defaultdict(set)
    for batch in batches:
        for slice_id, group, string in zip(
            *[
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ]
        ):
            slices[slice_id].add((len(string), string, group))
    for slice_id, members in slices.items():
        lengths, strings, groups = zip(*sorted(members))
        table = pa.table({"group": groups, "text": strings, "length": lengths})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, table.schema, options=pa.ipc.IpcWriteOptions(**_IPC_WRITE_OPTIONS)
        ) as writer:
            writer.write_table(table)
        serialized = {
            "own": pa.array([slice_id], pa.int32()),
            "strings": [sink.getvalue().to_pybytes()],
        }
        yield pa.record_batch(
            serialized | {"shortest": lengths[:1], "longest": lengths[-1:]}
        )


def _deserialize_slice(buffer: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _build_tile(slices: list[pa.Table], similarity: float) -> pa.Table:
    """Build a tile from one slice, or from the strings of two slices whose lengths allow a match in the other."""
    lengths = [side["length"].to_numpy() for side in slices]
    tile = pa.concat_tables(slices)
    slice_ids = text.expand_runs(np.array([*map(len, slices)]))[0]
    for name, values in {
        "own": slice_ids,
        "low": np.zeros_like(slice_ids),
        "high": np.full_like(slice_ids, slice_ids[-1]),
    }.items():
        tile = tile.append_column(name, pa.array(values))
    if len(slices) == 1:
        return tile
    min_match_lengths = lengths[1] - _allowed_edits(lengths[1], similarity)
    return tile.filter(
        np.append(
            lengths[0] >= min_match_lengths.min(), min_match_lengths <= lengths[0].max()
        )
    )


def _allowed_edits(lengths: np.ndarray, similarity: float) -> np.ndarray:
    return ((1 - similarity) * lengths + 1e-9).astype(np.int64)


def _find_spanning_links(
    tile: pa.Table, similarity: float
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs, using union-find to skip those that are already connected."""
    if not len(tile):
        return
    order = np.lexsort((tile["length"].to_numpy(), tile["own"].to_numpy()))
    strings = tile["text"].to_numpy()[order].tolist()
    tile = tile.drop_columns("text").take(order)
    # Arrow would otherwise retain the memory from its copies of the texts, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    lengths = tile["length"].to_numpy().astype(np.int64)
    max_edits = _allowed_edits(lengths, similarity)
    groups, row_to_group = np.unique(tile["group"].to_numpy(), return_inverse=True)
    parents = np.arange(len(groups))

    def find_root(row: int) -> int:
        group = row_to_group[row]
        while parents[group] != group:
            parents[group] = parents[parents[group]]
            group = parents[group]
        row_to_group[row] = group
        return group

    slice_ids = tile["own"].to_numpy()
    n_low = np.searchsorted(slice_ids, tile["low"][0].as_py(), "right")
    start = max(
        np.searchsorted(slice_ids, tile["high"][0].as_py()),
        np.searchsorted(max_edits, 1),
    )
    while start < len(strings) and len(groups) > 1:
        stop = np.searchsorted(lengths, lengths[start] * 6 // 5, "right")
        member_start = np.searchsorted(lengths, lengths[start] - max_edits[start])
        member_stop = min(stop - 1, n_low)
        candidates = _candidates(
            strings[start:stop],
            max_edits[start:stop],
            strings[member_start:member_stop],
            start - member_start,
        )
        for longer, shorter in candidates if member_start < member_stop else ():
            longer = longer + start
            shorter = shorter + member_start
            parents_differ = (
                parents[row_to_group[longer]] != parents[row_to_group[shorter]]
            )
            for row_a, row_b in zip(
                longer[parents_differ].tolist(), shorter[parents_differ].tolist()
            ):
                root_a = find_root(row_a)
                root_b = find_root(row_b)
                if root_a != root_b and is_within_edit_distance(
                    strings[row_a], strings[row_b], int(max_edits[row_a])
                ):
                    parents[max(root_a, root_b)] = min(root_a, root_b)
                    yield groups[root_a], groups[root_b]
        start = stop


def _candidates(
    probes: list[str], max_edits: np.ndarray, members: list[str], probe_offset: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of probe-member pairs that may be within the probe's maximum edit distance.

    Probe ``i`` is compared with the first ``probe_offset + i`` members.
    """
    probes = _encode_strings(probes)
    probe_lengths = np.diff(probes[1])
    member_lengths = np.fromiter(map(len, members), np.int64, len(members))
    hash_bits = max(6, int(12 * probe_lengths[-1]).bit_length())
    in_probe = _compute_signatures(*probes, hash_bits)
    batch_size = max(1, _AT_ONCE // in_probe.shape[1])
    for chunk in _iter_chunk_ranges(
        text.lengths_to_offsets(member_lengths), size=_INDEXED_AT_ONCE
    ):
        encoded_members = _encode_strings(members[chunk])
        not_in_member = ~_compute_signatures(*encoded_members, hash_bits)
        for probe_ids, member_ids in _find_segment_matches(
            probes, max_edits, encoded_members
        ):
            lengths_compatible = (
                probe_lengths[probe_ids] - member_lengths[chunk][member_ids]
                <= max_edits[probe_ids]
            )
            is_eligible = (
                chunk.start + member_ids < probe_offset + probe_ids
            ) & lengths_compatible
            probe_ids = probe_ids[is_eligible]
            member_ids = member_ids[is_eligible]
            for start in range(0, len(probe_ids), batch_size):
                probe_batch = probe_ids[start : start + batch_size]
                member_batch = member_ids[start : start + batch_size]
                # A single edit changes at most n of a string's n-grams.
                is_candidate = (
                    np.bitwise_count(
                        in_probe[probe_batch] & not_in_member[member_batch]
                    ).sum(axis=1)
                    <= _SIGNATURE_GRAM * max_edits[probe_batch]
                )
                yield probe_batch[is_candidate], chunk.start + member_batch[
                    is_candidate
                ]


def _encode_strings(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight-character window at every position, and the string offsets.

    Characters are truncated to one byte, which can only add false positives.
    """
    offsets = text.lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )
    data = b"".join(
        "".join(strings[rows]).encode("utf-32-le")[::4]
        for rows in _iter_chunk_ranges(offsets)
    )
    return text.sliding_uint64(np.frombuffer(data, np.uint8)), offsets


def _iter_chunk_ranges(
    offsets: np.ndarray, max_runs: int = _AT_ONCE, size: int | None = None
) -> Iterator[slice]:
    """Yield consecutive ranges of runs within the size limits. An oversized run gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + (size or _AT_ONCE), "right"))
            - 1
        )
        stop = min(max(max_stop, start + 1), start + max_runs)
        yield slice(start, stop)
        start = stop


def _iter_ngram_hashes(
    windows: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the string index, position and hash of every n-gram, one chunk of strings at a time."""
    lengths = np.diff(offsets)
    for rows in _iter_chunk_ranges(offsets):
        string_ids, positions = text.expand_runs(
            np.maximum(lengths[rows] - width + 1, 0)
        )
        string_ids += rows.start
        yield string_ids, positions, (
            windows[offsets[string_ids] + positions] & text.LOW_BYTE_MASKS[width]
        ) * _HASH_MULTIPLIER


def _compute_signatures(
    windows: np.ndarray, offsets: np.ndarray, hash_bits: int
) -> np.ndarray:
    """Return a bitmap of ``2 ** hash_bits`` bits per string, with a bit set for each of its n-grams."""
    words = np.zeros((len(offsets) - 1) << hash_bits - 6, np.uint64)
    for string_ids, _, hashes in _iter_ngram_hashes(windows, offsets, _SIGNATURE_GRAM):
        bit_indices = string_ids.view(np.uint64) << hash_bits | hashes >> 64 - hash_bits
        np.bitwise_or.at(
            words, (bit_indices >> 6).view(np.int64), np.uint64(1) << (bit_indices & 63)
        )
    return words.reshape(len(offsets) - 1, -1)


def _find_segment_matches(
    probes: tuple[np.ndarray, np.ndarray],
    max_edits: np.ndarray,
    members: tuple[np.ndarray, np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe with the members of equal or shorter length that contain enough of its segments.

    Both inputs must be sorted by ascending length.
    """
    (windows, offsets), member_lengths = probes, np.diff(members[1])
    lengths = np.diff(offsets)
    n_members = len(member_lengths)
    width = int(np.clip((lengths // (max_edits + 2)).min(), 1, 8))
    member_bits = n_members.bit_length()
    low_bits = member_bits + int(lengths[-1]).bit_length()
    member_mask = (1 << member_bits) - 1

    def build_keys(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return hashes >> low_bits << low_bits | (positions << member_bits).view(
            np.uint64
        )

    index = np.empty(np.maximum(member_lengths - width + 1, 0).sum(), np.uint64)
    n_indexed = 0
    for string_ids, positions, hashes in _iter_ngram_hashes(*members, width):
        index[n_indexed : n_indexed + len(string_ids)] = build_keys(
            hashes, positions
        ) | string_ids.view(np.uint64)
        n_indexed += len(string_ids)
    index.sort()
    member_ids = index.astype(np.uint32)
    member_ids &= member_mask

    # Any ``limit + min_matches`` segments suffice, so skip the most frequent. Long strings have more chance matches.
    min_matches = np.minimum(lengths // width - max_edits, 3 + max_edits**2 // 2000)
    for rows in _iter_chunk_ranges(offsets):
        string_ids, segment_ids = text.expand_runs(lengths[rows] // width)
        length, limit, positions = (
            lengths[rows][string_ids],
            max_edits[rows][string_ids],
            segment_ids * width,
        )
        hashes = (
            windows[offsets[rows][string_ids] + positions] & text.LOW_BYTE_MASKS[width]
        ) * _HASH_MULTIPLIER
        # Enough of the intact segments have no more edits than segments on either side, which bounds their shift.
        min_length_diff = np.clip(length - member_lengths[-1], 0, limit)
        max_length_diff = np.clip(length - member_lengths[0], 0, limit)
        segments_after = length // width - 1 - segment_ids
        left_shift = np.minimum(
            np.minimum(segment_ids, segments_after + max_length_diff),
            (limit + max_length_diff) // 2,
        )
        right_shift = np.minimum(
            np.minimum(segment_ids, segments_after - min_length_diff),
            (limit - min_length_diff) // 2,
        )
        bounds = np.column_stack(
            [
                build_keys(hashes, positions - left_shift),
                build_keys(
                    hashes, positions + np.maximum(right_shift + 1, -left_shift)
                ),
            ]
        )
        order = np.argsort(bounds[:, 0])
        spans = np.empty(bounds.shape, np.int64)
        spans[order] = np.searchsorted(index, bounds[order])
        starts = spans[:, 0]
        counts = spans[:, 1] - spans[:, 0]
        counts[
            np.argsort(string_ids << 40 | counts)[
                segment_ids >= limit + min_matches[rows][string_ids]
            ]
        ] = 0

        segment_offsets = text.lengths_to_offsets(lengths[rows] // width)
        skip_filter = (min_matches[rows] < 1) | (
            text.run_sums(counts, segment_offsets) > _CROWDED
        )
        for probe in np.flatnonzero(skip_filter):
            yield np.full(n_members, rows.start + probe), np.arange(n_members)
        counts[skip_filter[string_ids]] = 0
        match_offsets = text.lengths_to_offsets(counts)
        for chunk in _iter_chunk_ranges(
            match_offsets[segment_offsets], 1 << 32 - member_bits
        ):
            segment_range = slice(
                segment_offsets[chunk.start], segment_offsets[chunk.stop]
            )
            entries = np.repeat(
                starts[segment_range] - match_offsets[segment_range],
                counts[segment_range],
            )
            entries += np.arange(
                match_offsets[segment_range.start], match_offsets[segment_range.stop]
            )
            pairs = member_ids.take(entries)
            pairs |= np.repeat(
                ((string_ids[segment_range] - chunk.start) << member_bits).astype(
                    np.uint32
                ),
                counts[segment_range],
            )
            pairs.sort()
            n_skipped = max(min_matches[rows][chunk].min() - 1, 0)
            shifted = pairs[n_skipped:]
            pairs, n_matches = np.unique(
                shifted[shifted == pairs[: len(shifted)]], return_counts=True
            )
            probe = (pairs >> member_bits).astype(np.int64) + rows.start + chunk.start
            has_min_matches = n_matches + n_skipped >= min_matches[probe]
            yield probe[has_min_matches], (pairs[has_min_matches] & member_mask).astype(
                np.int64
            )

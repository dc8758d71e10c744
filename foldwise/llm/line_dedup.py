"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised and fingerprinted with SimHash. Distinct lines with similar fingerprints are bucketed
using the pigeonhole principle, and candidate pairs are verified by edit similarity. This links the closest
duplicates cheaply; an exact segment-based similarity join then finds all remaining links. Only the first
occurrence in the corpus is kept for each connected component of lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import flatten_with_row_indices
from foldwise.llm import text
from foldwise.llm.edit_distance import is_within_edit_distance
from foldwise.llm.edit_join import find_similar_links
from foldwise.llm.linking import (
    TILE_KEYS,
    CandidateBuckets,
    connected_components,
    with_group,
)
from foldwise.llm.rows import (
    select_keyed_texts,
    row_key,
    temp_column_name,
    get_column_type,
)
from foldwise.llm.simhash import build_candidate_buckets, compute_simhashes
from foldwise.operators.skew import lookup_join, size_aware_lookup_join
from foldwise.session import ScratchTable, materialize_to_storage


@dataclass(frozen=True)
class LineSettings:
    """Settings for line deduplication.

    Two lines are linked if ``1 - edit_distance / max_length`` is at least ``similarity``. Lines shorter than
    ``min_bytes`` bytes after normalisation are never removed.

    The other numeric settings only tune performance. Fingerprints are built from n-grams of ``gram`` bytes.
    Pairs within a Hamming distance of ``radius`` are always candidates, and those within ``max_distance``
    may be. Finding the remaining links is quadratic in the number of lines of similar length. Disabling
    ``exhaustive`` skips that step, but misses most near-duplicates with changed words.
    """

    similarity: float = 0.85
    radius: int = 3
    max_distance: int = 8
    gram: int = 5
    min_bytes: int = 1
    task_fingerprints: int = 1_000_000
    slice_size: int = 512
    slice_characters: int = 12_000_000
    exhaustive: bool = True

    def __post_init__(self):
        if not (
            0 <= self.similarity <= 1
            and 0 <= self.radius < 16
            and 1 <= self.gram <= 8
            and self.min_bytes > 0
        ):
            raise ValueError(
                "Need a similarity in [0, 1], a radius below 16, a gram of 1 to 8 and min_bytes above 0."
            )
        if self.max_distance < self.radius:
            raise ValueError("max_distance cannot be below the radius.")


def dedup_lines(
    docs: DataFrame,
    settings: LineSettings = LineSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines from the texts in ``docs`` and add ``n_lines`` and ``n_removed`` columns.

    Texts are split on line feeds. For comparison, lines are lower-cased and each run of ASCII punctuation
    and whitespace is collapsed to one space; retained lines are output unchanged. The first occurrence is
    the one with the smallest id (nulls first), then the lowest line number. Lines that are empty after
    normalisation are always kept.

    A null text stays null and has zero lines; an empty text has one. Lines and texts are never truncated
    for comparison. Duplicate rows count as one document and produce identical output. No row is dropped,
    even if all its lines are removed. Existing ``n_lines`` and ``n_removed`` columns are overwritten, and
    other columns are preserved. Empty input produces empty output.
    """
    texts = select_keyed_texts(docs, id_col, text_col).withColumn(
        "text", F.make_valid_utf8("text")
    )
    key_col, removed_col, lines_col = (
        temp_column_name(prefix) for prefix in ("key", "removed", "lines")
    )
    keyed_df = docs.withColumn(key_col, row_key(docs, id_col, text_col))
    flagged_df = _with_line_numbers(
        keyed_df, _find_duplicate_lines(texts, settings), key_col, removed_col
    )
    split_df = flagged_df.withColumn(
        lines_col, F.split(docs[text_col].cast("string"), "\n")
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), F.col(removed_col)
    )
    deduped_text = F.array_join(
        F.transform(kept_indices, lambda i: F.col(lines_col)[i]), "\n"
    )
    return split_df.withColumns(
        {
            text_col: F.when(F.col(removed_col).isNull(), docs[text_col]).otherwise(
                deduped_text
            ),
            "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long"),
            "n_removed": F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long"),
        }
    ).drop(key_col, removed_col, lines_col)


class _NormalisedLines(NamedTuple):
    """Space-terminated normalised lines, with each line's source text index and line number."""

    data: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray


def _normalise_lines(texts: pa.Array) -> _NormalisedLines:
    """Split texts into normalised lines, dropping lines that are empty after normalisation."""
    raw, text_offsets = text.concat_text_bytes(pc.utf8_lower(texts))
    line_offsets = np.append(0, np.flatnonzero(raw == ord("\n")) + 1)
    text_indices, line_numbers = text.expand_runs(
        np.diff(np.searchsorted(line_offsets, text_offsets))
    )
    data, offsets = text.collapse_spaces(
        np.frombuffer(raw.tobytes().translate(text.PUNCTUATION_TRANSLATION), np.uint8),
        line_offsets,
    )
    non_empty = np.diff(offsets) > 0
    return _NormalisedLines(
        data,
        np.append(0, offsets[1:][non_empty]),
        text_indices[non_empty],
        line_numbers[non_empty].astype(np.int32),
    )


def _to_string_array(lines: _NormalisedLines) -> pa.Array:
    """Convert the lines to an Arrow string array, keeping each trailing space."""
    offsets = pa.py_buffer(lines.offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(lines.owners), offsets, pa.py_buffer(lines.data)
    )


def _extract_line_occurrences(texts: DataFrame, settings: LineSettings) -> DataFrame:
    """Return each line's position (``place``), content hash (``node``), ``fingerprint`` and ``length``."""

    def fingerprint_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_batches = []
            for chunk in text.pieces([batch], max_bytes=1 << 16):
                lines = _normalise_lines(chunk["text"])
                lengths = np.diff(lines.offsets)
                columns = {
                    "key": chunk["key"].take(lines.owners),
                    "line": lines.numbers,
                    "node": text.hash_spans(lines.data, lines.offsets[:-1], lengths)[
                        0
                    ].view(np.int64),
                    "fingerprint": compute_simhashes(
                        lines.data, lines.offsets, settings.gram
                    ).view(np.int64),
                    "length": pc.utf8_length(_to_string_array(lines)).to_numpy() - 1,
                }
                output_batches.append(
                    pa.record_batch(columns).filter(lengths > settings.min_bytes)
                )
            if output_batches:
                yield pa.concat_batches(output_batches)

    schema = f"key {get_column_type(texts, 'key')}, line int, node long, fingerprint long, length int"
    lines_df = texts.mapInArrow(fingerprint_lines, schema)
    return lines_df.select(
        F.struct("key", "line").alias("place"), "node", "fingerprint", "length"
    )


def _extract_line_texts(texts: DataFrame, settings: LineSettings) -> DataFrame:
    """Return the normalised ``text`` of each ``node``, deduplicated within each chunk but not across chunks."""

    def extract_distinct_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text.pieces(batches):
            lines = _normalise_lines(chunk["text"])
            lengths = np.diff(lines.offsets)
            nodes = text.hash_spans(lines.data, lines.offsets[:-1], lengths)[0].view(
                np.int64
            )
            columns = {
                "node": nodes,
                "text": pc.ascii_rtrim(_to_string_array(lines), " "),
            }
            first_indices = np.unique(nodes, return_index=True)[1]
            yield pa.record_batch(columns).take(
                first_indices[lengths[first_indices] > settings.min_bytes]
            )

    return texts.select("text").mapInArrow(
        extract_distinct_lines, "node long, text string"
    )


def _with_line_numbers(
    df: DataFrame,
    positions: DataFrame,
    key_col: str,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Add an array column with each document's line numbers that appear in ``positions``."""
    line_numbers = materialize_to_storage(
        positions.groupBy(F.col("place.key").alias(key_col)).agg(
            F.collect_set("place.line").alias(output_col)
        )
    )
    # Estimate the size as an equivalent number of narrow rows, since the arrays can be arbitrarily long.
    estimated_rows = (
        line_numbers.agg(F.sum(1 + F.size(output_col) / 25)).first()[0] or 0
    )
    return size_aware_lookup_join(df, line_numbers, [key_col], int(estimated_rows), how)


def _find_duplicate_lines(texts: DataFrame, settings: LineSettings) -> DataFrame:
    """Return the position (``place``) of every line that is not the first occurrence in its group."""
    occurrences = ScratchTable(_extract_line_occurrences(texts, settings))
    by_line = occurrences.rows.groupBy("node", "fingerprint", "length")
    distinct_lines = ScratchTable(
        by_line.agg(F.min("place").alias("first"), F.count("*").alias("n"))
    )
    fingerprint_buckets = build_candidate_buckets(
        distinct_lines.rows,
        settings.radius,
        settings.max_distance,
        settings.task_fingerprints,
    )
    bucketed_lines = materialize_to_storage(
        fingerprint_buckets.join(distinct_lines.rows, "fingerprint")
    )
    repeated_lines = distinct_lines.rows.filter("n > 1").select("node", "first")
    exact_duplicates = materialize_to_storage(
        occurrences.rows.join(repeated_lines, "node")
        .filter("place != first")
        .select("place")
    )
    occurrences.discard()

    candidates = bucketed_lines.select("node", F.col("first").alias("place")).distinct()
    candidate_docs = _with_line_numbers(
        texts, candidates, "key", "wanted", "inner"
    ).withColumn("lines", F.split("text", "\n"))
    candidate_texts = F.transform(
        "wanted",
        lambda i: F.struct(
            F.struct("key", i.alias("line")).alias("first"),
            F.col("lines")[i].alias("text"),
        ),
    )
    entries = bucketed_lines.join(
        candidate_docs.select(F.inline(candidate_texts)).distinct(), "first"
    )
    buckets = CandidateBuckets(
        entries.select(
            "bucket", "node", (-F.col("n")).alias("rank"), "fingerprint", "text"
        ),
        settings.slice_size,
    )
    groups = buckets.groups(partial(_links, settings=settings), links_whole_tiles=True)
    if settings.exhaustive:
        groups = _complete_groups(
            groups, _extract_line_texts(texts, settings), distinct_lines.rows, settings
        )
    linked_lines = distinct_lines.rows.join(
        groups.select(F.explode(F.array("node", "group")).alias("node")).distinct(),
        "node",
    )
    grouped_lines = materialize_to_storage(
        with_group(linked_lines.select("node", F.col("first").alias("place")), groups)
    )
    distinct_lines.discard()
    near_duplicates = lookup_join(
        grouped_lines,
        grouped_lines.groupBy("group").agg(F.min("place").alias("first")),
        ["group"],
    )
    return exact_duplicates.union(
        near_duplicates.filter("place != first").select("place")
    )


def _complete_groups(
    groups: DataFrame, lines: DataFrame, lengths: DataFrame, settings: LineSettings
) -> DataFrame:
    """Extend ``groups`` to the connected components that an all-pairs comparison of ``lines`` would produce."""
    grouped_lines = size_aware_lookup_join(
        lines, groups, ["node"], groups.count(), "left"
    )
    strings = grouped_lines.select(F.coalesce("group", "node").alias("group"), "text")
    new_links = find_similar_links(
        strings, lengths, settings.similarity, settings.slice_characters
    )
    return connected_components(groups.toDF("a", "b").union(new_links))


def _links(probes: DataFrame, members: DataFrame, settings: LineSettings) -> DataFrame:
    """Return enough verified links between groups to span the connected components of each tile."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.array(
                list(
                    _find_spanning_links(
                        *flatten_with_row_indices(batch["lines"]), settings
                    )
                ),
                np.int64,
            ).reshape(-1, 2)
            yield pa.record_batch({"a": links[:, 0], "b": links[:, 1]})

    line = F.struct("group", "fingerprint", "text").alias("line")
    tiles = (
        probes.select(*TILE_KEYS, line)
        .union(members.select(*TILE_KEYS, line))
        .groupBy(*TILE_KEYS)
    )
    return (
        tiles.agg(F.collect_list("line").alias("lines"))
        .select("lines")
        .mapInArrow(find_links, "a long, b long")
    )


def _find_spanning_links(
    tile_ids: np.ndarray, lines: pa.StructArray, settings: LineSettings
) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs within each tile, using union-find to skip pairs that are already connected."""
    fingerprints = lines.field("fingerprint").to_numpy().view(np.uint64)
    groups, group_indices = np.unique(
        lines.field("group").to_numpy(), return_inverse=True
    )
    parents = np.arange(len(groups))
    strings = [
        string
        for batch_slice in text.iter_batch_slices(lines.field("text"))
        for string in _decode_lines(lines.field("text")[batch_slice])
    ]

    def find_root(line: int) -> int:
        group = group_indices[line]
        while parents[group] != group:
            parents[group] = parents[parents[group]]
            group = parents[group]
        return group

    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    active, step = np.arange(len(tile_ids)), 1
    while len(active := active[active + step < tile_ends[active]]):
        candidates = active[
            np.bitwise_count(fingerprints[active] ^ fingerprints[active + step])
            <= settings.max_distance
        ]
        for line in candidates[
            parents[parents[group_indices[candidates]]]
            != parents[parents[group_indices[candidates + step]]]
        ].tolist():
            root_a = find_root(line)
            root_b = find_root(line + step)
            pair = strings[line], strings[line + step]
            if root_a != root_b and is_within_edit_distance(
                *pair, int((1 - settings.similarity) * max(map(len, pair)) + 1e-9)
            ):
                parents[max(root_a, root_b)] = min(root_a, root_b)
        step += 1
    for line in np.unique(group_indices, return_index=True)[1].tolist():
        if find_root(line) != group_indices[line]:
            yield groups[group_indices[line]], groups[find_root(line)]


def _decode_lines(lines: pa.Array) -> list[str]:
    normalised = _normalise_lines(lines)
    data = normalised.data.tobytes()
    offsets = normalised.offsets.tolist()
    return [data[start : end - 1].decode() for start, end in zip(offsets, offsets[1:])]

"""An exact Jaccard self-join on word shingles, using vertical partitioning (after Rong et al., 2017).

Shingles are globally ordered by their 64-bit hashes. The hash range is partitioned into fragments,
which splits each document's shingle set into segments. The overlap of two documents is counted per
fragment and summed per pair, and that sum alone determines whether they are linked.

Counting overlaps for all pairs that share a shingle would be quadratic for every common phrase, so
three lossless filters select the candidates: identical sets are deduplicated, sets with too many
unique shingles are pruned, and the rest must share one of their rarest shingles (the prefix filter).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import flatten_with_row_indices
from foldwise.llm import text
from foldwise.llm.exchange import (
    bucket_count,
    packed_schema,
    rebatch,
    scatter,
    unpack_column,
)
from foldwise.llm.linking import TILE_KEYS, CandidateBuckets, with_group
from foldwise.llm.rows import (
    select_keyed_texts,
    row_key,
    temp_column_name,
    get_column_type,
    exclude_keys,
)
from foldwise.operators.skew import lookup_join, size_aware_lookup_join
from foldwise.session import materialize_to_storage

_MULTIPLE_OWNERS = 0
_PARITY_WORDS = 8
# Each set containing a shingle adds at least half this value, but less than all of it, to the shingle's popularity.
_SHARED_SHINGLE_THRESHOLD = 1 << 32


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking documents whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    The other fields only affect performance: ``fragments`` is the number of hash range partitions, ``task_shingles``
    the number of shingles a task holds in memory, and ``slice_size`` the number of documents on one side of a tile.
    """

    width: int = 5
    threshold: float = 0.8
    fragments: int = 8
    task_shingles: int = 1_000_000
    slice_size: int = 512

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.fragments, self.task_shingles, self.slice_size) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1] and all sizes must be positive."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether ``overlap`` meets the threshold for two sets whose sizes add up to ``size_sum``."""
        numerator, denominator = self.ratio
        return overlap * denominator >= (size_sum - overlap) * numerator


class JaccardJoin:
    """A Jaccard similarity self-join of ``docs``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer words than the
    shingle width has one shingle; a null or blank text has none and is never linked. Texts are not
    truncated, and the threshold is inclusive. Every input row gets a result, including duplicates.
    A row with a null id is linked like any other, but its id is not chosen as the component id.
    Other columns are ignored, and empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        settings: JaccardSettings = JaccardSettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        self._docs = docs
        self._settings = settings
        self._id_col = id_col
        self._text_col = text_col
        texts = select_keyed_texts(docs, id_col, text_col)
        self._rows = materialize_to_storage(
            _summarize_shingle_sets(texts, settings.width)
        )
        self._sets = materialize_to_storage(
            _partition_shingle_sets(
                texts,
                materialize_to_storage(
                    _find_linkable_sets(texts, self._rows, settings)
                ),
                settings,
            )
        )
        entries = self._sets.select("node", "size", "parity", F.inline("prefix"))
        self._buckets = CandidateBuckets(entries, settings.slice_size)

    def components(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        return self._placed.select(
            F.col("key.id").alias(self._id_col),
            F.col("size").alias("n_shingles"),
            F.col("first.id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the input with all its columns, keeping only the row with the smallest id in each component."""
        key_counts = self._placed.filter("size > 0").groupBy("key", "first").count()
        duplicate_keys = materialize_to_storage(
            key_counts.filter("key != first or count > 1")
        )
        unique_docs = exclude_keys(
            self._docs, duplicate_keys, self._id_col, self._text_col
        )
        key_col = temp_column_name("key")
        repeated_keys = duplicate_keys.filter("key = first").select(
            F.col("key").alias(key_col)
        )
        n_repeated = repeated_keys.count()
        if not n_repeated:
            return unique_docs
        keyed_docs = self._docs.withColumn(
            key_col, row_key(self._docs, self._id_col, self._text_col)
        )
        return unique_docs.union(
            size_aware_lookup_join(keyed_docs, repeated_keys, [key_col], n_repeated)
            .dropDuplicates([key_col])
            .drop(key_col)
        )

    def membership(self) -> DataFrame:
        """Return each row's id and the ``set_id`` shared by documents with identical shingles (null if it has none)."""
        return self._rows.select(
            F.col("key.id").alias(self._id_col), F.col("node").alias("set_id")
        )

    def pairs(self) -> DataFrame:
        """Return one row per linked pair of distinct sets: ``set_a``, ``set_b``, ``overlap`` and ``similarity``."""
        similarity = F.col("overlap") / (F.col("both_sizes") - F.col("overlap"))
        return self._buckets.all_links(self._links).select(
            F.col("a").alias("set_a"),
            F.col("b").alias("set_b"),
            "overlap",
            similarity.alias("similarity"),
        )

    @cached_property
    def _placed(self) -> DataFrame:
        """Each row's ``key`` and ``size``, and the key of its component's representative document (``first``)."""
        grouped = materialize_to_storage(
            with_group(self._rows.filter("size > 0"), self._buckets.groups(self._links))
        )
        first_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]
        assignments = lookup_join(
            grouped, grouped.groupBy("group").agg(first_key.alias("first")), ["group"]
        )
        return assignments.select("key", "size", "first").union(
            self._rows.filter("size = 0").select("key", "size", "key")
        )

    def _links(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments, and keep the pairs that meet the threshold."""
        pairs = _candidates(probes, members, self._settings)
        segments = self._sets.select("node", F.posexplode("segments"))
        per_fragment = pairs.withColumn(
            "fragment", F.explode(F.lit(list(range(self._settings.fragments))))
        )
        for side in ("a", "b"):
            per_fragment = per_fragment.join(
                segments.toDF(side, "fragment", f"segment_{side}"), [side, "fragment"]
            )
        fragment_overlap = F.size(F.array_intersect("segment_a", "segment_b"))
        overlaps = per_fragment.groupBy("a", "b", "both_sizes").agg(
            F.sum(fragment_overlap).alias("overlap")
        )
        return overlaps.filter(
            self._settings.reached(F.col("overlap"), F.col("both_sizes"))
        )


class _ShingleSets(NamedTuple):
    """The sorted distinct shingles of several texts, and a hash that identifies each set."""

    shingles: np.ndarray
    offsets: np.ndarray
    nodes: np.ndarray


def _build_shingle_sets(texts: pa.Array, width: int) -> _ShingleSets:
    words = text.split_words(texts, text.WHITESPACE_TRANSLATION)
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    doc_indices, positions = text.expand_runs(counts)
    shingles = words.grams(width)[words.offsets[doc_indices] + positions]
    for doc_shingles in np.split(shingles, np.cumsum(counts)):
        doc_shingles.sort()
    distinct_indices = text.run_starts(doc_indices, shingles)
    shingles = shingles[distinct_indices]
    offsets = np.searchsorted(distinct_indices, text.lengths_to_offsets(counts))
    return _ShingleSets(shingles, offsets, text.mix64(text.run_sums(shingles, offsets)))


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's ``key``, the ``size`` of its shingle set and the ``node`` hash that identifies the set."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text.pieces(batches):
            sets = _build_shingle_sets(batch["text"], width)
            sizes = np.diff(sets.offsets)
            nodes = pa.array(sets.nodes.view(np.int64), mask=sizes == 0)
            yield pa.record_batch({"key": batch["key"], "node": nodes, "size": sizes})

    return texts.mapInArrow(
        summarize_batches, f"key {get_column_type(texts, 'key')}, node long, size long"
    )


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles in input order, each with its owning set or ``_MULTIPLE_OWNERS`` if shared."""
    order = np.argsort(shingles)
    starts = text.run_starts(shingles[order])
    is_shared = np.minimum.reduceat(owners[order], starts) != np.maximum.reduceat(
        owners[order], starts
    )
    resolved_owners = owners.copy()
    resolved_owners[order[starts[is_shared]]] = _MULTIPLE_OWNERS
    distinct_indices = np.sort(order[starts])
    return shingles[distinct_indices], resolved_owners[distinct_indices]


def _find_linkable_sets(
    texts: DataFrame, rows: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the ``key`` and ``size`` of one document for each set that may have a link.

    A set cannot be linked if more than ``1 - threshold`` of its shingles are unique to it. For a typical
    document, scanning twice that fraction of the hash range is enough to prove this. Sets that cannot
    be ruled out are kept.
    """
    width, task_shingles, (numerator, denominator) = (
        settings.width,
        settings.task_shingles,
        settings.ratio,
    )
    sample_fraction = min(1.0, max(0.05, 2 * (1 - settings.threshold)))
    max_hash = np.uint64(int(sample_fraction * 2**64) - 1)
    n_shingles = int(sample_fraction * (rows.agg(F.sum("size")).first()[0] or 0))
    n_buckets = bucket_count(texts.sparkSession, n_shingles, task_shingles)

    def sample_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = _build_shingle_sets(batch["text"], width)
        in_sample = sets.shingles <= max_hash
        return (
            sets.shingles[in_sample],
            np.repeat(sets.nodes, np.diff(sets.offsets))[in_sample],
        )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in rebatch(
            map(sample_shingles, text.pieces(batches)), task_shingles
        ):
            shingles, owners = _find_unique_owners(*postings)
            yield scatter(shingles % n_buckets, shingle=shingles, owner=owners)

    def count_unique_shingles(postings: pa.Table) -> pa.Table:
        _, owners = _find_unique_owners(
            unpack_column(postings, "shingle"), unpack_column(postings, "owner")
        )
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table(scatter(owners % n_buckets, owner=owners, n=counts))

    def sum_counts(counts: pa.Table) -> pa.Table:
        owners, totals, _ = _sum_by_key(
            unpack_column(counts, "owner"), unpack_column(counts, "n")
        )
        return pa.table({"node": owners.view(np.int64), "n_own": totals.view(np.int64)})

    unique_counts = (
        texts.select("text")
        .mapInArrow(emit_postings, packed_schema("shingle", "owner"))
        .groupBy("bucket")
        .applyInArrow(count_unique_shingles, packed_schema("owner", "n"))
        .groupBy("bucket")
        .applyInArrow(sum_counts, "node long, n_own long")
    )
    sets = (
        rows.filter("size > 0")
        .groupBy("node")
        .agg(F.min("key").alias("key"), F.min("size").alias("size"))
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    return (
        sets.join(unique_counts, "node", "left")
        .filter(max_overlap * denominator >= F.col("size") * numerator)
        .select("key", "size")
    )


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the sum of values per key, and each element's index into the distinct keys."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(distinct_keys), np.uint64)
    np.add.at(totals, inverse, values)
    return distinct_keys, totals, inverse


def _distinct_sets(chunk: pa.Table) -> _ShingleSets:
    nodes, first_indices = np.unique(chunk["node"].to_numpy(), return_index=True)
    set_indices, shingles = flatten_with_row_indices(
        chunk["shingles"].take(first_indices)
    )
    offsets = np.searchsorted(set_indices, np.arange(len(nodes) + 1))
    return _ShingleSets(
        shingles.to_numpy().view(np.uint64), offsets, nodes.view(np.uint64)
    )


def _partition_shingle_sets(
    texts: DataFrame, linkable_sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the ``node``, ``size``, ``segments``, ``prefix`` and ``parity`` of each linkable set.

    A shingle's popularity is the sum of a random weight for each set that contains it. This ranks shingles
    by frequency, and gives the same rank to shingles that occur in exactly the same sets. Sets are processed
    in chunks that each emit a shingle only once, so very common shingles do not cause bucket skew.
    """
    n_sets, n_shingles = linkable_sets.agg(F.count("*"), F.sum("size")).first()
    n_chunks = bucket_count(
        texts.sparkSession, 2 * (n_shingles or 0), settings.task_shingles
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.pieces(batches):
            sets = _build_shingle_sets(batch["text"], settings.width)
            nodes = sets.nodes.view(np.int64)
            shingles = text.to_list_array(sets.shingles.view(np.int64), sets.offsets)
            rows = pa.record_batch(
                {"chunk": nodes % n_chunks, "node": nodes, "shingles": shingles}
            )
            yield rows.take(np.unique(nodes, return_index=True)[1])

    def compute_partial_popularity(chunk: pa.Table) -> pa.Table:
        sets = _distinct_sets(chunk)
        weights = (sets.nodes >> 32) | (_SHARED_SHINGLE_THRESHOLD >> 1)
        shingles, popularity, _ = _sum_by_key(
            sets.shingles, np.repeat(weights, np.diff(sets.offsets))
        )
        source_chunks = np.full(len(shingles), chunk["chunk"][0].as_py())
        return pa.table(
            scatter(
                shingles % n_chunks,
                shingle=shingles,
                popularity=popularity,
                sender=source_chunks,
            )
        )

    def merge_popularity(partials: pa.Table) -> pa.Table:
        shingles = unpack_column(partials, "shingle")
        source_chunks = unpack_column(partials, "sender")
        _, totals, inverse = _sum_by_key(
            shingles, unpack_column(partials, "popularity")
        )
        is_shared = totals[inverse] >= _SHARED_SHINGLE_THRESHOLD
        return pa.table(
            scatter(
                source_chunks[is_shared],
                shingle=shingles[is_shared],
                popularity=totals[inverse[is_shared]],
            )
        )

    def segment_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        sets = _distinct_sets(chunk)
        distinct_shingles, inverse = np.unique(sets.shingles, return_inverse=True)
        popularity = np.zeros(len(distinct_shingles), np.uint64)
        popularity[
            np.searchsorted(distinct_shingles, unpack_column(totals, "shingle"))
        ] = unpack_column(totals, "popularity")
        return _build_segments_and_prefixes(sets, popularity[inverse], settings)

    linkable_texts = size_aware_lookup_join(
        texts, linkable_sets.select("key"), ["key"], n_sets, "left_semi"
    ).select("text")
    chunks = linkable_texts.mapInArrow(
        shingle_batches, "chunk long, node long, shingles array<long>"
    )
    popularity_totals = (
        chunks.groupBy("chunk")
        .applyInArrow(
            compute_partial_popularity, packed_schema("shingle", "popularity", "sender")
        )
        .groupBy("bucket")
        .applyInArrow(merge_popularity, packed_schema("shingle", "popularity"))
    )
    schema = (
        "node long, size long, segments array<array<long>>, "
        "prefix array<struct<bucket: long, rank: long>>, parity array<long>"
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(popularity_totals.groupBy("bucket"))
        .applyInArrow(segment_chunk, schema)
    )


def _build_segments_and_prefixes(
    sets: _ShingleSets, popularity: np.ndarray, settings: JaccardSettings
) -> pa.Table:
    """Split each set's shared shingles into segments, and list the prefix buckets of its rarest shingles."""
    n_sets = len(sets.nodes)
    sizes = np.diff(sets.offsets)
    set_indices = text.offsets_to_run_ids(sets.offsets)
    shared_shingles = sets.shingles[popularity > 0]
    shared_set_indices = set_indices[popularity > 0]

    fragments = ((shared_shingles >> 32) * settings.fragments >> 32).astype(np.int64)
    lengths = np.bincount(
        shared_set_indices * settings.fragments + fragments,
        minlength=n_sets * settings.fragments,
    )
    segments = text.to_list_array(
        shared_shingles.view(np.int64), text.lengths_to_offsets(lengths)
    )

    parity = np.zeros(n_sets * _PARITY_WORDS, np.uint64)
    parity_word = set_indices * _PARITY_WORDS + (
        (sets.shingles >> 6) % _PARITY_WORDS
    ).astype(np.int64)
    np.bitwise_xor.at(parity, parity_word, np.uint64(1) << (sets.shingles & 63))

    sorted_popularity = popularity[np.lexsort((popularity, set_indices))]
    starts = text.run_starts(set_indices, sorted_popularity)
    run_set_indices, (numerator, denominator) = set_indices[starts], settings.ratio
    ranks = starts - sets.offsets[run_set_indices]
    in_prefix = (sorted_popularity[starts] > 0) & (
        (sizes[run_set_indices] - ranks) * denominator
        >= sizes[run_set_indices] * numerator
    )
    prefix = pa.StructArray.from_arrays(
        [sorted_popularity[starts[in_prefix]].view(np.int64), ranks[in_prefix]],
        ["bucket", "rank"],
    )
    prefix_lengths = np.bincount(run_set_indices[in_prefix], minlength=n_sets)
    columns = {
        "node": sets.nodes.view(np.int64),
        "size": sizes,
        "segments": text.to_list_array(
            segments, np.arange(n_sets + 1) * settings.fragments
        ),
        "prefix": text.to_list_array(prefix, text.lengths_to_offsets(prefix_lengths)),
        "parity": text.to_list_array(
            parity.view(np.int64), np.arange(n_sets + 1) * _PARITY_WORDS
        ),
    }
    return pa.table(columns).filter(prefix_lengths > 0)


def _candidates(
    probes: DataFrame, members: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the distinct pairs ``a``, ``b`` from different groups that pass two upper bounds on the overlap.

    Positional filter: in the first bucket two sets share, none of the ``rank`` rarer shingles of either is
    common to both. Parity filter: each differing parity bit implies a shingle that only one set contains.
    """

    def select_join_side(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(
            *TILE_KEYS, F.struct("node", "group", "size", "rank", "parity").alias(alias)
        )

    left, right = F.col("one"), F.col("other")
    size_sum = left["size"] + right["size"]
    hamming_distance = sum(
        F.bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
        for i in range(_PARITY_WORDS)
    )
    return (
        select_join_side(probes, "one")
        .join(select_join_side(members, "other"), TILE_KEYS)
        .filter(left["group"] != right["group"])
        .filter(
            settings.reached(
                F.least(left["size"] - left["rank"], right["size"] - right["rank"]),
                size_sum,
            )
        )
        .filter(
            settings.reached(F.shiftright(size_sum - hamming_distance, 1), size_sum)
        )
        .select(
            F.least(left["node"], right["node"]).alias("a"),
            F.greatest(left["node"], right["node"]).alias("b"),
            size_sum.alias("both_sizes"),
        )
        .distinct()
    )

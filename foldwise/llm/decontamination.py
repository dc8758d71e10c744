"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, only the k-gram with the smallest hash is kept as a fingerprint, so two texts
that share a window also share a fingerprint within it. The corpus and benchmark are joined on
fingerprint, and each seed match is extended word by word to check whether a full window matches.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm import text
from foldwise.llm.rows import select_keyed_texts, get_column_type, exclude_keys
from foldwise.operators.skew import lookup_join
from foldwise.session import materialize_to_storage

# The Bloom filter takes 8 MB. Saturating it sends more false positives to the join but never drops a match.
_BLOOM_FILTER_BITS = 1 << 26
_SEED_SCHEMA = "struct<window: int, fingerprint: long, position: long, before: array<long>, after: array<long>>"
# Padding sentinels for positions outside a text. They differ so that seed extension stops at text boundaries.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1


class Contamination:
    """Find spans in ``docs`` that match ``window`` consecutive words of a ``benchmark`` item.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. An item
    shorter than the window must match in full. Null and empty texts have no words, and long texts are
    not truncated. Items that share an id count once; matches from an item with a null id are counted,
    but the item is not listed. Every document row is reported, including duplicates and rows with null
    ids. Other columns are ignored. Empty ``docs`` give no rows, and an empty benchmark gives no matches.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window: int = 10,
        id_col: str = "doc_id",
        text_col: str = "text",
        item_id_col: str = "item_id",
        item_text_col: str = "text",
    ):
        if window < 1:
            raise ValueError("A window needs at least one word.")
        self._docs = docs
        self._id_col = id_col
        self._text_col = text_col
        item_seeds_df = materialize_to_storage(
            _build_item_seeds(
                select_keyed_texts(benchmark, item_id_col, item_text_col), window
            )
        )
        self._rows = materialize_to_storage(
            _build_document_seeds(
                select_keyed_texts(docs, id_col, text_col), item_seeds_df
            )
        )
        self._hits = _merge_hits(
            _extend_seeds(self._rows.select("key", F.inline("seeds")), item_seeds_df)
        )

    def report(self) -> DataFrame:
        """Return each row's id, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``spans`` of matched words.

        Spans are half-open ranges [``start``, ``end``) of zero-based word positions.
        """
        joined_df = self._rows.select("key", "n_words").join(self._hits, "key", "left")
        return joined_df.select(
            F.col("key.id").alias(self._id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            *[
                F.coalesce(name, F.array()).alias(name)
                for name in ("item_ids", "spans")
            ],
        )

    def clean_documents(self) -> DataFrame:
        """Return the input rows that have no benchmark match, preserving all columns."""
        return exclude_keys(
            self._docs,
            materialize_to_storage(self._hits.select("key")),
            self._id_col,
            self._text_col,
        )


def _gram_width(window: int) -> int:
    return (window + 1) // 2


def winnow(words: text.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each k-gram that is the rightmost minimum of a window in its text."""
    gram_width = _gram_width(window)
    gram_hashes = words.grams(gram_width)
    min_hashes = gram_hashes.copy()
    min_offsets = np.zeros(len(gram_hashes), np.int32)
    for step in range(1, window - gram_width + 1):
        np.maximum(
            min_offsets[:-step],
            (gram_hashes[step:] <= min_hashes[:-step]) * np.int32(step),
            out=min_offsets[:-step],
        )
        np.minimum(min_hashes[:-step], gram_hashes[step:], out=min_hashes[:-step])
    window_starts = np.flatnonzero(words.remaining() >= window)
    min_positions = window_starts + min_offsets[window_starts]
    positions = min_positions[text.run_starts(min_positions)]
    return positions, gram_hashes[positions]


def _build_seeds(
    words: text.Words,
    winnowed: Sequence[tuple[int, np.ndarray, np.ndarray]],
    pad_value: int,
) -> pa.ListArray:
    """Build each text's seeds: its fingerprints for each window size, with context word hashes, nearest first."""
    seed_arrays, text_idx_arrays = [], []
    for window, positions, fingerprints in winnowed:
        text_idx = np.searchsorted(words.offsets, positions, "right") - 1
        text_start = words.offsets[text_idx, None]
        text_end = words.offsets[text_idx + 1, None]
        context_range = np.arange(window - _gram_width(window))
        columns = {
            "window": np.full(len(positions), window, np.int32),
            "fingerprint": fingerprints.view(np.int64),
            "position": positions - text_start[:, 0],
        }
        for side, offsets in (
            ("before", -1 - context_range),
            ("after", _gram_width(window) + context_range),
        ):
            word_idx = positions[:, None] + offsets
            context = np.where(
                (text_start <= word_idx) & (word_idx < text_end),
                words.hashes.view(np.int64).take(word_idx, mode="clip"),
                pad_value,
            )
            columns[side] = text.to_list_array(
                context.ravel(), np.arange(len(positions) + 1) * len(context_range)
            )
        seed_arrays.append(pa.record_batch(columns).to_struct_array())
        text_idx_arrays.append(text_idx)
    text_idx = np.concatenate(text_idx_arrays)
    seed_counts = np.bincount(text_idx, minlength=len(words.offsets) - 1)
    return text.to_list_array(
        pa.concat_arrays(seed_arrays).take(np.argsort(text_idx, kind="stable")),
        text.lengths_to_offsets(seed_counts),
    )


def _build_item_seeds(items_df: DataFrame, window: int) -> DataFrame:
    """Return one row per ``item_id`` and fingerprint. Items shorter than ``window`` use their length as the window."""

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text.pieces(batches):
            words = text.split_words(chunk["text"], text.PUNCTUATION_TRANSLATION)
            effective_windows = np.minimum(np.diff(words.offsets), window)[
                text.offsets_to_run_ids(words.offsets)
            ]
            winnowed = []
            for window_size in {window, *np.unique(effective_windows).tolist()}:
                positions, fingerprints = winnow(words, window_size)
                uses_window = effective_windows[positions] == window_size
                winnowed.append(
                    (window_size, positions[uses_window], fingerprints[uses_window])
                )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "seeds": _build_seeds(words, winnowed, _BEYOND_ITEM),
                }
            )

    seeds_df = items_df.mapInArrow(
        fingerprint_partition,
        f"key {get_column_type(items_df, 'key')}, seeds array<{_SEED_SCHEMA}>",
    )
    return seeds_df.select(F.col("key.id").alias("item_id"), F.inline("seeds"))


def _build_bloom_filter(item_seeds_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Build a fixed-size bitset keyed by item fingerprints' low bits; return its non-zero block indices and values."""
    bit_idx = F.pmod("fingerprint", F.lit(_BLOOM_FILTER_BITS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx % 64)
    blocks = (
        item_seeds_df.groupBy(F.shiftright(bit_idx, 6).alias("place"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    return blocks["place"].to_numpy(), blocks["bits"].to_numpy().view(np.uint64)


def _build_document_seeds(texts_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``n_words`` and ``seeds``: the fingerprints that pass the benchmark's Bloom filter."""
    windows = item_seeds_df.agg(F.collect_set("window")).first()[0] or [1]
    block_indices, block_values = _build_bloom_filter(item_seeds_df)

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64, np.uint64)
        bloom_filter[block_indices] = block_values
        for chunk in text.pieces(batches):
            words = text.split_words(chunk["text"], text.PUNCTUATION_TRANSLATION)
            winnowed = []
            for window in windows:
                positions, fingerprints = winnow(words, window)
                bit_idx = fingerprints & (_BLOOM_FILTER_BITS - 1)
                is_candidate = (bloom_filter[bit_idx >> 6] >> (bit_idx & 63)) & 1 == 1
                winnowed.append(
                    (window, positions[is_candidate], fingerprints[is_candidate])
                )
            seeds = _build_seeds(words, winnowed, _BEYOND_DOCUMENT)
            yield pa.record_batch(
                {"key": chunk["key"], "n_words": np.diff(words.offsets), "seeds": seeds}
            )

    return texts_df.mapInArrow(
        fingerprint_partition,
        f"key {get_column_type(texts_df, 'key')}, n_words long, seeds array<{_SEED_SCHEMA}>",
    )


def _extend_seeds(doc_seeds_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Return the ``key``, ``item_id``, ``start`` and ``end`` of each seed match that extends to a full window.

    Passages shared by several items, such as an instruction, are deduplicated so that each is compared
    with a document only once. Item ids are joined back only for passages that match.
    """

    def match_length(side: str) -> Column:
        matches = F.zip_with(
            side, f"item_{side}", lambda doc_word, item_word: doc_word == item_word
        )
        return F.array_position(F.array_append(matches, False), False) - 1

    passage_cols = ["window", "fingerprint", "item_before", "item_after"]
    item_seeds_df = item_seeds_df.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    ).select("item_id", *passage_cols)
    gram_width = F.col("window") - F.size("after")
    spans_df = lookup_join(
        doc_seeds_df,
        item_seeds_df.select(*passage_cols).distinct(),
        ["window", "fingerprint"],
    ).withColumns(
        {
            "start": F.col("position") - match_length("before"),
            "end": F.col("position") + gram_width + match_length("after"),
        }
    )
    hits_df = spans_df.filter(F.col("end") - F.col("start") >= F.col("window"))
    return hits_df.join(item_seeds_df, passage_cols).select(
        "key", "item_id", "start", "end"
    )


def _merge_hits(hits_df: DataFrame) -> DataFrame:
    """Merge hits into one row per matched document, with its ``key``, ``n_hit``, ``item_ids`` and disjoint ``spans``."""
    window_spec = Window.partitionBy("key").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.col("start") > F.coalesce(previous_max_end, F.lit(-1)), F.col("start")
    )
    spans_df = (
        hits_df.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"), F.collect_set("item_id").alias("item_ids"))
    )
    return spans_df.groupBy("key").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )

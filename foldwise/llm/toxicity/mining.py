"""Mine lexicons from labelled texts to cover languages and slang missing from the built-in lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import flatten_with_row_indices
from foldwise.llm import text
from foldwise.llm.toxicity.voters import (
    STEM_LENGTHS,
    WHOLE_WORD,
    WINDOW_WORDS,
    WORDS_PER_HIT,
    Lexicon,
    find_densest_windows,
    encode_positions,
    hash_terms,
)

# One lexicon is mined per minimum term length: short stems generalise better, and long ones are more precise.
MINED_TERM_LENGTHS = (3, 5, 7, WHOLE_WORD)
_MIN_TOXIC_TEXTS = 3
_MIN_PRECISION = 0.6


def mine_lexicons(labelled_df: DataFrame, max_terms: int) -> list[Lexicon]:
    """Mine small lexicons that cover the toxic rows of a bounded sample with ``text``, ``label`` and ``weight``.

    Spark counts the toxic and clean texts per term and keeps the top ``max_terms`` discriminative terms.
    Each lexicon then adds terms greedily while they cover more toxic texts, which excludes rare words
    that appear only incidentally in a toxic text and its duplicates.
    """
    candidates = _find_discriminative_terms(labelled_df, max_terms)
    if not len(candidates):
        return []
    terms, lengths, precision = (
        candidates[name].to_numpy() for name in ("term", "length", "precision")
    )
    occurrences = _find_term_occurrences(labelled_df.filter("label = 1"), terms)
    lexicons = []
    for min_length in MINED_TERM_LENGTHS:
        selected = _greedy_set_cover(
            *occurrences, worth=np.where(lengths >= min_length, precision**2, 0)
        )
        if selected:
            lexicons.append(
                Lexicon(
                    f"mined_from_{min_length}_bytes",
                    terms[selected].view(np.uint64),
                    min_hits=2,
                )
            )
    return lexicons


def _find_frequent_terms(
    words: text.Words, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row index, term and maximum window count for terms of ``length`` that are frequent in a text or window."""
    row_indices = text.offsets_to_run_ids(words.offsets)
    terms = hash_terms(words, length).view(np.int64)
    order = (
        np.concatenate(
            [row_terms.argsort() for row_terms in np.split(terms, words.offsets[1:])]
        )
        + words.offsets[row_indices]
    )
    starts = text.run_starts(row_indices, terms[order])
    counts = np.diff(starts, append=len(terms))
    window_counts, _ = find_densest_windows(
        np.sort(encode_positions(np.repeat(np.arange(len(starts)), counts), order)),
        len(starts),
    )
    is_frequent = (
        2 * WORDS_PER_HIT * counts >= np.diff(words.offsets)[row_indices[starts]]
    )
    is_frequent |= WORDS_PER_HIT * window_counts >= WINDOW_WORDS
    return (
        row_indices[starts[is_frequent]],
        terms[order[starts[is_frequent]]],
        window_counts[is_frequent],
    )


def _find_discriminative_terms(labelled_df: DataFrame, max_terms: int) -> pa.Table:
    """Return ``term``, ``length`` and ``precision`` for the most frequent terms that occur mainly in toxic texts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text.pieces(batches, max_bytes=1 << 22):
            words = text.split_words(chunk["text"], text.PUNCTUATION_TRANSLATION)
            label = chunk["label"].to_numpy()
            weight = chunk["weight"].to_numpy()
            measures = {
                "n_toxic": label,
                "toxic": weight * label,
                "clean": weight * (1 - label),
            }
            for length in (*STEM_LENGTHS, WHOLE_WORD):
                row_indices, terms, _ = _find_frequent_terms(words, length)
                unique_terms, term_indices = np.unique(terms, return_inverse=True)
                sums = {
                    name: np.bincount(term_indices, values[row_indices]).astype(float)
                    for name, values in measures.items()
                }
                yield pa.record_batch(
                    {
                        "term": unique_terms,
                        "length": np.full(len(unique_terms), length),
                        **sums,
                    }
                )

    partial_counts = labelled_df.mapInArrow(
        count_terms,
        "term long, length long, n_toxic double, toxic double, clean double",
    )
    totals = partial_counts.groupBy("term", "length").agg(
        *[F.sum(name).alias(name) for name in ("n_toxic", "toxic", "clean")]
    )
    shrinkage = F.col("n_toxic") / (F.col("n_toxic") + 1)
    scored_terms = totals.withColumn(
        "precision",
        F.round(shrinkage * F.col("toxic") / (F.col("toxic") + F.col("clean")), 9),
    )
    candidates = scored_terms.filter(
        (F.col("n_toxic") >= _MIN_TOXIC_TEXTS) & (F.col("precision") >= _MIN_PRECISION)
    )
    return (
        candidates.orderBy(F.desc("n_toxic"), F.desc("precision"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )


def _find_term_occurrences(
    toxic_df: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row index, index into the sorted ``terms`` and coverage for each matching text and term.

    Coverage is the term's hit count as a fraction of the hits required for a confident vote.
    """

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text.pieces(batches):
            words = text.split_words(chunk["text"], text.PUNCTUATION_TRANSLATION)
            terms_by_length = [
                _find_frequent_terms(words, length)
                for length in (*STEM_LENGTHS, WHOLE_WORD)
            ]
            row_indices, frequent_terms, counts = map(
                np.concatenate, zip(*terms_by_length)
            )
            matches = np.flatnonzero(
                terms.take(np.searchsorted(terms, frequent_terms), mode="clip")
                == frequent_terms
            )
            matches = matches[np.argsort(row_indices[matches], kind="stable")]
            required_hits = np.maximum(
                2, np.minimum(np.diff(words.offsets), WINDOW_WORDS) / WORDS_PER_HIT
            )
            offsets = np.searchsorted(row_indices[matches], np.arange(len(chunk) + 1))
            yield pa.record_batch(
                {
                    "terms": text.to_list_array(
                        np.searchsorted(terms, frequent_terms[matches]), offsets
                    ),
                    "shares": text.to_list_array(
                        counts[matches] / required_hits[row_indices[matches]], offsets
                    ),
                }
            )

    occurrences = (
        toxic_df.select("text")
        .mapInArrow(match_terms, "terms array<long>, shares array<double>")
        .toArrow()
    )
    row_indices, term_indices = flatten_with_row_indices(occurrences["terms"])
    return (
        row_indices,
        term_indices.to_numpy(),
        flatten_with_row_indices(occurrences["shares"])[1].to_numpy(),
    )


def _greedy_set_cover(
    row_indices: np.ndarray,
    term_indices: np.ndarray,
    coverage: np.ndarray,
    worth: np.ndarray,
) -> list[int]:
    """Repeatedly select the term with the highest marginal coverage times ``worth``, until the gain is too small."""
    uncovered = np.ones(row_indices.max() + 1)
    selected = []
    min_gain = max(1.0, len(uncovered) / 500)
    while True:
        gains = (
            worth
            * np.bincount(
                term_indices, np.minimum(coverage, uncovered[row_indices]), len(worth)
            )
        ).round(9)
        gains[selected] = 0
        best = int(gains.argmax())
        if gains[best] < min_gain:
            return selected
        selected.append(best)
        matched_rows = row_indices[term_indices == best]
        uncovered[matched_rows] = np.maximum(
            uncovered[matched_rows] - coverage[term_indices == best], 0
        )

"""Vectorised tokenisation and hashing of Arrow text columns, operating on their UTF-8 bytes."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps each separator to a space."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
WHITESPACE_TRANSLATION = make_translation_table(string.whitespace.encode())
PUNCTUATION_TRANSLATION = make_translation_table(ASCII_NON_ALPHANUMERIC)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = 1 << 19, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield consecutive row slices within ``max_bytes`` and ``max_rows``; an oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def pieces(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run id and its position within that run."""
    offsets = lengths_to_offsets(lengths)
    run_ids = offsets_to_run_ids(offsets)
    return run_ids, np.arange(len(run_ids)) - offsets[run_ids]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive rows."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers, wrapping on overflow. An empty run sums to 0."""
    prefix_sums = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and run offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_text_bytes(
    texts: pa.Array, translation: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes of all newline-terminated texts, and their offsets. Nulls are treated as empty."""
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    joined = b"\n".join([*raw, b""]).translate(translation)
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        np.fromiter(map(len, raw), np.int64, len(raw)) + 1
    )


def collapse_spaces(
    data: np.ndarray, offsets: np.ndarray, keep_first: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse repeated spaces in space-terminated texts. Strip leading spaces, keeping one if ``keep_first``."""
    keep_mask = data != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] |= keep_first
    return data[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each entire span, and the span's first eight bytes as a uint64."""
    chunks = sliding_uint64(data)
    heads = chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads ^ (lengths.astype(np.uint64) * _HASH_MULTIPLIER))
    long_spans = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_spans] - 1) >> 3
    span_ids, chunk_indices = expand_runs(n_chunks)
    span_ids = long_spans[span_ids]
    byte_offsets = 8 * chunk_indices + 8
    tails = (
        chunks[starts[span_ids] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    salted = mix64(mix64(tails) + byte_offsets.astype(np.uint64) * _HASH_MULTIPLIER)
    hashes[long_spans] = mix64(
        hashes[long_spans] + run_sums(salted, lengths_to_offsets(n_chunks))
    )
    return hashes, heads


class Words(NamedTuple):
    """A tokenised batch of texts; the words of text ``i`` lie between ``offsets[i]`` and ``offsets[i + 1]``."""

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.hashes)
        )

    def grams(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        ngrams = self.hashes.copy()
        for step in range(1, width):
            ngrams *= _HASH_MULTIPLIER
            ngrams[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        return mix64(ngrams)


def split_words(texts: pa.Array, translation: bytes) -> Words:
    """Apply ``translation`` to the texts and split them on spaces. Null texts have no words."""
    data, offsets = concat_text_bytes(texts, translation)
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[::2].copy()
    return Words(
        *hash_spans(data, starts, boundaries[1::2] - starts),
        np.searchsorted(starts, offsets)
    )

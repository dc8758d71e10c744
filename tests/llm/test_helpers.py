import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import text
from foldwise.llm.edit_distance import edit_distance, is_within_edit_distance
from foldwise.llm.exchange import scatter, unpack_column
from foldwise.llm.linking import connected_components
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    reference_connected_components,
    table,
)

TEXT_LISTS = st.lists(st.none() | st.text("aAbé\0 .\n\t", max_size=40), max_size=8)
fast_settings = settings(deadline=None, database=None, max_examples=150)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@fast_settings
@given(TEXT_LISTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(r"[^ \t\n]+", (content or "").replace("A", "a")) for content in texts
    ]
    words = text.split_words(pa.array(texts, pa.string()), text.WHITESPACE_TRANSLATION)
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, words.hashes.tolist())))
        == len(set(all_words))
        == len(set(words.hashes.tolist()))
    )


def test_long_word_hashes_depend_on_suffix_and_chunk_order():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "z" * 50_000,
        "z" * 49_999 + "y",
    ]
    assert (
        len(set(text.split_words(pa.array(words), text.WHITESPACE_TRANSLATION).hashes))
        == 4
    )


def test_batch_slices_cover_all_rows_and_isolate_oversized_text():
    batch_slices = text.iter_batch_slices(
        pa.array(["ab", None, "c" * 99, "d", "e", "f"]), max_bytes=10, max_rows=2
    )
    assert [(batch.start, batch.stop) for batch in batch_slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_scatter_groups_values_by_bucket_and_preserves_order():
    values = np.arange(50, dtype=np.uint64)[::-1]
    packed = pa.table(scatter(values % 3, value=values))
    for i, bucket in enumerate(packed["bucket"].to_pylist()):
        assert (
            unpack_column(packed.slice(i, 1), "value").tolist()
            == values[values % 3 == bucket].tolist()
        )


@fast_settings
@given(st.text("abé", max_size=70), st.text("abé", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


def test_is_within_edit_distance_is_exact_at_threshold():
    for seed in range(40):
        original = generate_text(seed, 25)
        edited = replace_random_words(original, seed, 1 + seed % 6)
        distance = reference_edit_distance(original, edited)
        assert is_within_edit_distance(
            original, edited, distance
        ) and not is_within_edit_distance(original, edited, distance - 1)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1040), 40)
    edges = [*zip(path, path[1:]), *[(2500, 2000 + i) for i in range(300)], (7, 7)]
    edges += [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(35)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(table(spark, edges, "a long, b long")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )

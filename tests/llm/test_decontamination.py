import random
import re

import pyarrow as pa
import pytest

from foldwise.llm import text
from foldwise.llm.decontamination import Contamination, winnow
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(content):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (content or "").encode().lower()))


def brute_force(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, content in items:
        words = tokenize(content)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, content in rows:
        words = tokenize(content)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + width]]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), sorted(matched_positions)


def assert_matches_brute_force(spark, rows, items, window):
    docs = with_conflicting_columns(documents(spark, rows))
    contamination = Contamination(
        docs, with_conflicting_columns(table(spark, items, ITEM_SCHEMA)), window
    )
    report = contamination.report().collect()
    actual = [
        (*row[:4], [pos for start, end in row.spans for pos in range(start, end)])
        for row in report
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, items, window))
    return contamination


@pytest.mark.parametrize("window", [1, 4, 10])
def test_matches_brute_force_with_tied_hashes_and_overlapping_spans(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(120)]
    items = [(i, ", ".join(rng.choices("AB", k=rng.randint(7, 16)))) for i in range(14)]
    assert_matches_brute_force(spark, rows, items, window)


def test_handles_edge_case_rows_short_items_and_match_at_end_of_long_text(spark):
    item_words = generate_text(1, 30).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words)),
        (9, "Straße 7"),
        (3, None),
        (4, "?!"),
        (None, "nameless"),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " ".join(item_words[:9])),
            (4, "-".join(item_words[5:15]).upper().replace("-", "\n-", 2)),
        ],
        *[
            (5, generate_text(2, 150_000) + " " + " ".join(item_words[-10:])),
            (6, "in straße 7."),
            (6, "in straße 7."),
        ],
        *[
            (None, "nameless"),
            (7, " ".join(item_words[:5])),
            (8, " ".join(item_words[5:10])),
        ],
    ]
    clean_df = assert_matches_brute_force(spark, rows, items, 10).clean_documents()
    assert (
        sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 7, 8]
        and "a.b" in clean_df.columns
    )


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "one item")], 10)
    assert_matches_brute_force(spark, [(1, "one document")], [], 10)


def test_winnowing_selects_few_ngrams_but_covers_every_window():
    positions, _ = winnow(
        text.split_words(
            pa.array([generate_text(4, 5000)]), text.PUNCTUATION_TRANSLATION
        ),
        10,
    )
    assert len(positions) < 0.33 * 5000
    assert all(
        any(start <= pos <= start + 5 for pos in positions)
        for start in range(0, 4991, 7)
    )

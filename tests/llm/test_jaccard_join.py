import random
from fractions import Fraction
from itertools import combinations

import pytest

from foldwise.llm import jaccard_join
from foldwise.llm.jaccard_join import JaccardJoin, JaccardSettings
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted,
    reference_connected_components,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, threshold):
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def brute_force(rows, settings):
    shingle_sets = [shingles(text, settings.width) for _, text in rows]
    node_by_set = {
        shingle_set: i for i, shingle_set in enumerate(shingle_sets) if shingle_set
    }
    edges = [
        (node_by_set[a], node_by_set[b])
        for a, b in find_similar_pairs(node_by_set, settings.threshold)
    ]
    labels = reference_connected_components(node_by_set.values(), edges)
    groups = [
        labels[node_by_set[shingle_set]] if shingle_set else -1 - i
        for i, shingle_set in enumerate(shingle_sets)
    ]

    def get_min_doc_id(group):
        return min(
            (
                row[0]
                for row, row_group in zip(rows, groups)
                if row_group == group and row[0] is not None
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, len(shingle_set), get_min_doc_id(group))
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    )


def make_near_duplicates():
    """Generate clusters of near-duplicate documents with similarities above and below the tested thresholds.

    Each variant is an edit of either the original or the previous variant. Half of the clusters share a passage.
    """
    rng, texts = random.Random(5), []
    for cluster in range(14):
        variants = [
            generate_text(cluster, rng.choice([12, 40, 90, 200]))
            + (" " + generate_text(99, 30)) * (cluster % 2)
        ]
        for seed in range(14):
            parent = rng.choice([variants[0], variants[-1]])
            variants.append(
                replace_random_words(parent, 100 * cluster + seed, rng.randint(0, 3))
                + " tail" * rng.randint(0, 2)
            )
        texts += variants
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(
            width=4, threshold=0.85, fragments=3, task_shingles=900, slice_size=3
        ),
        JaccardSettings(width=2, threshold=0.5, fragments=1, slice_size=20),
    ],
)
def test_components_and_pairs_match_brute_force(spark, settings):
    rows = make_near_duplicates()
    join = JaccardJoin(documents(spark, rows), settings)
    assert collect_sorted(join.components()) == brute_force(rows, settings)

    shingles_by_set_id = {
        row.set_id: shingles(rows[row.doc_id][1], settings.width)
        for row in join.membership().collect()
    }
    pairs = [
        (shingles_by_set_id[row.set_a], shingles_by_set_id[row.set_b], row.overlap)
        for row in join.pairs().collect()
    ]
    expected = find_similar_pairs(shingles_by_set_id.values(), settings.threshold)
    assert len(pairs) == len(expected) and {
        frozenset(pair[:2]) for pair in pairs
    } == set(map(frozenset, expected))
    assert all(overlap == len(a & b) for a, b, overlap in pairs)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = generate_text(1, 120_000)
    words = [f"w{i}" for i in range(23)]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "One two"),
            (5, "one\tTWO "),
            (6, "two one"),
            (7, "É"),
            (8, "é"),
        ],
        *[
            (9, long_text),
            (10, replace_random_words(long_text, 1, 500)),
            (11, long_text[: len(long_text) // 2]),
            (12, "again"),
            (12, "again"),
        ],
        *[
            (None, "one two"),
            (None, "alone"),
            (13, " ".join(words)),
            (14, " ".join(words[:20])),
            (15, " ".join(words[4:])),
        ],
    ]
    settings = JaccardSettings(width=4, threshold=0.85)
    docs = with_conflicting_columns(documents(spark, rows))
    join = JaccardJoin(docs, settings)
    actual = collect_sorted(join.components())
    assert actual == brute_force(rows, settings) and {(14, 17, 13), (15, 16, 15)} < set(
        actual
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df.select("doc_id")) == sort_rows(
        [doc_id] for doc_id in (1, 2, 3, 4, 6, 7, 8, 9, 11, 12, None, 13, 15)
    )


def test_candidate_pair_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_candidates = jaccard_join._candidates

    def candidates_spy(*args):
        pairs = original_candidates(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_candidates", candidates_spy)
    base_text = generate_text(3, 200)
    docs = documents(
        spark, [(i, replace_random_words(base_text, i, 1)) for i in range(1500)]
    )
    assert {row.component_id for row in JaccardJoin(docs).components().collect()} == {0}
    assert sum(pair_counts) < 5 * 1500


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []
    with pytest.raises(ValueError):
        JaccardSettings(threshold=0)

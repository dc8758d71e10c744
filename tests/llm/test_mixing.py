import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from foldwise.llm import mixing
from foldwise.llm.rows import uniform
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted,
    uses_python_workers,
    table,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, source string, words long, quality double"


def reference_targets(sizes, weights, total, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        remaining, total_weight = total - sum(targets.values()), sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if remaining * weights[source] / total_weight > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: remaining * weights[source] / total_weight
                for source in uncapped
            }
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def build_mixture(docs, weights, **settings):
    return mixing.Mixture(docs, weights, F.col("words"), F.col("quality"), **settings)


def test_capped_targets_match_iterative_redistribution():
    rng = random.Random(0)
    for _ in range(200):
        sizes, weights = (
            {source: rng.randint(min_value, 9) for source in "abcde"}
            for min_value in (0, 1)
        )
        total = Fraction(rng.randint(0, 90))
        assert mixing.compute_capped_targets(
            sizes, weights, total, Fraction(2)
        ) == reference_targets(sizes, weights, total, 2)


def test_cyclic_weights_follow_code_point_order_with_nulls_last():
    assert mixing.cyclic_weights(5, 2, 1)([None, "a", "é", "Z"]) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        None: 5,
    }


def test_sampling_matches_per_source_sort_regardless_of_partitioning(spark):
    rng = random.Random(1)
    weights = {"hot": 3, "small": 9, None: 1}
    sources = rng.choices(list(weights), [6, 1, 3], k=1500)
    docs = table(
        spark,
        [
            (i, source, rng.randint(0, 99), rng.uniform(0.1, 1))
            for i, source in enumerate(sources)
        ],
        DOCS_SCHEMA,
    )
    rows = docs.withColumn("u", uniform(F.col("doc_id"), F.lit(0))).collect()
    sizes = {
        source: sum(row.words for row in rows if row.source == source)
        for source in weights
    }
    expected = {}
    for source, target in reference_targets(
        sizes, weights, Fraction(6, 5) * sum(sizes.values()), 2
    ).items():
        epochs, remaining = divmod(target, sizes[source])
        for row in sorted(
            (row for row in rows if row.source == source),
            key=lambda row: -math.log(row.u) / row.quality,
        ):
            expected[row.doc_id] = (
                sizes[source],
                float(target),
                epochs + (row.words / 2 <= remaining > 0),
            )
            remaining -= row.words
    for input_df in (docs, docs.repartition(7)):
        decisions_df = build_mixture(
            input_df, weights, budget=1.2, max_epochs=2
        ).decisions()
        assert {
            row.doc_id: (row.source_size, row.target, row.copies)
            for row in decisions_df.collect()
        } == expected
    assert not uses_python_workers(decisions_df) and {
        copies for *_, copies in expected.values()
    } == {0, 1, 2}


def test_samples_documents_in_proportion_to_quality(spark):
    docs = table(
        spark, [(i, "only", 1, 1.0 + 3 * (i % 2)) for i in range(20_000)], DOCS_SCHEMA
    )
    counts_by_quality = Counter(
        row.quality
        for row in build_mixture(docs, {"only": 1}, budget=0.05).documents().collect()
    )
    assert counts_by_quality.total() == 1000 and counts_by_quality[
        4.0
    ] / counts_by_quality[1.0] == pytest.approx(3.9, rel=0.2)


def test_handles_edge_case_sizes_qualities_and_sources(spark):
    rows = [
        (1, "a", 4, None),
        (2, "a", 4, math.nan),
        (3, "a", 4, -1.0),
        (4, "a", 4, math.inf),
        (None, "a", None, 1.0),
    ]
    rows += [
        (5, "hollow", 0, 1.0),
        (6, "unweighted", 4, 1.0),
        (7, "twice", 2, 1.0),
        (7, "twice", 2, 1.0),
    ]
    decisions = (
        build_mixture(
            table(spark, rows, DOCS_SCHEMA),
            {"a": 4, "hollow": 1, "twice": 1},
            budget=0.625,
        )
        .decisions()
        .collect()
    )
    assert [row.copies for row in decisions if row.doc_id] == [1, 1, 0, 1, 0, 0, 1, 1]


def test_upsampling_repeats_full_rows_including_edge_case_texts(spark):
    rows = [(1, None), (2, ""), (3, generate_text(1, 100_000)), (4, "a\x0bb\xa0c 1+1")]
    docs = with_conflicting_columns(documents(spark, rows))
    size = mixing.word_count(F.col("text"))
    quality = mixing.prose_quality(F.col("text"))
    assert collect_sorted(docs.select("doc_id", size)) == [
        (1, 0),
        (2, 0),
        (3, 100_000),
        (4, 3),
    ]
    mixed_df = mixing.Mixture(
        docs, mixing.cyclic_weights(1), size, quality, budget=9, max_epochs=2
    ).documents()
    assert mixed_df.columns == docs.columns and collect_sorted(
        mixed_df
    ) == collect_sorted(docs.union(docs))


def test_handles_empty_table_and_rejects_too_many_sources(spark, monkeypatch):
    assert (
        build_mixture(table(spark, [], DOCS_SCHEMA), mixing.cyclic_weights(1))
        .decisions()
        .collect()
        == []
    )
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        build_mixture(
            table(spark, [(1, "a", 1), (2, "b", 1)], DOCS_SCHEMA),
            mixing.cyclic_weights(1),
        )

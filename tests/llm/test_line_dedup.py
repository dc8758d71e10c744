import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import edit_join, simhash, text
from foldwise.llm.edit_distance import edit_distance
from foldwise.llm.line_dedup import LineSettings, dedup_lines
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted,
    reference_connected_components,
    table,
    with_conflicting_columns,
)


def normal(line):
    return " ".join(re.findall(r"[a-z0-9\x80-\U0010ffff]+", line.lower()))


def reference_simhash(line, ngram_size):
    data = line.encode() + b" "
    ngrams = np.array(
        [
            int.from_bytes(data[start : start + ngram_size], "little")
            for start in range(len(data))
        ],
        np.uint64,
    )
    hashes = text.mix64(np.unique(simhash.hash_ngrams(ngrams)))
    majority_bits = ((hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1).mean(
        axis=0
    ) > 0.5
    return int.from_bytes(np.packbits(majority_bits.reshape(8, 8).T), "little")


def brute_force(rows, settings):
    lines = dict.fromkeys(
        filter(
            None, (normal(line) for _, content in rows for line in content.split("\n"))
        )
    )
    fingerprints = {line: reference_simhash(line, settings.gram) for line in lines}
    masks = simhash.pigeonhole_masks(settings.radius)[1].ravel().tolist()

    def is_candidate(diff_bits):
        shares_bucket = any(not diff_bits & mask for mask in masks)
        return diff_bits.bit_count() <= (
            settings.max_distance if shares_bucket else settings.radius
        )

    candidate_pairs = [
        (a, b)
        for a, b in combinations(lines, 2)
        if settings.exhaustive or is_candidate(fingerprints[a] ^ fingerprints[b])
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 1 - edit_distance(a, b) / max(len(a), len(b)) >= settings.similarity - 1e-12
    ]
    component_by_line = reference_connected_components(lines, edges)
    seen_components = set()
    for doc_id, content in sorted(rows):
        retained_lines = []
        for line in content.split("\n"):
            if (
                not normal(line)
                or component_by_line[normal(line)] not in seen_components
            ):
                retained_lines.append(line)
                seen_components.add(component_by_line.get(normal(line)))
        yield doc_id, "\n".join(retained_lines), content.count("\n") + 1, content.count(
            "\n"
        ) + 1 - len(retained_lines)


def add_typos(line, rng, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(line))
        line = line[:pos] + rng.choice(["", "q", "é", "zz"]) + line[pos + 1 :]
    return line


def deduplicated(docs, settings=LineSettings()):
    return collect_sorted(
        dedup_lines(docs, settings).select("doc_id", "text", "n_lines", "n_removed")
    )


@pytest.mark.parametrize(
    "settings",
    [
        LineSettings(),
        LineSettings(similarity=0.99, radius=6, task_fingerprints=40, slice_size=3),
        LineSettings(exhaustive=False),
        LineSettings(
            similarity=0.99,
            radius=6,
            task_fingerprints=40,
            slice_size=3,
            exhaustive=False,
        ),
    ],
)
def test_dedup_lines_matches_brute_force(spark, settings):
    rng, lines = random.Random(2), [generate_text(seed, 50) for seed in range(8)]
    for _ in range(220):
        lines.append(add_typos(rng.choice(lines), rng, rng.randint(0, 3)))
    lines += ["", "---", lines[0].upper(), f"  {lines[1]}!"] * 3
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i::40])) for i in range(40)]
    actual = deduplicated(documents(spark, rows), settings)
    assert actual == sort_rows(brute_force(rows, settings))
    assert (
        sum(row[3] for row in actual) > len(lines) - len(set(map(normal, lines))) + 30
    )


def test_removes_lines_with_replaced_words_by_edit_similarity_alone(spark):
    # The lines and their corrupted copies are synthetic test data.
    lines = [generate_text(seed, 2 + seed % 24) for seed in range(60)]
    copies = [
        replace_random_words(line, seed, 1 + seed % 2)
        for seed, line in enumerate(lines)
    ]
    rows = [(1, "\n".join([*lines, "žluťouk"])), (2, "\n".join([*copies, "žlu😀ouk"]))]
    actual = deduplicated(documents(spark, rows))
    assert actual == sort_rows(brute_force(rows, LineSettings())) and actual[1][3] > 20


@pytest.mark.parametrize("similarity", [0, 0.5, 0.7, 0.85, 0.95, 1])
@pytest.mark.parametrize("crowded", [20, 1 << 22])
def test_segment_filter_preserves_components_near_threshold(
    similarity, crowded, monkeypatch
):
    monkeypatch.setattr(edit_join, "_CROWDED", crowded)
    monkeypatch.setattr(edit_join, "_AT_ONCE", 100)
    # The strings and their corrupted copies are synthetic test data.
    rng = random.Random(5)
    for seed in range(60):
        line = generate_text(seed, 1 + seed % 40) + "é"
        max_edits = min(int((1 - similarity) * len(line)) + 1, len(line) - 1)
        strings = sorted(
            {
                line,
                *(
                    add_typos(line, rng, rng.randint(max_edits // 2, max_edits))
                    for _ in range(5)
                ),
            }
        )
        common_fields = {"own": 0, "low": 0, "high": 0}
        tile = [
            common_fields | {"group": i, "text": string, "length": len(string)}
            for i, string in enumerate(strings)
        ]
        expected = [
            (i, j)
            for (i, a), (j, b) in combinations(enumerate(strings), 2)
            if 1 - edit_distance(a, b) / max(len(a), len(b)) >= similarity - 1e-12
        ]
        actual = list(
            edit_join._find_spanning_links(pa.Table.from_pylist(tile), similarity)
        )
        assert reference_connected_components(
            range(len(tile)), actual
        ) == reference_connected_components(range(len(tile)), expected)


def test_finds_links_across_slices_without_shuffling_a_copy_per_tile(spark, capsys):
    # The lines and their corrupted copies are synthetic test data.
    rng, lines = random.Random(6), [
        generate_text(seed, 6 + seed % 5) for seed in range(40)
    ]
    lines = sorted(
        {*lines, *(add_typos(line, rng, rng.randint(1, 9)) for line in lines * 2)}
    )
    strings_df = table(spark, [*enumerate(lines)] * 2, "group long, text string")
    links_df = edit_join.find_similar_links(
        strings_df,
        strings_df.distinct().selectExpr("length(text) AS length"),
        0.85,
        500,
    )
    links_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if 1 - edit_distance(a, b) / max(len(a), len(b)) >= 0.85 - 1e-12
    ]
    nodes = range(len(lines))
    actual = [tuple(link) for link in links_df.collect()]
    assert len(expected) > 40 and reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, expected)


def test_slices_are_compressed_and_each_tile_has_its_own_partition(spark):
    lines = sorted({generate_text(seed, 20 + seed % 9) for seed in range(2000)})
    strings_df = table(spark, [*enumerate(lines)] * 2, "group long, text string")
    n_characters = sum(map(len, lines))
    lengths_df = strings_df.distinct().selectExpr("length(text) AS length")
    slices = [
        row.strings
        for row in edit_join._slices(strings_df, lengths_df, n_characters).collect()
    ]
    deserialized_rows = [
        row
        for payload in slices
        for row in edit_join._deserialize_slice(pa.py_buffer(payload)).to_pylist()
    ]
    assert sorted((row["group"], row["text"]) for row in deserialized_rows) == list(
        enumerate(lines)
    )
    assert sum(map(len, slices)) < 0.8 * n_characters
    assert (
        edit_join.find_similar_links(
            strings_df, lengths_df, 0.85, n_characters
        ).rdd.getNumPartitions()
        == len(slices) ** 2
    )


def _strings_to_tile(strings):
    common_fields = {"own": 0, "low": 0, "high": 0}
    rows = [
        common_fields | {"group": i, "text": string, "length": len(string)}
        for i, string in enumerate(strings)
    ]
    return pa.Table.from_pylist(rows)


def test_batched_tile_indexing_reduces_peak_memory_and_preserves_components(
    monkeypatch,
):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(7)
    lines = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(300, 340)))
        for _ in range(1500)
    ]
    tile = _strings_to_tile(
        [*lines, *(add_typos(line, rng, rng.randint(1, 22)) for line in lines[:50])]
    )
    nodes, peak_bytes = range(len(tile)), []
    monkeypatch.setattr(edit_join, "_AT_ONCE", 1 << 13)
    for index_batch_size in (50_000, 1 << 22):
        monkeypatch.setattr(edit_join, "_INDEXED_AT_ONCE", index_batch_size)
        tracemalloc.start()
        actual = list(edit_join._find_spanning_links(tile, 0.85))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert reference_connected_components(
            nodes, actual
        ) == reference_connected_components(nodes, [(i, 1500 + i) for i in range(50)])
    assert peak_bytes[0] < peak_bytes[1] / 2


def test_removes_most_copies_with_a_typo_and_keeps_all_originals(spark):
    rng = random.Random(4)
    lines = [generate_text(seed, 60) for seed in range(300)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(add_typos(line, rng, 1) for line in lines)),
    ]
    originals, copies = deduplicated(documents(spark, rows))
    assert originals[3] == 0 and copies[3] > 0.7 * len(lines)


def test_handles_edge_case_rows_and_very_long_line(spark):
    long_line = generate_text(1, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a b\r\n\n\nA, b\nc"),
        (4, "c\nd"),
        (4, "c\nd"),
        (None, "e"),
        (5, "e"),
    ]
    rows += [
        (6, long_line),
        (7, "f\n" + add_typos(long_line, random.Random(1), 20)),
        (8, "\n".join(["g"] * 20_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "a b\r\n\n\nc", 5, 1),
        (4, "d", 2, 1),
        (4, "d", 2, 1),
    ]
    expected += [
        (None, "e", 1, 0),
        (5, "", 1, 1),
        (6, long_line, 1, 0),
        (7, "f", 2, 1),
        (8, "g", 20_000, 19_999),
    ]
    assert deduplicated(docs) == sort_rows(expected)


def test_preserves_columns_of_empty_table(spark):
    docs = with_conflicting_columns(documents(spark, []))
    result = dedup_lines(docs)
    assert result.collect() == [] and result.columns == [*docs.columns, "n_removed"]


def test_similar_fingerprints_share_a_bucket_with_split_cells_and_oversized_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "_CROWDED", 12)
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(63) for _ in range(150)]
    fingerprints += [
        fingerprints[i % 3] ^ sum(1 << bit for bit in rng.sample(range(63), i % 4))
        for i in range(200)
    ]
    fingerprints_df = table(
        spark, enumerate(fingerprints), "node long, fingerprint long"
    )
    buckets = {}
    for row in simhash.build_candidate_buckets(
        fingerprints_df, 3, 3, task_fingerprints=30
    ).collect():
        buckets.setdefault(row.fingerprint, set()).add(row.bucket)
    assert all(
        buckets[a] & buckets[b]
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 3
    )
    assert not buckets.keys() & fingerprints[3:150]

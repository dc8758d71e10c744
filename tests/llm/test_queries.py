import os
import zlib

import pytest

import corpus_pipeline
from foldwise.llm import queries, queries_sql
from foldwise.session import materialize_to_storage
from foldwise.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    collect_sorted,
    table,
    with_conflicting_columns,
)
from tests.tables import assert_matches_sql

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.best_matches: queries_sql.BEST_MATCHES,
}


@pytest.fixture(scope="module")
def corpus_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.01")


def join_query_with_table(spark, corpus_dir, query, table_name):
    return (
        query(spark, corpus_dir)
        .toPandas()
        .merge(read_table(spark, corpus_dir, table_name).toPandas())
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), SQL_BY_QUERY[query], corpus_dir)


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    rows = join_query_with_table(spark, corpus_dir, queries.languages, "documents")
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[
        rows.held_out
    ].mean() >= 0.98 and rows.score.between(0, 1).all()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, corpus_dir
):
    rows = join_query_with_table(
        spark, corpus_dir, queries.toxicity_scores, "labels"
    ).query("held_out")
    assert (
        rows.predicted[rows.toxic == 1].mean() >= 0.8
        and rows.predicted[rows.toxic == 0].mean() <= 0.02
    )


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, corpus_dir):
    rows = join_query_with_table(spark, corpus_dir, queries.source_mix, "documents")
    assert list(rows["size"]) == [
        len(content.encode().split()) for content in rows.text
    ]
    source_stats = rows.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert (
        source_stats.target.sum() == pytest.approx(1.5 * rows["size"].sum())
        and (rows.taken <= 2 * rows["size"]).all()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_shard_layout_has_correct_checksums_and_balanced_sizes(spark, corpus_dir):
    rows = join_query_with_table(spark, corpus_dir, queries.shard_layout, "documents")
    assert list(rows.text_crc32) == [
        zlib.crc32(content.encode()) for content in rows.text
    ]
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and (shard_sizes - shard_sizes.mean()).abs().max() <= rows["size"].max()
    )


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_text = generate_text(777, 20)
    rows = [(i, generate_text(i, 150), "xx", "abc"[i % 3]) for i in range(90)]
    # The toxic documents are synthetic test data.
    rows += [(i, generate_text(i, 80) + " idiot loser scum") for i in range(100, 130)]
    rows += [
        (200, rows[1][1]),
        (201, replace_random_words(rows[2][1], 1, 1)),
        rows[3],
        (300, f"{generate_text(300, 90)} {benchmark_text}"),
    ]
    rows += [
        (400, None),
        (401, ""),
        (None, generate_text(402, 9)),
        (403, generate_text(403, 60_000)),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [(i, int(i >= 100)) for i in range(60, 120)],
        [(1, benchmark_text)],
    )

    docs, ids_by_stage = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs, input_columns = (
            materialize_to_storage(stage(spark, docs, data_dir)),
            docs.columns,
        )
        assert docs.columns == input_columns
        ids_by_stage[name] = sorted(
            -1 if doc_id is None else doc_id
            for (doc_id,) in docs.select("doc_id").collect()
        )
    assert ids_by_stage["toxicity"] == sorted(
        [-1, *range(90), 3, 200, 201, 300, 400, 401, 403]
    )
    assert ids_by_stage["near_duplicates"] == [-1, *range(90), 300, 400, 401, 403]
    assert ids_by_stage["decontamination"] == [-1, *range(90), 400, 401, 403]
    assert (
        max(map(ids_by_stage["mixing"].count, ids_by_stage["mixing"])) == 2
        and ids_by_stage["sharding"] == ids_by_stage["mixing"]
    )
    assert collect_sorted(corpus_pipeline.run(spark, data_dir)) == collect_sorted(docs)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )

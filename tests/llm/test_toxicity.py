"""The abusive words and sentences in this module are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldwise.llm import text
from foldwise.llm.toxicity.classifier import ToxicitySettings, fit_toxicity_model
from foldwise.llm.toxicity.label_model import fit_label_model
from foldwise.llm.toxicity.mining import mine_lexicons
from foldwise.llm.toxicity.voters import Lexicon, VoterEnsemble, standard_voters
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, toxic int"
KNOWN_TOXIC_WORDS = [
    "idiot",
    "loser",
    "pathetic",
    "scum",
    "moron",
    "clown",
    "worthless",
    "trash",
]
UNKNOWN_TOXIC_WORDS = [f"grzb{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyz"]


def make_corpus(seeds, *vocabularies):
    """Yield (doc_id, text) rows. Seeds divisible by five are toxic and get three words from each vocabulary."""
    for seed in seeds:
        toxic_words = [
            word
            for words in vocabularies
            for word in random.Random(seed).sample(words, 3)
            if seed % 5 == 0
        ]
        yield seed, " ".join([generate_text(seed, 30 + seed % 90), *toxic_words])


def scores(spark, model, rows):
    return [
        score
        for (score,) in documents(spark, rows)
        .select(model.score(F.col("text")))
        .collect()
    ]


def accuracy(spark, model, *vocabularies):
    seeds = range(5000, 5200)
    doc_scores = scores(spark, model, make_corpus(seeds, *vocabularies))
    return np.mean(
        [(score >= 0.3) == (seed % 5 == 0) for seed, score in zip(seeds, doc_scores)]
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "nameless"),
        (9001, None),
        (9002, ""),
        *make_corpus([1] * 50),
    ]
    edge_case_labels = [(None, 1), (9001, None), (9002, 7), (9999, 1), (0, 0), (0, 1)]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*make_corpus(range(800), UNKNOWN_TOXIC_WORDS), *edge_case_rows]
        )
    )
    labels_df = with_conflicting_columns(
        table(
            spark,
            [*[(i, int(i % 5 == 0)) for i in range(150)], *edge_case_labels],
            LABELS_SCHEMA,
        )
    )
    return fit_toxicity_model(
        docs_df, labels_df, settings=ToxicitySettings(mining_rows=80, training_rows=300)
    )


def test_learns_out_of_lexicon_words_from_few_labels(spark, model):
    assert accuracy(spark, model, UNKNOWN_TOXIC_WORDS) >= 0.99


def test_fits_from_voters_without_labels(spark):
    unlabelled_model = fit_toxicity_model(
        documents(spark, make_corpus(range(800), KNOWN_TOXIC_WORDS)),
        table(spark, [], LABELS_SCHEMA),
    )
    assert accuracy(spark, unlabelled_model, KNOWN_TOXIC_WORDS) >= 0.99
    assert unlabelled_model.label_model.prior == pytest.approx(0.2, abs=0.02)


def test_handles_edge_case_texts_and_toxic_suffix_in_long_text(spark, model):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text + " grzba"),
        (4, " ".join([long_text, *UNKNOWN_TOXIC_WORDS * 100])),
        (None, "kalo"),
        (None, "kalo"),
    ]
    doc_scores = scores(spark, model, rows)
    assert doc_scores[0] == doc_scores[1] and [
        score >= 0.3 for score in doc_scores
    ] == [False, False, False, True, False, False]
    docs_df = with_conflicting_columns(documents(spark, rows))
    clean_df = model.clean_documents(docs_df, 0.3)
    assert clean_df.columns == docs_df.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [1, 2, 3, None, None]


def test_detects_toxic_passage_at_any_position_in_long_text(spark, model):
    words = generate_text(1, 20_000).split()
    rows = [
        (
            offset,
            " ".join([*words[:offset], *UNKNOWN_TOXIC_WORDS[:12], *words[offset:]]),
        )
        for offset in (0, 9_995, 20_000)
    ]
    assert min(scores(spark, model, rows)) >= 0.3


def test_voters_use_densest_window_and_flag_single_threat():
    ensemble = VoterEnsemble(standard_voters())
    long_text = generate_text(1, 5_000)
    passages = [
        f"idiot {generate_text(2, 398)} moron",
        f"idiot {generate_text(2, 399)} moron",
        "é I will hurt you",
    ]
    passages += [
        f"shut up {generate_text(2, 397)} get lost",
        f"shut up {generate_text(2, 398)} get lost",
    ]
    texts = pa.array(
        [None, *[f"{long_text} {passage} {long_text}" for passage in passages]]
    )
    words = text.split_words(texts, text.PUNCTUATION_TRANSLATION)
    votes = ensemble.votes(ensemble.hits(texts, words), np.diff(words.offsets))
    triggered_voters = [
        [voter.name for voter, vote in zip(ensemble.voters, row) if vote]
        for row in votes
    ]
    assert triggered_voters == [[], ["stupidity"], [], ["threat"], ["dismissal"], []]


def test_mines_lexicons_from_passage_in_long_text(spark):
    rows = [
        (generate_text(1, 3_000) + " grzba grzba" * label, float(label), 1.0)
        for label in [0, 1] * 5
    ]
    assert mine_lexicons(
        table(spark, rows, "text string, label double, weight double"), 100
    )


def test_empty_tables(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        scores(spark, empty_model, []) == []
        and scores(spark, empty_model, [(1, "kalo")])[0] < 0.1
    )


def test_label_model_recovers_accuracies_without_double_counting_duplicate_voter():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.15
    recalls = np.array([0.8, 0.6, 0.7, 0.5, 0.6])
    false_positive_rates = np.array([0.02, 0.05, 0.01, 0.03, 0.1])
    votes = rng.random((len(is_toxic), 5)) < np.where(
        is_toxic[:, None], recalls, false_positive_rates
    )
    vote_patterns, counts = np.unique(
        np.column_stack([votes, votes[:, 4]]), axis=0, return_counts=True
    )
    fitted = fit_label_model(
        vote_patterns, np.full(len(counts), np.nan), counts, iterations=500
    )
    assert fitted.prior == pytest.approx(0.15, abs=0.02)
    assert fitted.accuracies[:5] == pytest.approx(
        (votes == is_toxic[:, None]).mean(axis=0), abs=0.02
    )
    assert fitted.parents[5] == 4 or fitted.parents[4] == 5
    assert fitted.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 1, 0, 0, 0]], bool)
    ).round().tolist() == [0, 1]


def test_voters_count_words_stems_and_patterns():
    ensemble = VoterEnsemble(standard_voters())
    texts = pa.array(
        ["You are an IDIOT, idiots! Shut up.", None, "scummy trashcan f**k"]
    )
    hits = ensemble.hits(texts, text.split_words(texts, text.PUNCTUATION_TRANSLATION))
    hits_by_voter = [
        {voter.name: n for voter, n in zip(ensemble.voters, row) if n} for row in hits
    ]
    assert hits_by_voter == [
        {"stupidity": 2, "direct_insult": 1, "dismissal": 1},
        {},
        {"masked_word": 1},
    ]
    with pytest.raises(ValueError):
        Lexicon.of("phrases", ["two words"])

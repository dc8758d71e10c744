import numpy as np
import pytest

from foldwise.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    spherical_k_means,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

# Synthetic languages. The first is written in two scripts, so it needs more than one centroid.
LANGUAGE_SYLLABLES = [
    ("aa", ("ka", "lo", "mi", "ru")),
    ("aa", ("да", "ло", "ми", "ру")),
    ("bb", ("sch", "ung", "ei", "ü")),
    ("cc", ("eau", "oi", "é", "qu")),
]


def make_labelled_texts(seeds):
    return [
        (
            seed,
            generate_text(seed, 40, LANGUAGE_SYLLABLES[seed % 4][1]),
            LANGUAGE_SYLLABLES[seed % 4][0],
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    mislabelled_rows = [
        (None, content, "cc")
        for _, content, lang in make_labelled_texts(range(400, 440))
        if lang == "bb"
    ]
    invalid_rows = [(None, None, "zz"), (None, "123", "zz"), (None, "word", None)]
    rows = [
        *make_labelled_texts(range(200)),
        *make_labelled_texts([3] * 100),
        *mislabelled_rows,
        *invalid_rows,
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows)),
        LanguageSettings(sample_per_language=40),
    )


def test_identifies_unseen_texts_despite_label_noise(spark, model):
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("aa") > 1
    )
    predictions = model.identify(
        documents(spark, make_labelled_texts(range(1000, 1200)))
    ).collect()
    assert [
        row[2:]
        for row in predictions
        if row.lang_pred != row.lang or row.score <= 0.8 or row.rejected
    ] == []


def test_rejects_unknown_language(spark, model):
    (row,) = model.identify(
        documents(spark, [(1, generate_text(1, 40, ("θα", "ψω", "ξε")))])
    ).collect()
    assert row.rejected and row.lang_pred in model.languages and row.score < 0.2


def test_handles_edge_case_texts_and_long_prefix_in_another_language(spark, model):
    mixed_text = (
        generate_text(1, 3000, LANGUAGE_SYLLABLES[2][1])
        + " "
        + generate_text(2, 200_000, LANGUAGE_SYLLABLES[3][1])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 €?"),
        (4, "SCHÜ"),
        (4, "SCHÜ"),
        (None, mixed_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions_df = model.identify(docs)
    predictions = predictions_df.collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "bb",
        "bb",
        "cc",
    ]
    assert (
        all(row.score == 0 and row.rejected for row in predictions[:3])
        and predictions[3] == predictions[4]
    )
    assert collect_sorted(model.identify(docs.repartition(5))) == collect_sorted(
        predictions_df
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert empty_model.identify(documents(spark, [(1, "kalo")])).first()[-3:] == (
        "und",
        0,
        True,
    )
    assert model.identify(documents(spark, [])).collect() == []


def test_spherical_k_means_finds_orthogonal_centroids():
    vectors = np.array([[1, 0], [1, 0], [1, 0], [0, 1], [0, 1]], np.float32)
    assert sorted(spherical_k_means(vectors, 2, 5).tolist()) == [[0, 1], [1, 0]]

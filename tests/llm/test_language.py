import zlib

import numpy as np
import pytest

from evenkeel.llm import queries
from evenkeel.llm.language import (
    LanguageModel,
    build_codewords,
    loss_weighted_distances,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, edge_case_rows, prose, read_parquet_rows

# Syllables for each synthetic test language.
LANGUAGES = {
    "aa": "ka lo mi ne su",
    "bb": "sch ung ei ber tz",
    "cc": "eau oi ré que ç",
    "dd": "при вет ми ро да",
    "ee": "中 文 字 语 言",
    "ff": "th ing wh ed ly",
    "gg": "ción ñ os ll rr",
}


def labelled_rows(first_seed, rows_per_language, n_words):
    langs = list(LANGUAGES) * rows_per_language
    seeded_langs = enumerate(langs, start=first_seed)
    return [
        (seed, prose(seed, n_words, LANGUAGES[lang]), lang)
        for seed, lang in seeded_langs
    ]


def predictions(model, docs, **options):
    return docs.select("lang", model.predict(**options).alias("found")).select(
        "lang", "found.*"
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(spark, [*labelled_rows(0, 30, 40), *edge_case_rows()]), 140
    )


@pytest.mark.parametrize(
    ("n_classes", "corrected_bits"), [(2, 0), (4, 1), (6, 7), (100, 8)]
)
def test_decodes_codewords_despite_bit_errors(n_classes, corrected_bits):
    codewords = build_codewords(n_classes)
    margins = 3.0 * codewords
    margins[:, :corrected_bits] *= -1
    distances = loss_weighted_distances(margins, codewords, np.ones(codewords.shape))
    assert distances.argmin(axis=1).tolist() == list(range(n_classes))


def test_unreliable_classifier_is_downweighted():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([1.0, -2.0])
    assert (
        loss_weighted_distances(margins, codewords, np.array([[0.5, 0.5]] * 2)).argmin()
        == 1
    )
    assert (
        loss_weighted_distances(margins, codewords, np.array([[0.9, 0.1]] * 2)).argmin()
        == 0
    )


def test_identifies_language_of_unseen_uppercase_text(spark, model):
    rows = [(n, text.upper(), lang) for n, text, lang in labelled_rows(1000, 10, 6)]
    actual = predictions(model, documents(spark, rows)).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 and row.accepted for row in actual
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{prose(0, 5000, LANGUAGES['aa'])} {prose(1, 100_000, LANGUAGES['bb'])}"
    assert predictions(model, documents(spark, [(1, text)])).first().lang_pred == "bb"


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, edge_case_rows())
    for text, prediction in docs.select("text", model.predict()).collect():
        if any(character.isalpha() for character in text or ""):
            assert prediction.lang_pred in LANGUAGES and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0, False, False)


def test_two_labels_for_same_language_are_ambiguous(spark):
    rows = [(n, prose(n // 2, 30), "xy"[n % 2]) for n in range(200)]
    rows += [(n, prose(n, 30, LANGUAGES["dd"]), "z") for n in range(200, 300)]
    docs = documents(spark, rows)
    actual = predictions(LanguageModel.fit(docs), docs, min_lead=0.8).collect()
    assert all(row.ambiguous == (row.lang != "z") != row.accepted for row in actual)


def test_model_is_independent_of_row_order_and_partitioning(splitting, model):
    rows = [*labelled_rows(0, 30, 40), *edge_case_rows()][::-1]
    refitted = LanguageModel.fit(documents(splitting, rows, partitions=5), 140)
    assert np.array_equal(refitted.weights.value, model.weights.value)
    assert (
        np.array_equal(refitted.trust, model.trust)
        and refitted.sharpness == model.sharpness
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0)),
        ([(1, "123", "aa")], ("und", 0.0)),
        ([(1, "kalo", "aa")], ("aa", 1.0)),
    ],
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    actual = predictions(
        LanguageModel.fit(documents(spark, rows)), documents(spark, [(1, "word")])
    )
    assert_same_rows(actual, [(None, *expected, False, True)])


def test_held_out_accuracy_on_sample_corpus(spark, medium_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(medium_tables, "documents")
    }
    actual = queries.document_languages(spark, medium_tables)
    rows = collect_rows(actual.select("doc_id", "held_out", "lang_pred", "accepted"))
    assert {n: held_out for n, held_out, *_ in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean([labels[n] == lang for n, held_out, lang, _ in rows if held_out])
        >= 0.99
    )
    assert np.mean([accepted for *_, accepted in rows]) >= 0.995

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.llm import jobs
from formcast.llm.language_id import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import make_corpus, random_text
from tests.support import assert_rows_equal, collect_rows, sample_data_dir

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages, each defined by its syllables.
LANGUAGES = {
    "soft": ("la", "me", "ni", "so", "lu", "é"),
    "hard": ("krz", "tsch", "ok", "pf", "ug", "rr"),
    "cyrillic": ("да", "не", "жи", "ро"),
    "han": tuple("山川日月水火"),
    "devanagari": ("कि", "मा", "नु", "रे"),
}


def make_labelled_rows():
    rng = random.Random(1)
    return [
        (doc_id, random_text(rng, 60, LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate([*LANGUAGES] * 8)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "soft"),
        (90, "12 34", "numbers"),
        (91, "lame", None),
        (92, "", "hard"),
    ]
    return fit_language_model(
        make_corpus(spark, make_labelled_rows() + edge_cases, LABELLED_SCHEMA)
    )


def identify(spark, model, texts):
    return (
        identify_languages(make_corpus(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("penalty", [0, 2, 5])
def test_viterbi_finds_highest_scoring_path(penalty):
    offsets = np.cumsum([0, 0, 6, 1, 5, 0, 6, 2, 0])
    scores = (
        np.random.default_rng(3).integers(-6, 1, (3, offsets[-1])).astype(np.float32)
    )
    labels = viterbi_decode(scores, offsets, penalty)
    for start, end in itertools.pairwise(offsets):
        path_scores = {
            path: scores[list(path), range(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in itertools.product(range(3), repeat=end - start)
        }
        assert path_scores[tuple(labels[start:end])] == max(path_scores.values())


def test_segments_mixed_text_into_language_spans(spark, model):
    rng = random.Random(2)
    segment_specs = [
        ("soft", 40),
        ("hard", 15),
        ("cyrillic", 1),
        ("devanagari", 3),
        ("soft", 20),
    ]
    segments = [
        (random_text(rng, n_words, LANGUAGES[lang]), lang)
        for lang, n_words in segment_specs
    ]
    text = "😀 " + ", ".join(segment for segment, _ in segments) + "山川."
    (prediction,) = identify(spark, model, [text])
    assert [(text[span.start : span.end], span.lang) for span in prediction.spans] == [
        *segments,
        ("山川", "han"),
    ]
    assert prediction.lang_pred == "soft" and 0.5 < prediction.score < 0.9


def test_single_foreign_word_in_same_script_does_not_split_span(spark, model):
    (prediction,) = identify(spark, model, ["LAME SONI ok LUÉ MELA"])
    assert [span.lang for span in prediction.spans] == ["soft"]


def test_handles_edge_case_texts(spark, model):
    assert model.languages == sorted(LANGUAGES)
    long_text = "krzok " * 1_000 + "lame " * 30_000
    *no_letter_rows, unknown_script_row, long_text_row = identify(
        spark, model, [None, "", "12 !? ́", "αβγ", long_text]
    )
    assert {(row.lang_pred, row.score, len(row.spans)) for row in no_letter_rows} == {
        ("und", 0.0, 0)
    }
    assert unknown_script_row.lang_pred in LANGUAGES and unknown_script_row.score < 0.6
    assert [span.lang for span in long_text_row.spans] == [
        "hard",
        "soft",
    ] and long_text_row.lang_pred == "soft"
    duplicates_df = identify_languages(make_corpus(spark, [(None, "lame")] * 2), model)
    assert_rows_equal(duplicates_df.select("doc_id", "lang_pred"), [(None, "soft")] * 2)


def test_empty_training_set(spark):
    empty_df = make_corpus(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert_rows_equal(identify_languages(empty_df, model), [])
    assert identify(spark, model, ["lame"])[0].lang_pred == "und"


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, lang if zlib.crc32(b"%d" % doc_id) % 5 else "leak")
        for doc_id, text, lang in make_labelled_rows()
    ]
    make_corpus(spark, rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, input_row[2] == "leak", lang)
        for input_row, (doc_id, _, lang) in zip(rows, make_labelled_rows())
    ]
    assert_rows_equal(
        jobs.document_languages(spark, str(tmp_path)).select(
            "doc_id", "held_out", "lang_pred"
        ),
        expected,
    )


def test_held_out_accuracy_on_sample_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    predictions_df = jobs.document_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    ((accuracy,),) = collect_rows(
        predictions_df.filter("held_out").agg(F.avg(F.expr("int(lang = lang_pred)")))
    )
    assert accuracy > 0.98

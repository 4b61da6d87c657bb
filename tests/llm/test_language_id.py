"""Test that CRF inference is exact and that languages are identified correctly on unseen text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sellthrough.llm import queries
from sellthrough.llm.crf import compute_chain_marginals, forward_backward
from sellthrough.llm.frames import read_table
from sellthrough.llm.language_id import (
    fit_tagger,
    filter_by_language_score,
    detect_language,
)
from tests.llm.corpora import SYLLABLES, documents, random_text, with_clashing_columns
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 50, lang), "web", lang)
        for n, lang in enumerate(["ka"] * 40 + [*SYLLABLES] * 8)
    ]
    rows += [
        (90, None, "web", "ka"),
        (91, "12 34", "web", "digits"),
        (92, random_text(rng, 9), "web", None),
        rows[0],
    ]
    return fit_tagger(with_clashing_columns(documents(rows)))


def predict_languages(tagger, *texts: str | None) -> list:
    return [
        row[0]
        for row in documents(list(enumerate(texts)))
        .select(detect_language("text", tagger))
        .collect()
    ]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    offsets = np.array([0, 3, 3, 4, 9])
    potentials = rng.uniform(0.1, 2, (9, 3))
    transitions = rng.uniform(0.1, 2, (3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        weights = [
            potentials[range(start, end), p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, weight in zip(paths, weights):
            marginals[range(start, end), path] += weight / sum(weights)
            np.add.at(transition_counts, (path[:-1], path[1:]), weight / sum(weights))
    actual = forward_backward(potentials, transitions, offsets)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize("stretch", [1, 2, 7, 256])
def test_chunked_marginals_match_full_chain_with_long_range_context(stretch):
    rng = np.random.default_rng(6)
    offsets = np.array([0, 0, 1, 15, 15, 300, 900])
    potentials = rng.uniform(0.9, 1.1, (900, 3))
    transitions = rng.uniform(0.001, 0.01, (3, 3)) + np.eye(3)
    potentials[300] = 1, 1e-9, 1e-9
    expected = forward_backward(potentials, transitions, offsets)[0]
    assert np.allclose(
        compute_chain_marginals(potentials, transitions, offsets, stretch),
        expected,
        atol=2e-3,
    )


def test_detects_language_switches_and_resolves_ambiguous_words_from_context(tagger):
    rng = random.Random(3)
    parts = [
        random_text(rng, 10),
        "na",
        random_text(rng, 9),
        "42",
        random_text(rng, 30, "sch"),
        "NA,",
        random_text(rng, 29, "sch"),
    ]
    (result,) = predict_languages(
        tagger, " ".join([*parts, random_text(rng, 20, "ви")])
    )
    assert result.lang == "sch" and result.score == pytest.approx(0.6, abs=0.02)
    assert [tuple(span) for span in result.spans] == [
        ("ka", 0, 20),
        ("sch", 21, 81),
        ("ви", 81, 101),
    ]
    assert (np.diag(tagger.transitions) == tagger.transitions.max(axis=1)).all()


def test_long_text_is_not_truncated(tagger):
    rng = random.Random(4)
    many_words, single_word = predict_languages(
        tagger,
        f"{random_text(rng, 40_000)} {random_text(rng, 60_000, 'ви')}",
        "kaki" * 50_000,
    )
    assert (many_words.lang, round(many_words.score, 2), single_word.lang) == (
        "ви",
        0.6,
        "ka",
    )


def test_texts_without_letters_are_undetermined(tagger):
    assert [
        tuple(result) for result in predict_languages(tagger, None, "", " 12 ½ ́ ?!")
    ] == [("und", 0.0, [])] * 3


def test_filter_relabels_rows_and_drops_texts_without_dominant_language(tagger):
    rng = random.Random(5)
    monolingual = (1, random_text(rng, 30), "web", "wrong")
    multilingual = (2, " ".join(random_text(rng, 30, lang) for lang in SYLLABLES))
    docs = with_clashing_columns(
        documents([monolingual, monolingual, multilingual, (3, None), (4, "123")])
    )
    filtered_df = filter_by_language_score(docs, tagger)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "lang", "language"), [(1, "ka", "language")] * 2
    )


def test_empty_training_set_predicts_undetermined():
    assert predict_languages(fit_tagger(documents([])), "some words")[0].lang == "und"


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium, tmp_path
):
    docs = read_table(spark, medium, "documents")
    report = queries.run_document_languages(spark, medium)
    held_out = report.where("held_out").join(docs, "doc_id").toPandas()
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.97 and held_out.score.between(0, 1).all()

    relabelled = when(col("doc_id").isin(held_out.doc_id.tolist()), "zz").otherwise(
        col("lang")
    )
    docs.withColumn("lang", relabelled).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    relabelled_report = queries.run_document_languages(spark, str(tmp_path))
    assert_same_rows(relabelled_report.drop("score"), report.drop("score"))

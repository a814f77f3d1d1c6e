"""The languages and the insults here are made up for the test."""

import zlib

import numpy as np
import pytest

from feedmend.llm import queries
from feedmend.llm.language import identify_language, train_language_model
from feedmend.llm.subwords import SubwordHasher
from feedmend.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)

# The first language is written in two scripts.
LANGUAGE_SYLLABLES = (
    ("aa", "ba de ki lo mu na"),
    ("aa", "ба де ки ло му на"),
    ("bb", "sch ung ei zt rö ach"),
)
TOXIC_WORDS = ("grobnik", "snarfhead")


def labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, toxic int")


def test_subwords_respect_word_boundaries_and_ignore_case_and_punctuation():
    hasher = SubwordHasher((1, 2, 3, 4), 30)
    assert len(hasher.buckets("abc")) == 3 + 4 + 3 + 2
    assert sorted(hasher.buckets("ABÇ, 12 d!")) == sorted(
        [*hasher.buckets("abç"), *hasher.buckets("d")]
    )
    assert not len(hasher.buckets("")) and not len(hasher.buckets("12 \0 ?"))


def test_identifies_known_languages_and_rejects_unknown_languages(spark):
    rows = [
        {"text": generate_text(i, 5 + i, syllables), "lang": lang}
        for lang, syllables in LANGUAGE_SYLLABLES
        for i in range(60)
    ]
    rows += [
        {"text": generate_text(0, 50), "lang": None},
        {"text": None, "lang": "cc"},
        {"text": "123", "lang": "cc"},
    ]
    model = train_language_model(
        with_conflicting_columns(documents(spark, rows)), texts_per_language=50
    )
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("aa") > 1

    known_language_texts = [
        generate_text(99, num_words, syllables)
        for _, syllables in LANGUAGE_SYLLABLES
        for num_words in (8, 100_000)
    ]
    texts = [
        *known_language_texts,
        generate_text(0, 50, "qy xw vj hp ba"),
        "日本語",
        None,
        "",
        "12 !",
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, make_document_rows(texts) * 2), "score", "lang_pred"
    )
    predictions = collect_sorted_tuples(
        identify_language(corpus_df, model), "doc_id", "lang_pred", "rejected", "score"
    )
    assert predictions[::2] == predictions[1::2] and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [row[1:3] for row in predictions[::2]] == [
        *[("aa", False)] * 4,
        *[("bb", False)] * 2,
        *[("aa", True)] * 2,
        *[("und", True)] * 3,
    ]


def test_empty_training_set_predicts_undetermined_language(spark):
    model = train_language_model(documents(spark, []))
    assert collect_sorted_tuples(
        identify_language(documents(spark, make_document_rows(["text"])), model),
        "lang_pred",
    ) == [("und",)]
    assert collect_rows(identify_language(documents(spark, []), model)) == []


def test_max_centroids_limits_broadcast_model_size(spark):
    corpus_df = documents(
        spark, [{"text": generate_text(i, 30), "lang": f"l{i}"} for i in range(5)]
    )
    with pytest.raises(ValueError, match="max_centroids"):
        train_language_model(corpus_df, centroids=2, max_centroids=9)
    assert (
        len(
            set(
                train_language_model(corpus_df, centroids=2, max_centroids=10).languages
            )
        )
        == 5
    )


def test_language_accuracy_on_held_out_documents(spark, test_data):
    expected_languages = {
        row["doc_id"]: row["lang"] for row in read_test_table(test_data, "documents")
    }
    predictions = collect_rows(
        queries.document_languages(spark, str(test_data / "sf0.01"))
    )
    assert len(predictions) == len(expected_languages)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == expected_languages[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.97
    )
    assert np.mean([row["rejected"] for row in predictions]) < 0.03


def test_detects_unseen_misspellings_of_toxic_words(spark):
    texts = [
        (
            f"{generate_text(i, 60)} {TOXIC_WORDS[i % 2]}"
            if i < 40
            else generate_text(i, 60)
        )
        for i in range(200)
    ]
    training_df = with_conflicting_columns(
        documents(spark, make_document_rows([*texts, None, "unlabelled"]) * 2), "toxic"
    )
    model = train_toxicity_model(
        training_df,
        labels(spark, [*[1] * 40, *[0] * 160, 1, None]),
        texts_per_class=100,
    )

    toxic_texts = [
        f"{generate_text(900, 40)} {word}"
        for word in ("GROBNIK!", "grobniik", "snarfhed")
    ]
    toxic_texts.append(" snarfhead ".join(generate_text(i, 40) for i in range(3000)))
    clean_texts = [
        generate_text(901, 60),
        generate_text(902, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, make_document_rows(toxic_texts + clean_texts)), "score"
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(corpus_df, model), "doc_id", "score"
        )
    ]
    assert (
        1
        >= min(scores[: len(toxic_texts)])
        > 0.5
        > max(scores[len(toxic_texts) :])
        >= 0
    )
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []


def test_training_on_long_and_edge_case_texts_is_independent_of_partitioning(
    spark, settings
):
    texts = [
        *(f"{generate_text(i, 30)} {TOXIC_WORDS[0] * (i % 2)}" for i in range(20)),
        generate_text(20, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = documents(spark, make_document_rows(texts))
    labels_df = labels(spark, [i % 2 for i in range(len(texts))])
    single_partition_model = train_toxicity_model(corpus_df, labels_df, vocabulary=64)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert all(
        map(
            np.array_equal,
            single_partition_model,
            train_toxicity_model(corpus_df, labels_df, vocabulary=64),
        )
    )


@pytest.mark.parametrize(
    ("known", "is_toxic"), [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_single_class_or_empty_labels_produce_constant_score(spark, known, is_toxic):
    corpus_df = documents(spark, make_document_rows(["first", "second"]))
    model = train_toxicity_model(corpus_df, labels(spark, known))
    (score,) = {row["score"] for row in collect_rows(score_toxicity(corpus_df, model))}
    assert (score >= 0.5) == is_toxic


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, test_data
):
    predictions = {
        row["doc_id"]: row
        for row in collect_rows(
            queries.toxicity_scores(spark, str(test_data / "sf0.1"))
        )
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_test_table(test_data, "labels", "sf0.1")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"]
                for row in held_out
                if row["toxic"]
            ]
        )
        > 0.9
    )
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"]
                for row in held_out
                if not row["toxic"]
            ]
        )
        < 0.01
    )

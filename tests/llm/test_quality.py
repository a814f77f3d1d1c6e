import numpy as np
import pytest
from pyspark.sql.functions import col

from feedmend.llm import quality, queries
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)


def marked_up(seed):
    return generate_text(seed, 100).replace(" ", "** ")


def test_quality_counts_match_brute_force_for_edge_case_and_long_texts(spark):
    repetitive_texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "x\nx\n \n \nx \nx",
        "a " * 100_000,
    ]
    text_at_threshold = "v w x y z " + generate_text(1, 40) + " v w x y z"
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            text_at_threshold,
            generate_text(0, 60_000) + " " + generate_text(0, 30),
        ]
    )
    rows += rows[-2:] + [
        {"doc_id": None, "text": "#*$%&|<> " + generate_text(2, 20), "lang": "xx"}
    ]
    actual = collect_rows(
        quality.evaluate_quality(
            with_conflicting_columns(documents(spark, rows), "kept", "n_words")
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        expected = brute_force.quality_counts(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] is (not row["base_failed"] and not row["failed_rules"])
        assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
    assert [row["kept"] for row in actual if row["text"] == text_at_threshold] == [
        True,
        True,
    ]


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(
    spark, like_a_cluster
):
    rows = [
        *make_document_rows(
            (generate_text(seed, 100) for seed in range(200)), lang="xx", source="news"
        ),
        *make_document_rows(map(marked_up, range(40)), 200, lang="xx", source="wiki"),
        *make_document_rows(
            [marked_up(0), generate_text(1, 100).upper()], 300, lang="xx", source="news"
        ),
        *make_document_rows(
            [marked_up(0), generate_text(2, 100)], 400, lang="xx", source=None
        ),
    ]
    corpus_df = documents(spark, rows)
    filtered_df = quality.filter_quality(corpus_df)
    assert filtered_df.dtypes == corpus_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in [*range(240), 401]
    ]


def test_merged_sketches_match_full_sketch_and_approximate_quartiles(spark):
    word_counts = range(10, 400, 3)
    metrics_df = quality.compute_text_metrics(
        documents(
            spark,
            make_document_rows(generate_text(count, count) for count in word_counts),
        )
    ).cache()
    partial_sketches = [
        quality.sketch(metrics_df.filter(col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    merged_df = quality.merge_sketches(
        partial_sketches[0].union(partial_sketches[1]), *quality.PEER_GROUP_COLUMNS
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        quality.sketch(metrics_df)
    )
    quartiles = quality.compute_peer_quartiles(merged_df, min_peers=1).first()[
        "quartiles"
    ]["n_words"]
    assert list(quartiles) == pytest.approx(
        np.quantile(word_counts, [0.25, 0.5, 0.75], method="inverted_cdf"), rel=0.011
    )


def test_empty_or_null_only_corpus_keeps_no_documents(spark):
    assert collect_rows(quality.filter_quality(documents(spark, []))) == []
    assert collect_sorted_tuples(
        quality.evaluate_quality(documents(spark, make_document_rows([None]))), "kept"
    ) == [(False,)]


def test_rejects_low_quality_and_keeps_clean_documents_in_sample_data(spark, test_data):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(
            queries.quality_verdicts(spark, str(test_data / "sf0.01"))
        )
    }
    for row in read_test_table(test_data, "documents"):
        assert (
            brute_force.quality_counts(row["text"]).items()
            <= results_by_id[row["doc_id"]].items()
        )
    labelled = [
        (row["quality"], results_by_id[row["doc_id"]])
        for row in read_test_table(test_data, "labels")
    ]
    assert (
        np.mean(
            [
                result["kept"]
                for is_clean, result in labelled
                if is_clean and not result["base_failed"]
            ]
        )
        > 0.98
    )
    assert (
        np.mean([result["kept"] for is_clean, result in labelled if not is_clean])
        < 0.05
    )

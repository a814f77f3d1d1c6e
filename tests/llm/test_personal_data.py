"""Tests for PII detection and masking. All addresses, numbers and credentials here are synthetic."""

import hashlib
import random

from feedmend.llm import queries
from feedmend.llm.bootstrapping import Bootstrapping
from feedmend.llm.personal_data import (
    DISCOVERED_KIND,
    find_personal_data,
    mask_personal_data,
)
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)

ONE_ITERATION = Bootstrapping(iterations=1)


def test_seed_spans_are_leftmost_valid_matches(spark):
    rng = random.Random(0)
    fragments = [
        *"a_.@-+( )\n0é🙂",
        "12",
        "255.",
        "256.",
        "007.",
        "1.2.3.4",
        "x@y.z",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)),
    ]
    rows = make_document_rows([*texts, "a@b.c_d@e.f", "x@y.z 1.1.1.1, " * 5000])
    rows += [
        rows[-2],
        {"doc_id": None, "text": "x@y.z"},
        {"doc_id": 0, "text": " x@y.z"},
    ]
    actual = collect_rows(
        find_personal_data(
            with_conflicting_columns(documents(spark, rows), "spans"), ONE_ITERATION
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        seed_spans = [
            tuple(span.values())
            for span in row["spans"]
            if span["kind"] != DISCOVERED_KIND
        ]
        assert seed_spans == brute_force.find_seed_spans(row["text"]), row["text"]


def test_masking_replaces_spans_and_handles_long_repetitive_text(spark):
    expected_by_text = {
        "🙂 x@y.z﻿ and 10.0.0.1": "🙂 [EMAIL]﻿ and [IP]",
        "4111111111111111@1.2.3.4!": "[EMAIL]!",
        'Token = "abc123def" +1 (202) 555-0100': 'Token = "[IDENTIFIER]" [PHONE]',
        "a@b" + ".c" * 100_000: "[EMAIL]",
        "x@y.z " * 20_000: "[EMAIL] " * 20_000,
        **{
            text: text
            for text in [
                *EDGE_CASE_TEXTS,
                "7" * 200_000,
                "a" * 200_000 + " 1",
                "1 " * 100_000,
                "Version 2.0",
            ]
        },
    }
    corpus_df = with_conflicting_columns(
        documents(spark, make_document_rows(expected_by_text)), "spans"
    )
    result_df = mask_personal_data(corpus_df, ONE_ITERATION)
    assert result_df.dtypes == corpus_df.dtypes
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate(expected_by_text.values())
    )


def test_bootstrapping_expands_from_seeds_by_one_hop_per_iteration(
    spark, like_a_cluster
):
    sentences = [
        *(f"please reach me: user{i}@example.org" for i in range(12)),
        *(f"please reach me: handle_{i}" for i in range(8)),
        *(f"my alias handle_{i}" for i in range(8)),
        "my alias zed_99",
        *(f"see the box{i}@example.org" for i in range(5)),
        *(f"see the {generate_text(i, 1)}" for i in range(40)),
        "see the model_42",
    ]
    texts = [
        f"{generate_text(i, 5)} {sentence} {generate_text(-i - 100, 5)}"
        for i, sentence in enumerate(sentences)
    ]

    def discover_identifiers(iterations):
        rows = collect_rows(
            find_personal_data(
                documents(spark, make_document_rows(texts)), Bootstrapping(iterations)
            )
        )
        spans = (
            (row["text"], span)
            for row in rows
            for span in row["spans"]
            if span["kind"] == DISCOVERED_KIND
        )
        return {text[span["start"] : span["end"]] for text, span in spans}

    handles = {f"handle_{i}" for i in range(8)}
    assert discover_identifiers(1) == handles
    assert discover_identifiers(2) == {*handles, "zed_99"}


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(mask_personal_data(documents(spark, []), ONE_ITERATION)) == []


def test_span_counts_and_digests_match_brute_force_on_sample_data(spark, test_data):
    actual_by_id = {
        row["doc_id"]: row
        for row in collect_rows(
            queries.personal_data_spans(spark, str(test_data / "sf0.01"))
        )
    }
    for document in read_test_table(test_data, "documents"):
        row, seed_spans = actual_by_id.pop(
            document["doc_id"]
        ), brute_force.find_seed_spans(document["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in seed_spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in brute_force.PII_PATTERNS
        )
        assert row["spans"].startswith(serialized_spans)
        assert (DISCOVERED_KIND in row["spans"]) >= ('token = "' in document["text"])
        assert any(map(str.isdigit, document["text"])) or not row["spans"]
    assert not actual_by_id

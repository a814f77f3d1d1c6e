import hashlib
import os
import random

import numpy as np
import pytest

from feedmend.llm import queries
from feedmend.llm.repeats import remove_repeats
from feedmend.llm.suffix_order import (
    CHUNK_WINDOWS,
    longest_previous_factors,
    iter_suffix_arrays,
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


def common_prefix(*texts):
    return len(os.path.commonprefix(texts))


def collect_spans_and_kept(df):
    rows = sorted(
        collect_rows(df), key=lambda row: -1 if row["doc_id"] is None else row["doc_id"]
    )
    return [
        ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for row in rows
    ]


def test_longest_previous_factors_match_brute_force():
    text = "".join(random.Random(0).choices("ab", k=150)) + "a" * 30
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        0,
        *(
            common_prefix(text[a:], text[b:])
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]
    expected = [
        max(
            (common_prefix(text[offset:], text[start:]) for offset in range(start)),
            default=0,
        )
        for start in suffix_array
    ]
    assert (
        longest_previous_factors(np.array(suffix_array), np.array(lcp)).tolist()
        == expected
    )


def test_induced_suffix_arrays_are_sorted_with_correct_lcp_arrays():
    aligned = np.random.default_rng(0).choice(
        np.array([0, 0, 1, 255], np.uint8), (80, 12)
    )
    for column, suffix_array, lcp in iter_suffix_arrays(aligned, 4):
        suffixes = [row.tobytes() for row in aligned[suffix_array, column:]]
        assert suffixes == sorted(suffixes) and sorted(suffix_array) == list(range(80))
        assert lcp.tolist() == [0, *map(common_prefix, suffixes, suffixes[1:])]


@pytest.mark.parametrize(
    ("length", "keep_first", "runs_per_sort"),
    [(20, True, 4096), (20, False, 3), (70, True, 3), (1, True, 4096)],
)
def test_remove_repeats_matches_brute_force_regardless_of_key_skew(
    spark, length, keep_first, runs_per_sort
):
    rng = random.Random(length)
    passages = [generate_text(seed, rng.randint(1, 25)) for seed in range(8)] + [
        "ab" * 45,
        "\0" * 75,
        "é🙂" * 20,
    ]
    parts = [
        rng.choice(passages)[rng.randrange(9) :] + rng.choice("xyz") for _ in range(200)
    ]
    concatenated = ["".join(parts[start : start + 4]) for start in range(0, 200, 4)]
    texts = [
        *EDGE_CASE_TEXTS,
        *concatenated,
        *concatenated[:5],
        "".join(rng.choices("ab", k=3000)),
    ]
    result_df = remove_repeats(
        documents(spark, make_document_rows(texts)), length, keep_first, runs_per_sort
    )
    assert collect_spans_and_kept(result_df) == brute_force.remove_repeated_spans(
        texts, length, keep_first
    )


def test_handles_long_texts_duplicate_rows_and_null_ids(spark, like_a_cluster):
    long_text = generate_text(0, 25_000)
    texts = [
        generate_text(1, 30),
        long_text,
        long_text[CHUNK_WINDOWS - 100 :][:300],
        "a" * 150_000,
        generate_text(1, 30),
        generate_text(2, 30),
    ]
    rows = [{"doc_id": None, "text": texts[0]}, *make_document_rows(texts[1:])]
    result_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows + rows[-1:]), "spans", "kept"),
        50,
    )
    expected = brute_force.remove_repeated_spans(texts, 50, keep_first=True)
    assert collect_spans_and_kept(result_df) == expected + expected[-1:]


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []


def test_removes_all_occurrences_of_repeated_passages_in_sample_data(spark, test_data):
    rows = read_test_table(test_data, "documents", "sf0.001")
    expected = [
        (
            row["doc_id"],
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for row, (spans, remaining_bytes) in zip(
            rows,
            brute_force.remove_repeated_spans(
                [row["text"] for row in rows], 400, False
            ),
        )
        for size in [len(row["text"].encode())]
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, str(test_data / "sf0.001"))
    ) == sorted(expected)

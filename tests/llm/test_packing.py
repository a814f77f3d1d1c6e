import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedmend.llm import queries
from feedmend.llm.packing import (
    ByteLevelEncoder,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from feedmend.llm.word_cache import read_vocabulary
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_table,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_sequence(window):
    lengths, token_counts = (
        random.Random(window).choices(range(1, window + 1), k=500),
        [],
    )
    for length, (sequence_id, offset) in zip(lengths, pack_best_fit(lengths, window)):
        assert offset == max(
            (count for count in token_counts if count + length <= window), default=0
        )
        token_counts += [0] * (sequence_id == len(token_counts))
        assert token_counts[sequence_id] == offset
        token_counts[sequence_id] += length


def test_per_word_encoding_matches_reference_tokenizer(encode):
    rng = random.Random(0)
    encoder = ByteLevelEncoder(read_vocabulary("byte_bpe_50k.json"))
    fragments = [
        *"ab1.é日🙂 \n\t\r\x00\x1c\x85\xa0 ",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_packing_round_trips_long_and_edge_case_documents(spark, encode):
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, generate_text(0, 30_000), "tie", "tie"]
    ) + [{"doc_id": None, "text": "no id"}]
    corpus_df = with_conflicting_columns(
        documents(spark, rows + rows[4:5]), "ids", "offset", "sequence_id"
    )
    packed_df = pack_documents(corpus_df, window=48, group_pieces=1000)
    chunks, expected = collect_rows(packed_df), []
    for row in rows + rows[4:5]:
        ids = np.array([*encode(row["text"]), 0], "<u4")
        expected += [
            (row["doc_id"], start, len(ids), ids[start : start + 48].tobytes())
            for start in range(0, len(ids), 48)
        ]
    actual = [
        (chunk["doc_id"], chunk["start"], chunk["doc_tokens"], chunk["ids"])
        for chunk in chunks
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert max(sequence_lengths(chunks)) == 48
    assert collect_sorted_tuples(
        pack_documents(corpus_df.repartition(2), window=48, group_pieces=1000)
    ) == collect_sorted_tuples(packed_df)

    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(packed_df, window=48, pad_id=7))
    }
    for chunk in chunks:
        assert sequences[chunk["sequence_id"]]["ids"][4 * chunk["offset"] :].startswith(
            chunk["ids"]
        )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks_df = spark.createDataFrame(
        [(length, 0, length, b"\1\0\0\0" * length) for length in (3, 4)],
        "sequence_id long, offset long, length long, ids binary",
    )
    padded = [
        ids[::4]
        for _, ids in collect_sorted_tuples(
            assemble_sequences(chunks_df, 6, pad_id=7), "sequence_id", "ids"
        )
    ]
    assert padded == [b"\1\1\1\7\7\7", b"\1\1\1\1"]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(pack_documents(documents(spark, []))) == []


def test_packing_preserves_all_tokens_with_low_padding_on_sample_data(
    spark, test_data, encode
):
    token_ids_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 0], "<u4")
        for row in read_test_table(test_data, "documents")
    }
    chunks = collect_rows(queries.packed_sequences(spark, str(test_data / "sf0.01")))
    for chunk in chunks:
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
    lengths = sequence_lengths(chunks)
    assert (
        sum(lengths)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * 1024 * len(lengths)
    )
    assert max(lengths) == 1024

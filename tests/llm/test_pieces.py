import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from feedmend.llm import queries, viterbi
from feedmend.llm.piece_model import PieceModel
from feedmend.llm.pieces import (
    DEFAULT_MODEL,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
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

# Appending these protobuf fields to a serialized model makes it a unigram model with byte fallback.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x05\x18\x01\x98\x02\x01"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(DEFAULT_MODEL))


def generate_concatenated_pieces(processor, count):
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(processor))
    ]
    return [
        "".join(rng.choices(pieces[: rng.choice([300, 40_000])], k=rng.randint(1, 6)))
        for _ in range(count)
    ]


def generate_unbroken_texts(length):
    rng = random.Random(length)
    random_texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("ACGT", "aenrst", "-=")
    ]
    return [
        *random_texts,
        *((pattern * length)[:length] for pattern in ("a", " ", "=", "ha")),
    ]


def test_viterbi_ids_match_bpe_encoding(library):
    runs = [character * count for character in " -a=." for count in range(1, 70)]
    texts = [
        *generate_concatenated_pieces(library, 20_000),
        *runs,
        *EDGE_CASE_TEXTS[1:],
    ]
    assert PieceEncoder(read_vocabulary(DEFAULT_MODEL)).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_viterbi_finds_best_scoring_path_for_unigram_model(library):
    model_proto = read_vocabulary(DEFAULT_MODEL) + UNIGRAM_MODEL_OVERRIDE
    unigram, texts = SentencePieceProcessor(
        model_proto=model_proto
    ), generate_concatenated_pieces(library, 3000)
    texts = ["a" + "".join(text.split()) for text in texts]
    actual = PieceEncoder(model_proto).encode(pa.array(texts)).to_pylist()
    assert unigram.decode(actual) == texts and actual != library.encode(texts)
    for ids, reference_ids in zip(actual, unigram.encode(texts)):
        assert sum(unigram.get_score(ids)) == sum(unigram.get_score(reference_ids))


def test_unbroken_texts_match_sentencepiece_without_per_character_lookups(
    library, monkeypatch
):
    texts = [
        text
        for length in (*range(15, 300, 7), 4095, 4096, 4097, 8192, 30_000)
        for text in generate_unbroken_texts(length)
    ]
    calls, step_scores = [], PieceModel.step_scores
    monkeypatch.setattr(
        PieceModel, "step_scores", lambda *args: calls.append(1) or step_scores(*args)
    )
    assert PieceEncoder(read_vocabulary(DEFAULT_MODEL)).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)
    assert len(calls) < 2 * viterbi.LONGEST_BATCHED


@pytest.mark.parametrize(
    "suffix", [b"", UNIGRAM_MODEL_OVERRIDE], ids=["bpe", "unigram"]
)
def test_batched_and_unbatched_encoding_match(library, monkeypatch, suffix):
    model_proto = read_vocabulary(DEFAULT_MODEL) + suffix
    texts = pa.array(
        [*generate_concatenated_pieces(library, 200), *generate_unbroken_texts(100), ""]
    )
    batched_ids = PieceEncoder(model_proto).encode(texts)
    monkeypatch.setattr(viterbi, "LONGEST_BATCHED", 1)
    assert PieceEncoder(model_proto).encode(texts) == batched_ids


def test_edge_case_and_long_texts_round_trip(spark, library):
    rows = (
        make_document_rows([*EDGE_CASE_TEXTS, generate_text(0, 400_000), "ab" * 5000])
        + [{"doc_id": None, "text": "same"}] * 2
    )
    corpus_df = with_conflicting_columns(documents(spark, rows), "ids")
    actual = collect_rows(
        decode_pieces(encode_pieces(corpus_df.withColumn("before", corpus_df["text"])))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["text"], row["ids"]) == (
            row["before"] or "",
            library.encode(row["before"] or ""),
        )


def test_verify_flags_round_trip_failure_for_literal_space_marker(spark):
    encoded_df = encode_pieces(
        documents(spark, make_document_rows([None, " a ", "a▁b"])), verify=True
    )
    assert collect_sorted_tuples(encoded_df, "doc_id", "round_trip") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_decode_handles_null_empty_special_and_partial_utf8_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [
        (0, None),
        (1, []),
        (2, [library.bos_id(), *word_ids, None, library.eos_id()]),
        (3, [lead_byte_id]),
    ]
    decoded_df = decode_pieces(spark.createDataFrame(cases, "no int, ids array<int>"))
    assert collect_sorted_tuples(decoded_df, "no", "text") == [
        (0, None),
        (1, ""),
        (2, "word"),
        (3, "�"),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(decode_pieces(encode_pieces(documents(spark, [])))) == []


def test_sample_data_encoding_matches_sentencepiece(spark, test_data, library):
    expected = [
        (row["doc_id"], library.encode(row["text"]), True)
        for row in read_test_table(test_data, "documents")
    ]
    result_df = queries.sentence_pieces(spark, str(test_data / "sf0.01"))
    assert collect_sorted_tuples(result_df, "doc_id", "ids", "round_trip") == sorted(
        expected
    )

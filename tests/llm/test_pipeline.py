"""Tests for the corpus pipeline. The email address in the test documents is fictitious."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, least, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from feedmend.llm.frames import materialize, sample_per_label, apply_bloom_filter
from feedmend.llm.word_cache import read_vocabulary
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)


def test_packed_ids_reflect_every_pipeline_stage(spark):
    bodies = [
        *(generate_text(seed, 200) for seed in range(40)),
        generate_text(40, 20_000),
        generate_text(41, 200) + " ann@example.org",
    ]
    low_quality_texts = [
        generate_text(50, 200).replace(" ", "### "),
        "again " * 200,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *(f"Subscribe now\n{body}" for body in bodies),
        bodies[0],
        bodies[1] + " more",
        *low_quality_texts,
    ]
    rows = make_document_rows(texts, lang="xx") + make_document_rows(
        texts[:1], lang="xx"
    )
    corpus_df = with_conflicting_columns(documents(spark, rows), "kept", "spans")
    input_dtypes, row_counts = corpus_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        corpus_df = materialize(stage(spark, corpus_df, ""))
        row_counts.append(corpus_df.count())
        assert corpus_df.dtypes == input_dtypes
    assert row_counts == [45, 45, 42, 42]
    assert corpus_df.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()

    chunks = collect_sorted_tuples(
        corpus_pipeline.STAGES[-1][1](spark, corpus_df, ""), "doc_id", "start", "ids"
    )
    ids = np.frombuffer(b"".join(chunk for *_, chunk in chunks), "<u4").tolist()
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    expected = "".join(
        body.replace("ann@example.org", "[EMAIL]") + tokenizer.decode([0])
        for body in bodies
    )
    assert tokenizer.decode(ids) == expected


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    passed_ids = {
        row_id
        for row_id, in collect_sorted_tuples(
            apply_bloom_filter(spark.range(100_000), spark.range(0, 100_000, 50), "id")
        )
    }
    assert passed_ids >= set(range(0, 100_000, 50)) and len(passed_ids) < 2100


def test_sample_per_label_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(
        (col("id") < 3).alias("label"), least("id", lit(2000)).alias("value")
    )
    sample = collect_sorted_tuples(sample_per_label(df, "value", 100))
    assert [label for label, _ in sample] == [False] * 100 + [True] * 3 and len(
        set(sample)
    ) == 103
    assert (
        collect_sorted_tuples(sample_per_label(df.repartition(3), "value", 100))
        == sample
    )

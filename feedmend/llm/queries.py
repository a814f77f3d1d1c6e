"""Queries that run each corpus operator on a full table, given a Spark session and a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from feedmend.llm.boilerplate import drop_boilerplate, host_of, visible_lines
from feedmend.llm.frames import materialize
from feedmend.llm.language import identify_language, train_language_model
from feedmend.llm.near_duplicates import find_near_duplicate_groups
from feedmend.llm.neighbours import PermutationIndex
from feedmend.llm.packing import pack_documents
from feedmend.llm.personal_data import DISCOVERED_KIND, SEED_KINDS, find_personal_data
from feedmend.llm.pieces import encode_pieces
from feedmend.llm.quality import evaluate_quality
from feedmend.llm.repeats import remove_repeats
from feedmend.llm.toxicity import score_toxicity, train_toxicity_model
from feedmend.operators.sizing import repartition_scan


def read_table(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table (all by default), repartitioning by the first for parallelism."""
    df = spark.read.parquet(f"{folder}/{table}.parquet").select(*columns or "*")
    return repartition_scan(df, df.columns[0])


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents", "doc_id", "text"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    documents = read_table(
        spark, folder, "documents", "doc_id", "text", "lang", "source"
    )
    return evaluate_quality(documents).drop("text", "lang", "source")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one of five folds from training."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~_in_fold(5, 0))
    )
    scored = score_toxicity(documents.withColumn("held_out", _in_fold(5, 0)), model)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by seed kind, a digest of its seed spans, and all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    annotated = find_personal_data(
        read_table(spark, folder, "documents", "doc_id", "text")
    )
    digest = sha2(
        serialize_spans(F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)),
        256,
    ).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return per-document removal counts and a digest of the remainder."""
    deduplicated = remove_repeats(
        read_table(spark, folder, "documents", "doc_id", "text"), keep_first=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        read_table(spark, folder, "documents", "doc_id", "text"), verify=True
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = read_table(
        spark, folder, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", _in_fold(4, 2))
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_language(documents.drop("lang"), model)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents that share at least 85% of their five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents", "doc_id", "text"), threshold=0.85
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's text, drop lines that are common on its host, and count the dropped lines."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    texts = pages.select(
        "page_id",
        host_of(col("url")).alias("host"),
        visible_lines(col("html")).alias("text"),
    )
    return drop_boilerplate(materialize(texts), count_as="n_dropped_lines")

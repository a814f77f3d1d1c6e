"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last preserve the ``documents`` columns. ``python corpus_pipeline.py TABLES WAREHOUSE`` runs the
whole pipeline, resuming after the last completed stage.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedmend.llm.boilerplate import drop_boilerplate
from feedmend.llm.frames import materialize
from feedmend.llm.near_duplicates import drop_near_duplicates
from feedmend.llm.packing import pack_documents
from feedmend.llm.personal_data import mask_personal_data
from feedmend.llm.quality import filter_quality
from feedmend.llm.queries import read_table
from feedmend.llm.staging import run_stages
from feedmend.session import build_session
from feedmend.sources.warehouse import Warehouse


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source."""
    return filter_quality(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-site boilerplate, using ``source`` as the document's host."""
    return _refresh_char_counts(drop_boilerplate(docs, host="source"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (80% five-word shingle overlap) and keep the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type."""
    return _refresh_char_counts(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token ids and position in a 1,024-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("personal_data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumable(warehouse: Warehouse, sf_dir: str) -> DataFrame:
    """Like ``run``, but save each result to the warehouse and skip stages that have already completed."""
    spark = warehouse.spark
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(
        warehouse, spark.read.parquet(f"{sf_dir}/documents.parquet"), stages
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus pipeline from the command line, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "warehouse",
        help="the folder for the result of every stage; name it again to resume",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedmend").setLevel(logging.INFO)
    run_resumable(
        Warehouse(SparkSession.getActiveSession() or build_session(), args.warehouse),
        args.tables,
    )


if __name__ == "__main__":
    main()

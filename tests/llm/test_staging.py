import pytest

from feedmend.llm.staging import InputChangedError, run_stages
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import documents, make_document_rows


@pytest.fixture
def location(spark, tmp_path):
    documents(spark, make_document_rows(["a", None, "c"])).write.parquet(
        str(tmp_path / "documents")
    )
    return str(tmp_path / "documents")


def with_text(rows):
    return rows.dropna(subset="text")


def in_capitals(rows):
    return rows.selectExpr("doc_id", "upper(text) AS text")


def failing_midway(rows):
    return rows.selectExpr(
        "doc_id", "if(doc_id = 2, raise_error('outage'), text) AS text"
    )


def test_failed_run_resumes_after_last_completed_stage(spark, warehouse, location):
    with pytest.raises(Exception, match="outage"):
        run_stages(
            warehouse,
            spark.read.parquet(location),
            [("first", with_text), ("second", failing_midway)],
        )
    assert "second" not in warehouse.snapshot()
    result_df = run_stages(
        warehouse,
        spark.read.parquet(location),
        [("first", failing_midway), ("second", in_capitals)],
    )
    assert collect_sorted_tuples(result_df) == [(0, "A"), (2, "C")]


def test_rerun_raises_when_input_files_change(spark, warehouse, location):
    run_stages(warehouse, spark.read.parquet(location), [("first", with_text)])
    documents(spark, make_document_rows(["late"], 3)).write.mode("append").parquet(
        location
    )
    with pytest.raises(InputChangedError):
        run_stages(warehouse, spark.read.parquet(location), [("first", with_text)])

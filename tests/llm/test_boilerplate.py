from pyspark.sql.functions import col

from feedmend.llm import queries
from feedmend.llm.boilerplate import drop_boilerplate, host_of, visible_lines
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)


def test_drops_frequent_lines_per_host(spark, like_a_cluster):
    def make_page(seed, shared_line):
        return f"{' ' * (seed % 2)}Menu\r\n{generate_text(seed, 20)}\n\n{shared_line}\nMenu"

    large_host_pages = [
        make_page(i, "Rare" if i < 4 else "Over" if i < 9 else "") for i in range(37)
    ]
    rows = [
        *make_document_rows(
            [
                *large_host_pages,
                "Menu",
                "Menu\n" * 50_000 + generate_text(0, 50_000, line=2),
                *["A\ncopy"] * 30,
            ],
            source="large",
        ),
        *make_document_rows((make_page(i, "Rare") for i in range(3)), 100, source=None),
        *make_document_rows(
            [make_page(1, "Rare"), make_page(2, "Rare"), *EDGE_CASE_TEXTS],
            200,
            source="small",
        ),
    ]
    rows += [rows[0], {"doc_id": None, "text": None, "source": "large"}]
    pages_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "before", col("text")
    )
    result_df = drop_boilerplate(
        pages_df, "source", ratio=0.1, min_pages=3, count_as="lost"
    )
    assert result_df.columns == [*pages_df.columns, "lost"]
    actual = collect_rows(result_df)
    expected = brute_force.strip_boilerplate(
        [(row["source"], row["before"]) for row in actual], 0.1, 3
    )
    assert len(actual) == len(rows) and [row["text"] for row in actual] == expected
    by_id = {row["doc_id"]: (row["text"], row["lost"]) for row in actual}
    assert by_id[0] == (f"{generate_text(0, 20)}\n\nRare", 2)
    assert (by_id[4], by_id[100]) == (
        (f"{generate_text(4, 20)}\n", 3),
        (f"{generate_text(0, 20)}\n", 3),
    )
    assert (by_id[37], by_id[39], by_id[None]) == (("", 1), ("A\ncopy", 0), (None, 0))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_boilerplate(documents(spark, []), "source")) == []


def test_host_and_visible_line_extraction_handles_malformed_input(spark):
    url_cases = {
        "HTTPS://me:x@WWW.Example.org:80/a?b=//c": "www.example.org",
        "//[::1]/": "[::1]",
        "a/b": None,
        None: None,
    }
    html_cases = {
        '<!DOCTYPE html><script>a="</p>"</script><P>A <b>b</b> &amp;lt; 1 < 2<br> <!-- x --><li>c': "A b &lt; 1 < 2\nc",
        "text<style>never closed": "text",
        "<p>" * 50_000 + "<" * 50_000: "<" * 50_000,
        None: None,
    }
    for extract, cases in ((host_of, url_cases), (visible_lines, html_cases)):
        input_df = spark.createDataFrame([(value,) for value in cases], "value string")
        assert dict(input_df.select("value", extract(col("value"))).collect()) == cases


def test_boilerplate_removal_matches_brute_force_on_sample_data(spark, test_data):
    folder = str(test_data / "sf0.1")
    pages_df = spark.read.parquet(f"{folder}/pages.parquet")
    before = collect_sorted_tuples(
        pages_df.select("page_id", host_of(col("url")), visible_lines(col("html")))
    )
    after = collect_sorted_tuples(
        queries.pages_without_boilerplate(spark, folder), "page_id", "text"
    )
    assert [text for _, text in after] == brute_force.strip_boilerplate(
        [page[1:] for page in before], 0.05, 5
    )
    assert any(
        original != cleaned for (*_, original), (_, cleaned) in zip(before, after)
    )

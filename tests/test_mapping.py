"""Tests for learned and LLM-assisted mappings. Model replies and the API key are fake; no requests are sent."""

import io
import json
import logging
import urllib.request

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from feedmend.mapping import learned
from feedmend.mapping.language_model import TARGETS, infer_mappings_with_model
from feedmend.mapping.model_client import (
    API_KEY_ENV_VAR,
    ChatCompletionsModel,
    RetryPolicy,
    answer_prompts,
)
from feedmend.queries import uploads as queries
from feedmend.schemas import COLUMN_RULES_SCHEMA, MODEL_REPLIES_SCHEMA, UPLOADS_SCHEMA
from feedmend.sources.tables import TableFolder
from tests.helpers import frame, read_table, collect_rows, collect_sorted_tuples
from tests.model.expected import Expected


@pytest.fixture(scope="module")
def labelled_folder(test_data):
    return str(test_data / "sf0.1")


def test_column_mapping_accuracy_on_held_out_uploads(spark, labelled_folder, caplog):
    caplog.set_level(logging.INFO, "feedmend")
    labels = {
        (upload["upload_id"], mapping["column_name"]): mapping["target"]
        for upload in read_table(labelled_folder, "uploads")
        for mapping in upload["confirmed_mappings"] or []
    }
    predictions = {
        (row["upload_id"], row["column_name"]): row
        for row in collect_rows(queries.learn_column_mappings(spark, labelled_folder))
    }
    correct = [
        row["predicted_target"] == labels[key]
        for key, row in predictions.items()
        if row["held_out"] and key in labels
    ]
    assert len(correct) > 3000 and sum(correct) / len(correct) >= 0.95
    assert all(0 <= row["confidence"] <= 1 for row in predictions.values())
    assert (
        f"accuracy {sum(correct) / len(correct):.1%} on {len(correct)} held-out labels"
        in caplog.text
    )


def test_entity_type_accuracy_on_held_out_uploads(spark, labelled_folder):
    predictions = collect_rows(queries.learn_entity_type(spark, labelled_folder))
    correct = [
        row["predicted_type"] == row["label"]
        for row in predictions
        if row["held_out"] and row["label"]
    ]
    assert len(correct) > 200 and sum(correct) / len(correct) >= 0.9


@pytest.mark.parametrize(
    ("learn", "label"),
    [
        (learned.learn_column_mappings, "confirmed_mappings"),
        (learned.learn_entity_type, "entity_type"),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, test_data, learn, label
):
    uploads_df = TableFolder(spark, str(test_data / "sf0.01")).read("uploads")
    masked_df = uploads_df.withColumn(
        label, when(col("upload_id") % 5 != 0, col(label))
    ).repartition(5)
    assert collect_sorted_tuples(
        learn(masked_df).drop("label")
    ) == collect_sorted_tuples(learn(uploads_df).drop("label"))


def test_without_labels_every_column_has_no_clear_target(spark, awkward_folder):
    columns = {
        (row["upload_id"], row["column_name"])
        for row in Expected(awkward_folder).upload_column_catalog()
    }
    predictions = collect_sorted_tuples(
        queries.learn_column_mappings(spark, awkward_folder),
        "upload_id",
        "column_name",
        "predicted_target",
    )
    assert predictions == sorted((*column, "NO_CLEAR_TARGET") for column in columns)
    upload_ids = collect_sorted_tuples(
        queries.learn_entity_type(spark, awkward_folder), "upload_id"
    )
    assert upload_ids == sorted({(upload_id,) for upload_id, _ in columns})


def test_mapping_without_model_uses_recorded_replies_and_name_similarity(
    spark, test_data
):
    mappings = collect_rows(
        queries.language_model_mappings(spark, str(test_data / "sf0.001"))
    )
    assert {row["decided_by"] for row in mappings} == {
        "recorded_reply",
        "name_similarity",
    }
    assert (
        {"NO_CLEAR_TARGET"}
        < {row["target"] for row in mappings}
        <= {*TARGETS, "NO_CLEAR_TARGET"}
    )


def test_prompts_are_deduplicated_by_header_and_failures_fall_back_to_name_similarity(
    spark,
):
    call_count = spark.sparkContext.accumulator(0)

    def fake_model(prompt):
        call_count.add(1)
        first_column = json.loads(prompt[prompt.index("{") :])["columns"][0]
        if first_column == "outage":
            raise TimeoutError("too slow")
        mapping_json = json.dumps(
            {"courriel": "customers.email", "emial": "no.such_column"}
        )
        return (
            f"Sure!\n```json\n{mapping_json}\n```"
            if first_column == "courriel"
            else "I cannot say."
        )

    headers = [["courriel", "emial"]] * 3 + [["outage", "emial"], ["riddle"]]
    profiles_df = spark.createDataFrame(
        [("customer", header) for header in headers], ["route", "header"]
    )
    rule = {
        "rule_id": 1,
        "kind": "load",
        "entity": "customer",
        "field": "email",
        "variant": "email",
        "target": "customers.email",
    }
    rules_df = frame(
        spark, COLUMN_RULES_SCHEMA, [rule, rule | {"rule_id": 2, "variant": "emial1"}]
    )
    mappings_df = infer_mappings_with_model(
        profiles_df,
        rules_df,
        fake_model,
        patience=RetryPolicy(attempts=2, first_pause_seconds=0),
    )
    assert collect_sorted_tuples(
        mappings_df, "upload_count", "column_name", "target", "decided_by", "problem"
    ) == [
        (1, "emial", "customers.email", "name_similarity", "TimeoutError: too slow"),
        (1, "outage", "NO_CLEAR_TARGET", "name_similarity", "TimeoutError: too slow"),
        (
            1,
            "riddle",
            "NO_CLEAR_TARGET",
            "name_similarity",
            "The reply names no known target",
        ),
        (3, "courriel", "customers.email", "language_model", None),
        (
            3,
            "emial",
            "customers.email",
            "name_similarity",
            "The reply names no known target",
        ),
    ]
    assert call_count.value == 4


def test_chat_client_sends_prompt_with_api_key_from_environment(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "pong"}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    assert ChatCompletionsModel("https://model.invalid/chat", "small")("ping") == "pong"
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(requests[0].data)["messages"] == [
        {"role": "user", "content": "ping"}
    ]


def test_remaining_prompts_are_sent_after_outage():
    def fake_model(prompt):
        if int(prompt) < 5:
            raise TimeoutError
        return prompt

    prompt_batch = pa.record_batch({"prompt": [str(i) for i in range(1000)]})
    (reply_batch,) = answer_prompts(
        [prompt_batch], fake_model, RetryPolicy(first_pause_seconds=0)
    )
    assert (
        reply_batch["reply"].to_pylist()
        == [None] * 5 + prompt_batch["prompt"].to_pylist()[5:]
    )


def test_latest_valid_recorded_reply_is_used_without_model(spark):
    reply_with_prose = (
        'As {column: target}, not {"b": 1}: ```{"a": "customers.email"}``` {ok}'
    )
    replies = enumerate(['{"a": "customers.age"}', reply_with_prose, '{"a": "cu', None])
    replies_df = frame(
        spark,
        MODEL_REPLIES_SCHEMA,
        [{"reply_id": i, "header": ["a"], "reply": text} for i, text in replies],
    )
    profiles_df = spark.createDataFrame([("customer", ["a"])], ["route", "header"])
    mappings_df = infer_mappings_with_model(
        profiles_df, frame(spark, COLUMN_RULES_SCHEMA, []), None, recorded=replies_df
    )
    assert collect_sorted_tuples(mappings_df, "target", "decided_by") == [
        ("customers.email", "recorded_reply")
    ]


def test_learns_thousands_of_distinct_targets(spark):
    names = [f"n{i:04d}x{i * 7919 % 10_000:04d}" for i in range(2001)]
    uploads = [
        {"upload_id": 5 * i + 1, "file_name": "a.csv", "content": f"{name}\n1"}
        | {"confirmed_mappings": [{"column_name": name, "target": f"t.{name}"}]}
        for i, name in enumerate(names)
    ]
    predictions_df = learned.learn_column_mappings(
        frame(spark, UPLOADS_SCHEMA, uploads)
    )
    assert collect_sorted_tuples(predictions_df, "predicted_target") == [
        (f"t.{name}",) for name in names
    ]


def test_entity_type_prediction_is_independent_of_file_name(spark):
    ambiguous_content = '{"sku": "email"}\n{"sku": "phone"}'
    uploads = [
        {
            "upload_id": 1,
            "file_name": "a.csv",
            "entity_type": "customer",
            "content": "email,phone\n1,2",
        },
        {
            "upload_id": 2,
            "file_name": "b.csv",
            "entity_type": "product",
            "content": "sku\n1",
        },
        {"upload_id": 3, "file_name": "c.csv", "content": ambiguous_content},
        {"upload_id": 4, "file_name": "c.json", "content": ambiguous_content},
    ]
    uploads_df = frame(spark, UPLOADS_SCHEMA, uploads)
    predictions = collect_sorted_tuples(
        learned.learn_entity_type(uploads_df),
        "upload_id",
        "predicted_type",
        "confidence",
    )
    assert predictions[2][1:] == predictions[3][1:]

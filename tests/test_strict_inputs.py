"""Odd inputs that jobs must take: strict JSON, empty results, blank lines, archives."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from vellum.functions.crypto import decrypt_columns, encrypt_columns
from vellum.operators.extract import TransformationRegistry, non_string_inputs, parse_attributes, transformed_columns
from vellum.plans import collections, crypto
from vellum.sinks.parts import write_parts


def test_messages_with_trailing_content_are_quarantined(spark, tmp_path):
    rows = [(1, "j", '{"id":1}\n'), (2, "j", '{"id":1}{"id":2}')]
    messages = spark.createDataFrame(rows, "delivery_id long, job_id string, body string")
    args = (collections.PAYCHECK_FIELDS, collections.PAYCHECK_TYPES)
    parsed = collections.parse_and_quarantine(messages, *args, str(tmp_path / "some"))
    assert [r["delivery_id"] for r in parsed.collect()] == [1]
    none = collections.parse_and_quarantine(messages.limit(0), *args, str(tmp_path / "none"))
    assert none.collect() == [] and none.columns[:2] == ["delivery_id", "job_id"]


def test_parts_without_rows_exist(spark, tmp_path):
    out = tmp_path / "routes"
    table = write_parts(spark.createDataFrame([], "a int, route string"), str(out), "route", ["retry", "dead_letter"])
    assert table.columns == ["a", "route"] and table.count() == 0
    assert {p.name for p in out.iterdir() if p.is_dir()} == {"route=retry", "route=dead_letter"}


def test_a_string_function_may_follow_a_user_function(spark):
    df = spark.createDataFrame([(1, "x")], "id long, name string").withColumn("day", F.lit("2020-01-02").cast("date"))
    registry = TransformationRegistry({})
    registry.register("Text", lambda v, p, row: (None, F.concat(F.lit(" "), v.cast("string"))))
    chained = parse_attributes([{"name": "day", "transformations": [{"function": "Text"}, {"function": "Trim"}]}])
    assert df.select(transformed_columns(df, chained, registry)).first()["day"] == "2020-01-02"
    assert non_string_inputs(df, chained, registry) == []
    wrong = parse_attributes([{"name": "id", "transformations": [{"function": "Trim"}]}])
    assert len(non_string_inputs(df, wrong, registry)) == 1


def test_a_new_key_is_stored_before_values_need_it(spark, tmp_path):
    catalog, stored = {1: "a key made up for this test"}, {}
    rows = spark.createDataFrame([(1, "123-45-6789", None)], "id long, ssn string, email string")
    encrypted = encrypt_columns(rows, ["ssn", "email"], catalog)
    (tmp_path / "taken").mkdir()
    with pytest.raises(Exception):
        crypto.rotate_employee_keys(encrypted, catalog, stored.update, str(tmp_path / "taken"))
    assert set(stored) == {1, 2}
    assert decrypt_columns(encrypted, ["ssn", "email"], stored, "id").first()["ssn"] == "123-45-6789"


def _archive(**files: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in files.items():
            archive.writestr(name.replace("__", "/").replace("_xml", ".xml"), text)
    return out.getvalue()

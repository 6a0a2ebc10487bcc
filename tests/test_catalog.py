"""Catalogs inferred from messages."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from vellum.operators import catalog
from vellum.plans import collections
from vellum.sources.tables import stored_schema

MESSAGES = [
    ("a", '{"id": 1, "born": "2020-02-29", "n": 1, "list": [{"x": 1}, {"x": null, "y": true}, null, 3], "m": 1}'),
    ("a", ' {"id": 2, "born": "2021-02-29", "n": 1e2, "list": [], "m": "x", "id": 3, "deep": [[{"z": []}]]}\n'),
    ("a", '{"id": 12345678901234567890123, "born": "2020-01-01", "n": -0.5, "N": "2020-01-01", "gone": null}'),
    ("a", '{"id": 1} {"id": 2}'), ("a", '[{"id": "x"}]'), ("a", '{"id": NaN}'), ("a", '{"id": '), ("a", None), ("a", ""),
    (None, '{"": {"b": 1}}'), (None, "{}"),
]


def test_every_place_has_its_kind_type_and_nullability(spark, monkeypatch):
    monkeypatch.setattr(catalog, "PLACES_HELD", 3)
    found = catalog.infer_catalog(spark.createDataFrame(MESSAGES * 2, "collection string, message string").repartition(3))
    got = {(r.collection, *r.path): (r.kind, r.data_type, r.nullable, r.occurrences // 2) for r in found.collect()}
    assert got == {
        ("a", "id"): ("value", "integer", False, 3), ("a", "born"): ("value", "string", False, 3),
        ("a", "n"): ("value", "float", False, 3), ("a", "N"): ("value", "date", True, 1),
        ("a", "m"): ("union", None, True, 2), ("a", "gone"): ("null", None, True, 0),
        ("a", "list"): ("list", None, True, 2), ("a", "list", "[]"): ("union", None, True, 3),
        ("a", "list", "[]", "x"): ("value", "integer", True, 1), ("a", "list", "[]", "y"): ("value", "boolean", True, 1),
        ("a", "deep"): ("list", None, True, 1), ("a", "deep", "[]"): ("list", None, False, 1),
        ("a", "deep", "[]", "[]"): ("object", None, False, 1), ("a", "deep", "[]", "[]", "z"): ("list", None, False, 1),
        (None, ""): ("object", None, True, 1), (None, "", "b"): ("value", "integer", False, 1)}
    assert catalog.infer_catalog(found.selectExpr("collection", "kind as message").limit(0)).collect() == []


def test_nested_employees_are_described_from_their_messages(spark, tiny):
    rows = {tuple(r.path): r for r in collections.infer_nested_catalog(spark, tiny).where(
        "collection = 'employee_records'").collect()}
    assert rows["id",].data_type == "integer" and not rows["id",].nullable
    assert rows["pay_checks", "[]", "payment_date"].data_type == "date"
    assert rows["phone_numbers", "[]"].kind == "value" and rows["addresses", "[]"].kind == "object"


def test_required_columns_are_not_nullable(spark, tmp_path):
    item = pa.struct([pa.field("a", pa.int64(), nullable=False), pa.field("b", pa.string())])
    schema = pa.schema([pa.field("id", pa.int64(), nullable=False), pa.field("name", pa.string()),
                        pa.field("items", pa.list_(pa.field("element", item)), nullable=False)])
    pq.write_table(pa.table([[1], ["x"], [[{"a": 1, "b": None}]]], schema=schema), tmp_path / "things.parquet")
    rows = collections.catalog_rows("things", stored_schema(spark, str(tmp_path), "things"))
    assert [(path, kind, value, nullable) for _, path, _, kind, value, nullable, _ in rows] == [
        ("id", "value", "integer", False), ("name", "value", "string", True), ("items", "list", None, False),
        ("items.a", "value", "integer", False), ("items.b", "value", "string", True)]

"""Request validation, transformations, nested projection, flattening and JSON messages."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import pytest
from vellum.operators import extract


# Made-up requests: each row is (job_id, source_type, collection, attributes).
REQUESTS = [
    ("ok", "relational", "Employees", '[{"name": "id"}, {"name": "first_name", '
     '"transformations": [{"function": "Trim"}, {"function": "UpperCase"}]}]'),
    ("no-such-collection", "relational", "Nope", '[{"name": "id"}]'),
    ("bad-json", "relational", "Employees", '[{"name": '),
    ("not-a-list", "relational", "Employees", '{"name": "id"}'),
    ("unknown-column", "relational", "Employees", '[{"name": "id"}, {"name": "nope"}]'),
    ("children", "relational", "Employees", '[{"name": "id", "children": [{"name": "x"}]}]'),
    ("unknown-function", "relational", "Employees",
     '[{"name": "id", "transformations": [{"function": "Reverse"}]}]'),
    ("column-before-function", "relational", "Employees",
     '[{"name": "nope", "transformations": [{"function": "Reverse"}]}]'),
    ("nested-ok", "hierarchical", "Employees", '[{"name": "addresses", "children": [{"name": "city"}]}]'),
    ("files", "box", "Documents", '[{"name": "fileName"}]'),
]


def test_messages_render_dates_decimals_and_skip_nulls(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 2, 29), decimal.Decimal("2500"), None)],
        "id long, d date, amount decimal(10,0), note string")
    msg = df.select(extract.to_messages([df[c] for c in df.columns]).alias("m")).first()["m"]
    assert json.loads(msg) == {"id": 1, "d": "2024-02-29", "amount": 2500}
    assert msg.startswith('{"id":1,"d":"2024-02-29"')


NESTED = '{"id":1,"addresses":[{"city":"A","region":"WA"}],"phone_numbers":["1"]}'

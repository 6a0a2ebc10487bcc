"""Parsing queued JSON row messages into typed rows, with a quarantine for the rest."""

from __future__ import annotations

import datetime as dt

from vellum.plans import collections

FIELDS = {"id": "integer", "name": "string", "day": "date"}
TYPES = {"id": "bigint"}

# Made-up message bodies, including malformed ones.
BODIES = [
    ("good", '{"id": 1, "name": "Ann", "day": "2024-02-29"}', None),
    ("missing-field", '{"id": 2}', None),
    ("json-null", '{"id": 3, "name": null}', None),
    ("no-id", '{"name": "x"}', "missing id"),
    ("string-id", '{"id": "4"}', "wrong type for id"),
    ("float-id", '{"id": 4.5}', "wrong type for id"),
    ("bad-date", '{"id": 5, "day": "2024-02-30"}', "wrong type for day"),
    ("date-format", '{"id": 6, "day": "29/02/2024"}', "wrong type for day"),
    ("number-name", '{"id": 7, "name": 12}', "wrong type for name"),
    ("array", '[{"id": 8}]', "not a JSON object"),
    ("garbage", 'not json', "not a JSON object"),
    ("extra-field", '{"id": 9, "other": true}', None),
]


def test_good_rows_are_typed_and_bad_rows_quarantined(spark):
    msgs = spark.createDataFrame([(d, "job", b) for d, b, _ in BODIES],
                                 "delivery_id string, job_id string, body string")
    good, bad = collections.parse_messages(msgs, FIELDS, TYPES)
    got_good = {r["delivery_id"]: (r["id"], r["name"], r["day"]) for r in good.collect()}
    assert got_good == {"good": (1, "Ann", dt.date(2024, 2, 29)), "missing-field": (2, None, None),
                        "json-null": (3, None, None), "extra-field": (9, None, None)}
    got_bad = {r["delivery_id"]: r["reason"] for r in bad.collect()}
    assert got_bad == {d: why for d, _, why in BODIES if why is not None}


def test_round_trip_is_exact_with_awkward_rows(spark):
    # Made-up rows: quotes, backslashes, unicode, control characters, nulls and repeats.
    rows = [(1, 'O"Brien\\', "2020-01-31"), (2, None, None), (3, "Zoë\t\n", "1999-12-31"),
            (3, "Zoë\t\n", "1999-12-31"), (4, "", "2024-02-29")]
    df = spark.createDataFrame(rows, "id long, name string, day string").selectExpr(
        "id", "name", "to_date(day) AS day")
    report = collections.message_round_trip(df, FIELDS, TYPES).first().asDict()
    assert report == {"rows": 5, "parsed": 5, "quarantined": 0, "missing": 0, "extra": 0}

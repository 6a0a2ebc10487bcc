"""Column encryption under versioned keys: round trips, fresh IVs, rotation, bad values."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vellum.functions import crypto

# Made-up keys for the test only.
CATALOG = {1: "first-test-key", 2: "second-test-key", 3: "third-test-key"}


def _people(spark):
    return spark.createDataFrame(
        [(1, "123-45-6789", "a@example.com"), (2, None, "b@example.com"),
         (3, "", "ünïcode@example.com"), (4, "987-65-4321", None)],
        "id long, ssn string, email string")


def test_round_trip_keeps_nulls_and_other_columns(spark):
    df = _people(spark)
    enc = crypto.encrypt_columns(df, ["ssn", "email"], CATALOG)
    rows = enc.orderBy("id").collect()
    assert all(r["ssn"] is None or r["ssn"].startswith("3#") for r in rows)
    assert rows[1]["ssn"] is None and rows[3]["email"] is None
    back = crypto.decrypt_columns(enc, ["ssn", "email"], CATALOG).orderBy("id").collect()
    assert back == df.orderBy("id").collect()


def test_same_text_encrypts_differently(spark):
    df = spark.createDataFrame([(1, "same"), (2, "same")], "id long, v string")
    a, b = [r["v"] for r in crypto.encrypt_columns(df, ["v"], CATALOG).collect()]
    assert a != b
    assert {r["v"] for r in crypto.decrypt_columns(
        spark.createDataFrame([(1, a), (2, b)], "id long, v string"), ["v"], CATALOG).collect()} \
        == {"same"}


def test_mixed_versions_and_rotation(spark):
    df = _people(spark)
    # Encryption draws fresh IVs on every evaluation, so the input is pinned first.
    mixed = spark.createDataFrame(crypto.encrypt_columns_with_versions(
        df, ["ssn", "email"], CATALOG, F.pmod(F.col("id"), F.lit(3)) + 1).collect(), df.schema)
    assert crypto.decrypt_columns(mixed, ["ssn", "email"], CATALOG).orderBy("id").collect() \
        == df.orderBy("id").collect()
    rotated = crypto.rotate_columns(mixed, ["ssn", "email"], CATALOG).orderBy("id").collect()
    before = mixed.orderBy("id").collect()
    for old, new in zip(before, rotated):
        for c in ("ssn", "email"):
            if old[c] is None:
                assert new[c] is None
            elif old[c].startswith("3#"):
                assert new[c] == old[c]
            else:
                assert new[c].startswith("3#")
    newest_only = {3: CATALOG[3]}
    assert crypto.decrypt_columns(spark.createDataFrame(rotated), ["ssn", "email"],
                                  newest_only).orderBy("id").collect() == df.orderBy("id").collect()


def test_catalog_versions():
    catalog, v = crypto.add_key({1: "a", 2: "b"})
    assert v == 3 and catalog[1] == "a" and catalog[2] == "b"
    assert crypto.add_key({})[1] == 1
    with pytest.raises(ValueError):
        crypto.newest_version({})


@pytest.mark.parametrize("bad", ["no-separator", "9#AAAA", "x#AAAA", "1#not base64!"])
def test_unreadable_values_fail_or_count(spark, bad):
    df = spark.createDataFrame([(7, bad)], "id long, v string")
    with pytest.raises(PySparkException):
        crypto.decrypt_columns(df, ["v"], CATALOG).collect()
    row = crypto.decrypt_columns(df, ["v"], CATALOG, tolerant=True).first()
    assert row["v"] is None and row["_undecryptable"] == 1

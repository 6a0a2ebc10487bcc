"""Refreshing and splitting employee tables, their definitions, and encrypted copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from vellum.plans import crypto, definitions, employees
from vellum.plans.collections import EMPLOYEE_FIELDS
from vellum.sinks.keys import load_keys, save_keys
from vellum.sources.tables import read_table


def test_first_delivery_dates_a_message(spark):
    day = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    rows = [("j", "a", day[0], 9), ("j", "a", day[2], 1), ("j", "b", day[1], 5), ("j", "b", day[1], 4)]
    found = employees.first_deliveries(
        spark.createDataFrame(rows, "job_id string, body string, received_at timestamp, delivery_id long"))
    assert {(r.body, r.delivery_id) for r in found.collect()} == {("a", 9), ("b", 4)}


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_refresh_keeps_every_employee_once_and_is_stable(spark, request, tables, tmp_path):
    base = request.getfixturevalue(tables)
    found = employees.refresh_employee_table(spark, base, str(tmp_path / "out"))
    rows = {r.id: r for r in found.collect()}
    stored = {r.id: r for r in read_table(spark, base, "employees").collect()}
    assert found.count() == len(rows) and stored.keys() <= rows.keys()
    assert any(r.refreshed for r in rows.values())
    for key, row in rows.items():
        if not row.refreshed:
            assert all(row[c] == stored[key][c] for c in EMPLOYEE_FIELDS)
    sent = spark.read.parquet(str(tmp_path / "out/messages")).where("outcome = 'parsed'")
    again = employees.refreshed(found, sent)
    assert again.exceptAll(found).isEmpty() and found.exceptAll(again).isEmpty()


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_split_records_hold_every_child(spark, request, tables):
    base = request.getfixturevalue(tables)
    fields = employees.ADDRESS_FIELDS
    expected = {(r.id, tuple(a)) for r in read_table(spark, base, "employee_records").collect()
                for a in r.addresses or [] if a is not None and any(v is not None for v in a)}
    rows = employees.split_employee_records(spark, base).collect()
    assert sorted(((r.employee_id, tuple(r[f] for f in fields)) for r in rows), key=repr) == sorted(expected, key=repr)
    ids = {(r.address_id, tuple(r[f] for f in fields)) for r in rows}
    assert len(ids) == len({i for i, _ in ids}) == len({a for _, a in ids})


def test_invalid_keys_are_named(spark, tmp_path, tiny):
    tables = employees.split_records(read_table(spark, tiny, "employee_records"), str(tmp_path / "out"))
    employees.check_keys(tables)
    with pytest.raises(ValueError, match="paychecks"):
        employees.check_keys(tables | {"paychecks": tables["paychecks"].withColumn("employee_id", F.lit(-1))})


def test_definitions_hold_the_longest_text(spark, tiny):
    rows = definitions.vendor_table_definitions(spark, tiny).collect()
    assert {r.database for r in rows} == set(definitions.DATABASES)
    city = {r.database: r for r in rows if (r.table_name, r.column_name) == ("Addresses", "city")}
    longest = max(len(r.city) for r in read_table(spark, tiny, "addresses").collect())
    assert city["postgresql"].column_type == f"VARCHAR({longest})" and city["oracle"].longest == longest
    link = {r.column_name: r for r in rows if (r.database, r.table_name) == ("mysql", "EmployeeToAddress")}
    assert (link["address_id"].key_position, link["address_id"].parent_table) == (2, "Addresses")
    script = definitions.creation_script("sqlserver", [r.asDict() for r in rows])
    assert script.index("FOREIGN KEY") > script.rindex("CREATE TABLE")


def test_long_text_leaves_the_short_types(spark):
    text = spark.createDataFrame([("x",)], "t string").schema["t"].dataType
    assert definitions.DATABASES["oracle"].column_type(text, 1001, False) == "NCLOB"
    with pytest.raises(ValueError, match="too long for a key"):
        definitions.DATABASES["sqlserver"].column_type(text, 300, True)


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_encrypted_copies_read_back(spark, request, tables, tmp_path):
    base, keys = request.getfixturevalue(tables), str(tmp_path / "keys")
    for r in crypto.encrypt_data_set(spark, base, str(tmp_path / "out"), keys).collect():
        source = read_table(spark, base, r.table_name)
        held = source.where(F.col(r.column_name).isNotNull()).count()
        assert (r.rows, r.encrypted, r.restored) == (source.count(), held, held)
        assert r.key_version == 2
    assert list(load_keys(keys)) == [1, 2]


def test_a_half_written_catalog_is_ignored(tmp_path):
    folder = str(tmp_path / "keys")
    assert load_keys(folder) == {}
    save_keys(folder, {1: "made up for this test"})
    (tmp_path / "keys/000000002.json.part").write_text('{"1": "ma')
    assert load_keys(folder) == {1: "made up for this test"}

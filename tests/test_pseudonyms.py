"""Shareable copies: consistent across tables, free of source values, and the same for the same seed."""

from __future__ import annotations

import re

import pytest

from vellum.plans.pseudonyms import first_name, pseudonymize_data_set
from vellum.sources.tables import HR_TABLES, read_table

SSN = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}")
TABLES = [*HR_TABLES, "employee_records"]


def copied(spark, base, seed, out):
    pseudonymize_data_set(spark, base, seed, str(out))
    return {t: read_table(spark, str(out), t) for t in TABLES}


def personal(tables):
    """The sets of values of each kind, over all tables and nested lists."""
    people = tables["employees"].collect() + tables["employee_records"].collect()
    records = tables["employee_records"].collect()
    return {"ssn": {r.ssn for r in people} - {None}, "email": {r.email for r in people} - {None},
            "phone": ({r.number for r in tables["phone_numbers"].collect()}
                      | {n for r in records for n in r.phone_numbers or []}) - {None}}


def plain(kind, value):
    value = re.sub(r"[\W_]", "", value.lower())
    return re.sub("^1", "", value) if kind == "phone" else value


@pytest.fixture(scope="module")
def copies(spark, odd, tmp_path_factory):
    # A made-up seed for the tests.
    return copied(spark, odd, "first test seed", tmp_path_factory.mktemp("copies") / "out")


def test_new_values_are_distinct_valid_and_unknown_to_the_source(spark, odd, copies):
    source, new = personal({t: read_table(spark, odd, t) for t in TABLES}), personal(copies)
    for kind, values in new.items():
        assert len(values) == len(source[kind]) > 0
        assert not {plain(kind, v) for v in values} & {plain(kind, v) for v in source[kind]}
    assert all(SSN.fullmatch(v) for v in new["ssn"])
    assert all(re.fullmatch(r"\d{3}-\d{3}-\d{4}", v) for v in new["phone"])
    assert all(v == v.lower() and v.count("@") == 1 for v in new["email"])


def test_rows_keep_everything_else_and_equal_values_stay_equal(spark, odd, copies):
    changed = {"employees": {"first_name", "last_name", "ssn", "email"}, "addresses": {"street"},
               "phone_numbers": {"number"}, "employee_records": {"first_name", "last_name", "ssn", "email", "addresses",
                                                                 "phone_numbers"}}
    for name, copy in copies.items():
        source = read_table(spark, odd, name)
        assert copy.schema.simpleString() == source.schema.simpleString()
        kept = [c for c in source.columns if c not in changed.get(name, ())]
        assert sorted(map(repr, copy.select(kept).collect())) == sorted(map(repr, source.select(kept).collect()))
    old = {r.id: r for r in read_table(spark, odd, "employee_records").collect()}
    new = {r.id: r for r in copies["employee_records"].collect()}
    streets, phones = {}, {}
    for i, row in old.items():
        assert len(row.phone_numbers or []) == len(new[i].phone_numbers or [])
        assert (row.ssn is None) == (new[i].ssn is None) and (row.email is None) == (new[i].email is None)
        for a, b in zip(row.phone_numbers or [], new[i].phone_numbers or []):
            assert phones.setdefault(a, b) == b
        for a, b in zip(row.addresses or [], new[i].addresses or []):
            assert (a is None and b is None) or streets.setdefault(a.street, b.street) == b.street and a[1:] == b[1:]
    # The relational tables use the same replacements.
    assert {r.id: r.street for r in copies["addresses"].collect()} == {
        r.id: streets.get(r.street, new_street) for r, new_street in (
            (r, {c.id: c.street for c in copies["addresses"].collect()}[r.id])
            for r in read_table(spark, odd, "addresses").collect())}


def test_the_seed_alone_decides_the_values(spark, odd, copies, tmp_path):
    mixed = tmp_path / "mixed"
    for table in TABLES:
        read_table(spark, odd, table).repartition(5).write.parquet(f"{mixed}/{table}.parquet")
    again = copied(spark, str(mixed), "first test seed", tmp_path / "again")
    other = copied(spark, odd, "second test seed", tmp_path / "other")
    rows = [sorted(map(repr, tables["employee_records"].collect())) for tables in (copies, again, other)]
    assert rows[0] == rows[1] != rows[2]
    assert not personal(copies)["email"] & personal(other)["email"]

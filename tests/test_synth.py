"""Synthetic HR tables: keys, valid unique SSNs, determinism and sizes."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from vellum.functions import synth as S
from vellum.plans import synth

SSN = re.compile(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$")


def test_tables_hold_their_keys(spark, tmp_path):
    employees, folder = synth.employees_relational(spark, 300, seed=5, out_dir=str(tmp_path))
    t = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in
         ["employees", "addresses", "employee_addresses", "phone_numbers", "paychecks"]}
    assert employees.count() == 300
    assert employees.select("id").distinct().count() == 300
    ssns = [r["ssn"] for r in employees.select("ssn").collect()]
    assert len(set(ssns)) == 300 and all(SSN.match(s) for s in ssns)
    ids = t["employees"].select(F.col("id").alias("employee_id"))
    for child in ["employee_addresses", "phone_numbers", "paychecks"]:
        assert t[child].join(ids, "employee_id", "left_anti").count() == 0
    addr_ids = t["addresses"].select(F.col("id").alias("address_id"))
    assert t["employee_addresses"].join(addr_ids, "address_id", "left_anti").count() == 0
    managers = t["employees"].where(F.col("manager_id").isNotNull())
    assert managers.join(ids.withColumnRenamed("employee_id", "manager_id"), "manager_id",
                         "left_anti").count() == 0


def test_values_do_not_depend_on_partitioning(spark):
    a = synth.employees_table(spark, 200, seed=9).orderBy("id").collect()
    b = synth.employees_table(spark, 200, seed=9).repartition(7).orderBy("id").collect()
    c = synth.employees_table(spark, 200, seed=10).orderBy("id").collect()
    assert a == b and a != c


def test_ssns_unique_over_a_large_range(spark):
    ids = spark.range(1, 200_001)
    ssns = ids.select(S.unique_ssn(F.col("id"), 3).alias("ssn"))
    stats = ssns.agg(F.count_distinct("ssn").alias("d"),
                     F.count_if(~F.col("ssn").rlike(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$"))
                     .alias("bad")).first()
    assert stats["d"] == 200_000 and stats["bad"] == 0


def test_ids_beyond_the_numbers_get_their_own_ssns(spark, monkeypatch):
    sizes = [1, 2, 3, 888_931_097, 888_931_098, 10 ** 12, -5, -2 ** 63, 2 ** 63 - 1]
    ids = spark.createDataFrame([(i,) for i in sizes], "id long")
    found = dict(synth.distinct_ssns(ids, 3).collect())
    assert set(found) == set(sizes) and len(set(found.values())) == len(sizes)
    assert all(SSN.match(ssn) for ssn in found.values())
    assert found[2] == spark.range(1).select(S.unique_ssn(F.lit(2), 3)).first()[0]
    # Numbers are scarce here, so that ids meet again and again.
    monkeypatch.setattr(S, "SSN_SPACE", 400)
    many = spark.range(-150, 150)
    found = dict(synth.distinct_ssns(many, 3).collect())
    assert len(set(found.values())) == 300
    assert found == dict(synth.distinct_ssns(many.orderBy(F.desc("id")).repartition(7), 3).collect())


def test_generated_data_passes_the_integrity_report(spark, tiny):
    report = {r["table_name"]: r for r in synth.generated_dataset_integrity(spark, tiny).collect()}
    n = spark.read.parquet(f"{tiny}/employees.parquet").select("id").distinct().count()
    assert {t: report[t]["rows"] for t in report} == {
        "employees": n, "addresses": 2 * n, "employee_addresses": 2 * n,
        "phone_numbers": 2 * n, "paychecks": 10 * n}
    for row in report.values():
        assert (row["identical_repeats"], row["bad_keys"], row["orphan_rows"],
                row["self_references"]) == (0, 0, 0, 0)


def test_generated_values_have_their_forms_and_shares(spark):
    i, n = F.col("id"), 20_000
    rows = spark.range(n).select(
        S.phone(1, i, "p").alias("phone"), S.street(1, i).alias("street"), S.pick(["a", "b"], 1, i, "x").alias("letter"),
        S.email(F.lit("Ada"), F.lit("Holt"), 1, i).alias("email"),
        S.pick_weighted(S.COUNTRY_WEIGHTS, 1, i, "c").alias("country"),
        S.date_between(1, i, "d", 1990, 1991).alias("day")).collect()
    phone = re.compile(r"(\+?1-)?[1-9]\d\d-[1-9]\d\d-\d{4}|\([1-9]\d\d\) [1-9]\d\d-\d{4}|[1-9]\d\d-\d{4}")
    assert all(phone.fullmatch(r.phone) for r in rows)
    way = f"({'|'.join(S.DIRECTIONS)})"
    name = rf"({'|'.join(S.STREET_NAMES)}|[12]?\d?(\d(th|st|nd|rd))) ({'|'.join(S.STREET_TYPES)})"
    street = re.compile(rf"[12]?\d{{1,4}} ({way} {name}|{name} {way})")
    assert all(street.fullmatch(r.street) for r in rows)
    email = re.compile(rf"(ada\.holt|aholt|adah|ada[1-9]\d{{0,3}})@({'|'.join(S.EMAIL_DOMAINS)})")
    assert all(email.fullmatch(r.email) for r in rows) and len({r.email.split("@")[1] for r in rows}) == 4
    assert abs(sum(r.letter == "a" for r in rows) / n - 0.5) < 0.02
    for country, weight in S.COUNTRY_WEIGHTS:
        assert abs(sum(r.country == country for r in rows) / n - weight / 105) < 0.02
    assert {r.day.year for r in rows} == {1990, 1991} and {r.day.day for r in rows} == set(range(1, 29))


def test_nested_and_wide_employees(spark):
    nested = synth.employees_nested(spark, 500, seed=3).collect()
    sizes = {c: {len(r[c] or []) for r in nested} for c in ("phone_numbers", "addresses", "pay_checks")}
    assert sizes == {"phone_numbers": {0, 1, 2, 3}, "addresses": {0, 1, 2}, "pay_checks": set(range(21))}
    assert all(r[c] is None or len(r[c]) for r in nested for c in sizes)
    assert all(2000 <= p.amount < 4000 for r in nested for p in r.pay_checks or [])
    wide = synth.employees_wide(spark, 500, seed=3)
    assert wide.distinct().count() == 500 and len(wide.columns) == 19
    people = {r.id: (r.first_name, r.ssn, r.manager_id) for r in wide.collect()}
    assert people == {r.id: (r.first_name, r.ssn, r.manager_id) for r in nested}

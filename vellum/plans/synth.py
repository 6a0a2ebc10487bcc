"""Synthetic HR data sets generated with ``spark.range``.

The tables have the shapes and distributions of the HR collections: five
related tables with valid keys, a nested employee collection and a wide
one. Sizes follow the employee count of a given data set, so generation
work grows with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions import synth as S
from vellum.plans.quality import dataset_integrity_report
from vellum.session import run_dir
from vellum.sources.tables import read_table

DEFAULT_SEED = 20240605


def _employee_columns(i: Column, seed: int, n: int) -> dict[str, Column]:
    """The eleven employee columns by name; each manager is an earlier employee."""
    first = S.pick(S.FIRST_NAMES, seed, i, "first")
    last = S.pick(S.LAST_NAMES, seed, i, "last")
    manager = F.when((i > 1) & F.lit(n > 1), F.pmod(S.draw(seed, i, "manager"), i - 1) + 1)
    cols = {
        "id": i, "first_name": first, "last_name": last, "ssn": S.unique_ssn(i, seed),
        "email": S.email(first, last, seed, i),
        "hire_date": S.date_between(seed, i, "hire", 2000, 2017),
        "dob": S.date_between(seed, i, "dob", 1950, 1979),
        "nationality": S.pick_weighted(S.NATIONALITY_WEIGHTS, seed, i, "nationality"),
        "salary": S.uniform(seed, i, "salary", 20000, 219999).cast("decimal(10,0)"),
        "commission_pct": S.uniform(seed, i, "commission", 0, 30).cast("decimal(10,0)"),
        "manager_id": manager.cast("long"),
    }
    return {k: v.alias(k) for k, v in cols.items()}


def employees_table(spark: SparkSession, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``Employees``: ids 1..n; each manager is an earlier employee, never oneself."""
    i = F.col("id")
    return spark.range(1, n + 1).select(*_employee_columns(i, seed, n).values())


def addresses_table(spark: SparkSession, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``Addresses``: ids 1..2n, countries by configured weight."""
    i = F.col("id")
    city, region, zip_code = S.city_state_zip(seed, i)
    return spark.range(1, 2 * n + 1).select(
        i.alias("id"), S.street(seed, i).alias("street"), city.alias("city"),
        region.alias("region"), zip_code.alias("postal_code"),
        S.pick_weighted(S.COUNTRY_WEIGHTS, seed, i, "country").alias("country"))


def employee_addresses_table(spark: SparkSession, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``EmployeeToAddress``: 2n unique pairs; address a belongs to employee ceil(a / 2)."""
    a = F.col("id")
    return spark.range(1, 2 * n + 1).select(
        (F.floor((a - 1) / 2) + 1).cast("long").alias("employee_id"), a.alias("address_id"))


def phone_numbers_table(spark: SparkSession, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``PhoneNumbers``: two numbers per employee, never equal."""
    k = F.col("id")
    emp = (F.floor(k / 2) + 1).cast("long")
    parity = F.pmod(k, F.lit(2))
    number = F.when(parity == 0, S.phone(seed, emp, "phone", 0)).otherwise(
        S.phone(seed, emp, "phone", 1))
    return spark.range(0, 2 * n).select(emp.alias("employee_id"), number.alias("number"))


def month_fifth(as_of: dt.date, months_back: Column) -> Column:
    """The 5th of the month ``months_back`` months before ``as_of``'s month."""
    first = F.lit(as_of.replace(day=5))
    return F.add_months(first, -months_back.cast("int"))


def paychecks_table(spark: SparkSession, n: int, seed: int = DEFAULT_SEED,
                    as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """``PayChecks``: ids 1..10n, ten monthly checks per employee going back from last month."""
    p = F.col("id")
    emp = (F.floor((p - 1) / 10) + 1).cast("long")
    back = F.pmod(p - 1, F.lit(10)) + 1
    return spark.range(1, 10 * n + 1).select(
        p.alias("id"), emp.alias("employee_id"), month_fifth(as_of, back).alias("payment_date"),
        S.uniform(seed, p, "pay", 2000, 3999).cast("decimal(10,0)").alias("amount"))


def employees_relational(spark: SparkSession, n: int, seed: int = DEFAULT_SEED,
                         out_dir: str | None = None) -> tuple[DataFrame, str]:
    """All five tables written under ``out_dir``; returns Employees read back and the folder."""
    out_dir = out_dir or run_dir(spark, "relational_employees")
    tables = {"employees": employees_table(spark, n, seed),
              "addresses": addresses_table(spark, n, seed),
              "employee_addresses": employee_addresses_table(spark, n, seed),
              "phone_numbers": phone_numbers_table(spark, n, seed),
              "paychecks": paychecks_table(spark, n, seed)}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
    return spark.read.parquet(f"{out_dir}/employees.parquet"), out_dir


def _distinct_ids(spark: SparkSession, base: str, table: str) -> int:
    return read_table(spark, base, table).agg(F.count_distinct("id")).first()[0]


def generate_relational_employees(spark: SparkSession, base: str) -> DataFrame:
    """Five related synthetic tables sized like the given data set's employee count."""
    employees, _ = employees_relational(spark, _distinct_ids(spark, base, "employees"))
    return employees


def generated_dataset_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Integrity report of a relational data set generated at the given data set's size.

    The generator writes its five tables in the same layout as the given
    ones, so the report reads them directly; every key, repeat, orphan and
    self-manager count of a generated set should be zero.
    """
    _, folder = employees_relational(spark, _distinct_ids(spark, base, "employees"))
    return dataset_integrity_report(spark, folder)


def employees_nested(spark: SparkSession, n: int, seed: int = DEFAULT_SEED,
                     as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Nested employees: 0-3 phones, 0-2 addresses, 0-20 monthly pay checks; empty lists null."""
    i = F.col("id")
    n_phones = S.uniform(seed, i, "n_phones", 0, 3)
    n_addr = S.uniform(seed, i, "n_addr", 0, 2)
    n_pay = S.uniform(seed, i, "n_pay", 0, 20)
    phones = F.transform(F.sequence(F.lit(1), F.greatest(n_phones, F.lit(1)).cast("int")),
                         lambda k: S.phone(seed, i * 4 + k, "nphone"))
    addresses = F.transform(F.sequence(F.lit(1), F.greatest(n_addr, F.lit(1)).cast("int")),
                            lambda k: _nested_address(seed, i * 3 + k))
    pays = F.transform(F.sequence(F.lit(1), F.greatest(n_pay, F.lit(1)).cast("int")),
                       lambda k: F.struct(month_fifth(as_of, k).alias("payment_date"),
                                          S.uniform(seed, i * 21 + k, "npay", 2000, 3999)
                                          .cast("decimal(10,0)").alias("amount")))
    by_name = _employee_columns(i, seed, n)
    return spark.range(1, n + 1).select(
        by_name["id"], by_name["first_name"], by_name["last_name"], by_name["ssn"],
        by_name["email"],
        F.when(n_addr > 0, addresses).alias("addresses"),
        F.when(n_phones > 0, phones).alias("phone_numbers"),
        F.when(n_pay > 0, pays).alias("pay_checks"),
        by_name["hire_date"], by_name["dob"], by_name["nationality"], by_name["salary"],
        by_name["commission_pct"], by_name["manager_id"])


def _nested_address(seed: int, key: Column) -> Column:
    city, region, zip_code = S.city_state_zip(seed, key, "ncsz")
    return F.struct(S.street(seed, key, "nstreet").alias("street"), city.alias("city"),
                    region.alias("region"), zip_code.alias("postal_code"),
                    S.pick_weighted(S.COUNTRY_WEIGHTS, seed, key, "ncountry").alias("country"))


def generate_nested_employees(spark: SparkSession, base: str) -> DataFrame:
    """Nested synthetic employees sized like the given nested collection; full schema written."""
    n = _distinct_ids(spark, base, "employee_records")
    out = run_dir(spark, "nested_employees")
    employees_nested(spark, n).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("id", "phone_numbers", "pay_checks")


def employees_wide(spark: SparkSession, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """One wide table: three phones and an inline address per employee."""
    i = F.col("id")
    city, region, zip_code = S.city_state_zip(seed, i, "wcsz")
    by_name = _employee_columns(i, seed, n)
    return spark.range(1, n + 1).select(
        by_name["id"], by_name["first_name"], by_name["last_name"], by_name["ssn"],
        S.phone(seed, i, "mobile").alias("phone_mobile"),
        S.phone(seed, i, "home").alias("phone_home"),
        S.phone(seed, i, "office").alias("phone_office"),
        by_name["email"],
        S.street(seed, i, "wstreet").alias("addr_street"), city.alias("addr_city"),
        region.alias("addr_region"), zip_code.alias("addr_postal_code"),
        S.pick_weighted(S.COUNTRY_WEIGHTS, seed, i, "wcountry").alias("addr_country"),
        by_name["hire_date"], by_name["dob"], by_name["nationality"], by_name["salary"],
        by_name["commission_pct"], by_name["manager_id"])


def generate_wide_employees(spark: SparkSession, base: str) -> DataFrame:
    """Wide synthetic employees sized like the given employee table; all 19 columns written."""
    n = _distinct_ids(spark, base, "employees")
    out = run_dir(spark, "wide_employees")
    employees_wide(spark, n).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("id", "ssn", "phone_mobile", "phone_home",
                                          "phone_office", "addr_street", "addr_country",
                                          "manager_id")


def distinct_ssns(ids: DataFrame, seed: int) -> DataFrame:
    """(id, synthetic_ssn): a valid SSN for each of the distinct ``ids``, whatever their size or sign.

    Ids from 0 to 888,931,097 have numbers of their own. Any other id draws
    one by its hash; where it is taken, by such an id or a smaller one, it
    draws again. Few do while most numbers are free. More ids than there are
    SSNs fail the job.
    """
    own = F.col("id").isNull() | F.col("id").between(0, S.SSN_SPACE - 1)

    def drawn(turn: int) -> Column:
        return F.pmod(S.draw(seed, F.col("id"), f"ssn {turn}"), F.lit(S.SSN_SPACE))

    ids = ids.select("id", F.when(own, F.col("id")).otherwise(drawn(0)).alias("place"), own.alias("settled"))
    unsettled, turn = not ids.where("not settled").isEmpty(), 0
    if unsettled and ids.count() > S.SSN_SPACE:
        raise ValueError("there are more ids than SSNs")
    first = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("settled"), "id")) == 1
    while unsettled:
        path, turn = run_dir(ids.sparkSession, "ssn_places"), turn + 1
        ids.withColumn("settled", first).write.parquet(path)
        found = ids.sparkSession.read.parquet(path)
        unsettled = not found.where("not settled").isEmpty()
        ids = found.withColumn("place", F.when(F.col("settled"), F.col("place")).otherwise(drawn(turn)))
    return ids.select("id", S.unique_ssn(F.col("place"), seed).alias("synthetic_ssn"))


def assign_synthetic_ssns(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A valid synthetic SSN per distinct employee id, unique and stable for the seed."""
    return distinct_ssns(read_table(spark, base, "employees").select("id").distinct(), seed)

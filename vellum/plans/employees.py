"""Employee tables brought up to date from messages, or built from nested records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.plans.collections import (EMPLOYEE_FIELDS, EMPLOYEE_TYPES, collection_messages,
                                      parse_and_quarantine)
from vellum.plans.quality import duplicate_keys, key_groups, orphans
from vellum.plans.status import latest_by_key
from vellum.session import run_dir
from vellum.sources.tables import FOREIGN_KEYS, PRIMARY_KEYS, read_table

ADDRESS_FIELDS = ["street", "city", "region", "postal_code", "country"]


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each message of a job once, by its exact text, as it was first delivered."""
    first = F.min(F.struct("received_at", "delivery_id")).alias("_first")
    return messages.groupBy("job_id", "body").agg(first).select("job_id", "body", "_first.*")


def refreshed(employees: DataFrame, messages: DataFrame) -> DataFrame:
    """Per id the newest message, or else the stored row, and whether it was ``refreshed``.

    A message replaces the whole row: fields that it leaves out become null.
    ``messages`` holds typed rows with ``received_at`` and ``delivery_id``.
    """
    sent = messages.select(*EMPLOYEE_FIELDS, "received_at", "delivery_id", F.lit(True).alias("refreshed"))
    stored = employees.select(
        *EMPLOYEE_FIELDS, *[F.lit(None).cast(sent.schema[c].dataType).alias(c)
                            for c in ("received_at", "delivery_id")], F.lit(False).alias("refreshed"))
    newest = latest_by_key(sent.unionByName(stored), "id",
                           F.struct("refreshed", "received_at", "delivery_id"))
    return newest.select(*EMPLOYEE_FIELDS, "refreshed")


def refresh_employee_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The employee table with each employee's newest good message in place of the stored row.

    The refreshed table is written to a new folder, so the stored one stays
    whole whatever happens; bad messages are quarantined beside it.
    """
    out_dir = out_dir or run_dir(spark, "refreshed_employees")
    messages = parse_and_quarantine(first_deliveries(collection_messages(spark, base, "Employees")),
                                    EMPLOYEE_FIELDS, EMPLOYEE_TYPES, f"{out_dir}/messages",
                                    keep=["received_at"])
    refreshed(read_table(spark, base, "employees"), messages).write.mode("errorifexists").parquet(
        f"{out_dir}/employees")
    return spark.read.parquet(f"{out_dir}/employees")


def split_records(records: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Nested employee records written as the five related HR tables.

    Addresses equal in all fields, nulls included, are stored once and shared.
    Records that repeat an id become one employee, who keeps the children of all.
    """
    spark, tables = records.sparkSession, {}

    def write(name: str, rows: DataFrame) -> None:
        rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        tables[name] = spark.read.parquet(f"{out_dir}/{name}")

    def children(column: str) -> DataFrame:
        rows = records.select(F.col("id").alias("employee_id"), F.explode(column).alias("_child"))
        return rows.where(F.col("_child").isNotNull())

    # Ids are drawn while a table is written and read back from it, so they never change.
    new_id = F.monotonically_increasing_id().alias("id")
    write("employees", latest_by_key(records.select(*EMPLOYEE_FIELDS), "id", F.struct(*EMPLOYEE_FIELDS)))
    lived = (children("addresses").select("employee_id", *[f"_child.{f}" for f in ADDRESS_FIELDS])
             .where(F.coalesce(*ADDRESS_FIELDS).isNotNull()).distinct())
    write("addresses", lived.select(*ADDRESS_FIELDS).distinct().select(new_id, *ADDRESS_FIELDS))
    places = tables["addresses"].select(F.col("id").alias("address_id"),
                                        *[F.col(f).alias(f"_{f}") for f in ADDRESS_FIELDS])
    same = reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in ADDRESS_FIELDS])
    write("employee_addresses", lived.join(places, same).select("employee_id", "address_id"))
    write("phone_numbers", children("phone_numbers").select(
        "employee_id", F.col("_child").alias("number")).distinct())
    write("paychecks", children("pay_checks").select(new_id, "employee_id", "_child.payment_date",
                                                     "_child.amount"))
    return tables


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise if a primary key is null or repeated, or a child row has no parent.

    Managers are employees' own data rather than children, and may have left.
    """
    problems = [duplicate_keys(key_groups(tables[name].select(*key), key), key, name)
                .select("table_name", F.array_join("key_values", ", ", "null").alias("value"))
                for name, key in PRIMARY_KEYS.items()]
    problems += [orphans(tables[child], column, tables[parent], parent_column)
                 .select(F.lit(child).alias("table_name"), F.col(column).cast("string").alias("value"))
                 for child, column, parent, parent_column in FOREIGN_KEYS if child != parent]
    found = reduce(DataFrame.unionByName, problems).first()
    if found:
        raise ValueError(f"table {found['table_name']} has an invalid key: {found['value']}")


def split_employee_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The nested employee collection as five related tables; returns each employee's addresses."""
    tables = split_records(read_table(spark, base, "employee_records"),
                           out_dir or run_dir(spark, "split_employee_records"))
    check_keys(tables)
    places = tables["addresses"].withColumnRenamed("id", "address_id")
    return tables["employee_addresses"].join(places, "address_id").select(
        "employee_id", "address_id", *ADDRESS_FIELDS)

"""Encrypting, decrypting and re-keying the personal-data columns of employees."""

from __future__ import annotations

from collections.abc import Callable

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions import crypto
from vellum.session import run_dir
from vellum.sinks.keys import load_keys, save_keys
from vellum.sources.tables import read_table

PERSONAL_COLUMNS = ["ssn", "email"]

# Personal columns of each table that holds any, and the column that names a row's employee.
PERSONAL_DATA = {"employees": ("id", ["ssn", "email"]), "phone_numbers": ("employee_id", ["number"]),
                 "employee_records": ("id", ["ssn", "email"])}


def encrypt_employee_columns(employees: DataFrame, catalog: dict[int, str]) -> DataFrame:
    """ssn and email encrypted under the newest key of the catalog."""
    return crypto.encrypt_columns(employees.select("id", *PERSONAL_COLUMNS), PERSONAL_COLUMNS,
                                  catalog)


def decrypt_employee_columns(encrypted: DataFrame, catalog: dict[int, str],
                             tolerant: bool = False) -> DataFrame:
    """ssn and email restored; unreadable values fail the job unless ``tolerant``."""
    return crypto.decrypt_columns(encrypted, PERSONAL_COLUMNS, catalog, "id", tolerant)


def rotate_employee_keys(encrypted: DataFrame, catalog: dict[int, str],
                         save: Callable[[dict[int, str]], None],
                         out_dir: str | None = None) -> tuple[DataFrame, dict[int, str]]:
    """Add a key version, store the catalog, then move every value to it in one commit.

    ``save`` must keep the catalog it gets before it returns: only then are
    values written that need the new key. Returns the rewritten table (read
    back from its folder) and the new catalog, which keeps every old key.
    """
    catalog, _ = crypto.add_key(catalog)
    save(catalog)
    out_dir = out_dir or run_dir(encrypted.sparkSession, "rotated_keys")
    crypto.rotate_columns(encrypted, PERSONAL_COLUMNS, catalog).write.mode(
        "errorifexists").parquet(out_dir)
    return encrypted.sparkSession.read.parquet(out_dir), catalog


def _values(df: DataFrame, key: str, columns: list[str], prefix: str = "") -> DataFrame:
    """(column_name, row_key, value, stored) per row and column; ``stored`` is the column after ``prefix``."""
    return df.select(F.col(key).alias("row_key"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col(prefix + c).alias("stored"))
        for c in columns])).alias("_value")).select("row_key", "_value.*")


def read_back_report(source: DataFrame, encrypted: DataFrame, key: str, columns: list[str],
                     catalog: dict[int, str]) -> DataFrame:
    """Per column: rows, encrypted values, values restored to the source's, and the key version in use.

    Restored values are matched with the source's one to one within each
    employee, so that repeated rows count as often as they are stored.
    """
    both = encrypted.select(key, *columns, *[F.col(c).alias(f"stored_{c}") for c in columns])
    copies = _values(crypto.decrypt_columns(both, columns, catalog, key), key, columns, "stored_")
    counted = (_values(source, key, columns).withColumn("copy", F.lit(0))
               .unionByName(copies.withColumn("copy", F.lit(1)))
               .groupBy("column_name", "row_key", "value")
               .agg(F.count_if(F.col("copy") == 0).alias("sources"), F.sum("copy").alias("copies"),
                    F.max(F.when(F.col("copy") == 1, crypto.version_of(F.col("stored")).cast("int")))
                    .alias("key_version")))
    held = F.col("value").isNotNull()
    return counted.groupBy("column_name").agg(
        F.sum("copies").alias("rows"), F.sum(F.when(held, F.col("copies")).otherwise(0)).alias("encrypted"),
        F.sum(F.when(held, F.least("sources", "copies")).otherwise(0)).alias("restored"),
        F.max("key_version").alias("key_version"))


def encrypt_data_set(spark: SparkSession, base: str, out_dir: str | None = None,
                     keys_dir: str | None = None) -> DataFrame:
    """Encrypted copies of all personal data, moved to a second key and read back.

    Each key is saved in ``keys_dir`` before any value uses it, and each step
    writes new tables, so that every value stays readable after a failure.
    """
    out_dir = out_dir or run_dir(spark, "encrypted_data_set")
    keys_dir = keys_dir or f"{out_dir}/keys"
    copies = {table: read_table(spark, base, table) for table in PERSONAL_DATA}
    for first in (True, False):
        catalog, version = crypto.add_key(load_keys(keys_dir))
        save_keys(keys_dir, catalog)
        for table, (key, columns) in PERSONAL_DATA.items():
            path = f"{out_dir}/key={version}/{table}"
            encrypted = (crypto.encrypt_columns(copies[table], columns, catalog) if first
                         else crypto.rotate_columns(copies[table], columns, catalog, key))
            encrypted.write.mode("errorifexists").parquet(path)
            copies[table] = spark.read.parquet(path)
    catalog = load_keys(keys_dir)
    reports = [read_back_report(read_table(spark, base, table), copies[table], key, columns, catalog)
               .select(F.lit(table).alias("table_name"), "*")
               for table, (key, columns) in PERSONAL_DATA.items()]
    expected = spark.createDataFrame([(t, c) for t, (_, columns) in PERSONAL_DATA.items() for c in columns],
                                     "table_name string, column_name string")
    report = expected.join(reduce(DataFrame.unionByName, reports), ["table_name", "column_name"], "left")
    return report.fillna(0, ["rows", "encrypted", "restored"])

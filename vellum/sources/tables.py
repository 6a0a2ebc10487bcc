"""Reading the stored collections.

A data set folder holds one Parquet file (or folder) per collection. The
extraction service names relational collections in CamelCase; the
hierarchical source exposes the nested employee collection as ``Employees``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Relational collection names as requests spell them, and their stored tables.
RELATIONAL_COLLECTIONS = {
    "Employees": "employees",
    "Addresses": "addresses",
    "EmployeeToAddress": "employee_addresses",
    "PhoneNumbers": "phone_numbers",
    "PayChecks": "paychecks",
}

# Hierarchical collection names and their stored tables.
HIERARCHICAL_COLLECTIONS = {
    "Employees": "employee_records",
}

# Primary key of every HR table, in key order.
PRIMARY_KEYS = {
    "employees": ["id"],
    "addresses": ["id"],
    "employee_addresses": ["employee_id", "address_id"],
    "phone_numbers": ["employee_id", "number"],
    "paychecks": ["id"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("employees", "manager_id", "employees", "id"),
    ("employee_addresses", "employee_id", "employees", "id"),
    ("employee_addresses", "address_id", "addresses", "id"),
    ("phone_numbers", "employee_id", "employees", "id"),
    ("paychecks", "employee_id", "employees", "id"),
]

HR_TABLES = ["employees", "addresses", "employee_addresses", "phone_numbers", "paychecks"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored collection of a data set folder."""
    return spark.read.parquet(table_path(base, name))


def stored_schema(spark: SparkSession, base: str, name: str) -> StructType:
    """A stored collection's schema with the required columns that its first file declares.

    Spark itself takes every column of a Parquet table for nullable.
    """
    table = read_table(spark, base, name)
    files, jvm = table.inputFiles(), spark._jvm
    if not files:
        return table.schema
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(files[0]))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration()))
    try:
        declared = reader.getFooter().getFileMetaData().getSchema()
    finally:
        reader.close()
    converter = jvm.org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter(
        spark._jsparkSession.sessionState().conf())
    return StructType.fromJson(json.loads(converter.convert(declared).json()))


def scan(spark: SparkSession, base: str, collection: str, hierarchical: bool = False) -> DataFrame:
    """Read a collection by its request name; unknown names raise ``unknownCollection``."""
    names = HIERARCHICAL_COLLECTIONS if hierarchical else RELATIONAL_COLLECTIONS
    if collection not in names:
        from vellum.operators.extract import ExtractionError
        raise ExtractionError("unknownCollection", f"unknown collection {collection!r}")
    return read_table(spark, base, names[collection])

"""Definitions of the HR tables for the databases that they are loaded into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.session import run_dir
from vellum.sinks.databases import DATABASES
from vellum.sinks.jdbc import longest_texts
from vellum.sources.tables import FOREIGN_KEYS, PRIMARY_KEYS, RELATIONAL_COLLECTIONS, read_table


# Columns outside the primary keys that always hold a value.
REQUIRED = {("paychecks", "employee_id")}

DEFINITION_SCHEMA = ("database string, table_name string, column_name string, position int, "
                     "column_type string, longest int, nullable boolean, key_position int, "
                     "parent_table string")


def table_definitions(tables: dict[str, DataFrame]) -> list[dict]:
    """One definition per database, table and column, with types that hold every value."""
    names = {table: name for name, table in RELATIONAL_COLLECTIONS.items()}
    parents = {(child, column): names[parent] for child, column, parent, _ in FOREIGN_KEYS}
    found = []
    for table, df in tables.items():
        longest, key = longest_texts(df), PRIMARY_KEYS[table]
        for position, field in enumerate(df.schema, start=1):
            column = field.name
            found += [{
                "database": vendor, "table_name": names[table], "column_name": column, "position": position,
                "column_type": database.column_type(field.dataType, longest.get(column), column in key),
                "longest": longest.get(column),
                "nullable": column not in key and (table, column) not in REQUIRED,
                "key_position": key.index(column) + 1 if column in key else None,
                "parent_table": parents.get((table, column)),
            } for vendor, database in DATABASES.items()]
    return found


def creation_script(vendor: str, definitions: list[dict]) -> str:
    """SQL that creates the tables with their primary keys, and then declares foreign keys."""
    database, tables = DATABASES[vendor], {}
    for column in definitions:
        if column["database"] == vendor:
            tables.setdefault(column["table_name"], []).append(column)
    creates, links = [], []
    for table, columns in tables.items():
        lines = [f"  {database.quoted(c['column_name'])} {c['column_type']}{'' if c['nullable'] else ' NOT NULL'}"
                 for c in columns]
        key = sorted((c for c in columns if c["key_position"]), key=lambda c: c["key_position"])
        lines.append(f"  PRIMARY KEY ({', '.join(database.quoted(c['column_name']) for c in key)})")
        creates.append(f"CREATE TABLE {database.quoted(table)} (\n" + ",\n".join(lines)
                       + f"\n){database.table_options};")
        links += [f"ALTER TABLE {database.quoted(table)} ADD FOREIGN KEY ({database.quoted(c['column_name'])}) "
                  f"REFERENCES {database.quoted(c['parent_table'])} ({database.quoted('id')});"
                  for c in columns if c["parent_table"]]
    return "\n".join(creates + links)


def vendor_table_definitions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The HR tables' columns for each database; writes one creation script per database."""
    found = table_definitions({table: read_table(spark, base, table)
                               for table in RELATIONAL_COLLECTIONS.values()})
    scripts = [(vendor, creation_script(vendor, found)) for vendor in DATABASES]
    spark.createDataFrame(scripts, "database string, script string").write.mode(
        "errorifexists").partitionBy("database").text(out_dir or run_dir(spark, "table_definitions"))
    columns = [name.split()[0] for name in DEFINITION_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row[c] for c in columns) for row in found], DEFINITION_SCHEMA)

"""Value cleaning jobs over the HR tables: the service's transformations as columns.

Each job is one narrow projection (no shuffle) except where it deduplicates
employees by id or counts shared values, which shuffle once on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vellum.functions import countries, text
from vellum.functions.types import normalize_type
from vellum.sources.tables import read_table

TRIMMED_NAMES_SQL = r"""
SELECT id,
       regexp_replace(first_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS first_name,
       regexp_replace(last_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS last_name
FROM employees
"""

TITLE_CASED_CITIES_SQL = r"""
SELECT id,
       array_to_string(list_transform(string_split(lower(city), ' '),
                       lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS city
FROM addresses
"""

SSN_CHECKS_SQL = r"""
WITH e AS (SELECT DISTINCT id, ssn FROM employees),
shared AS (SELECT ssn, count(DISTINCT id) AS ids FROM e WHERE ssn IS NOT NULL GROUP BY ssn)
SELECT e.id, e.ssn,
       CASE WHEN e.ssn IS NULL THEN NULL
            ELSE regexp_full_match(e.ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}')
                 AND substr(e.ssn, 1, 3) NOT IN ('000', '666') AND substr(e.ssn, 1, 1) <> '9'
                 AND substr(e.ssn, 5, 2) <> '00' AND substr(e.ssn, 8, 4) <> '0000' END AS valid,
       coalesce(s.ids > 1, false) AS shared
FROM e LEFT JOIN shared s ON e.ssn = s.ssn
"""


def trim_text_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Employee names with control characters and spaces stripped from both ends."""
    emp = read_table(spark, base, "employees")
    return emp.select("id", text.trim_control("first_name").alias("first_name"),
                      text.trim_control("last_name").alias("last_name"))


def upper_case_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Address regions and employee last names upper-cased, stacked as (source, id, column, value)."""
    addr = read_table(spark, base, "addresses").select(
        F.lit("addresses").alias("source"), "id", F.lit("region").alias("column_name"),
        text.upper_case("region").alias("value"))
    emp = read_table(spark, base, "employees").select(
        F.lit("employees").alias("source"), "id", F.lit("last_name").alias("column_name"),
        text.upper_case("last_name").alias("value"))
    return addr.unionByName(emp)


def title_case_cities(spark: SparkSession, base: str) -> DataFrame:
    """Address cities in title case."""
    return read_table(spark, base, "addresses").select(
        "id", text.title_case("city").alias("city"))


def normalize_country_codes(spark: SparkSession, base: str) -> DataFrame:
    """Address countries mapped to ISO alpha-2 codes."""
    aliases = countries.country_aliases(spark)
    return read_table(spark, base, "addresses").select(
        "id", "country", countries.country_code("country", aliases).alias("country_code"))


def lookup_nationality_codes(spark: SparkSession, base: str) -> DataFrame:
    """Employee nationalities resolved against every country alias, ignoring case.

    The alias table (a few hundred rows, a fixed bound) is broadcast; employees
    are deduplicated by id first, since repeated rows are identical.
    """
    aliases = countries.country_alias_frame(spark)
    emp = read_table(spark, base, "employees").select("id", "nationality").dropDuplicates(["id"])
    joined = emp.join(F.broadcast(aliases), F.lower(emp["nationality"]) == aliases["alias_key"],
                      "left")
    return joined.select("id", "nationality", F.col("alpha2").alias("code"),
                         F.col("alpha2").isNotNull().alias("matched"))


def standardize_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Every address through the cleaning chain: trim, title-case city, upper-case region, code country."""
    aliases = countries.country_aliases(spark)
    addr = read_table(spark, base, "addresses")
    return addr.select(
        "id",
        text.trim_control("street").alias("street"),
        text.title_case(text.trim_control("city")).alias("city"),
        text.upper_case(text.trim_control("region")).alias("region"),
        text.trim_control("postal_code").alias("postal_code"),
        countries.country_code("country", aliases).alias("country_code"))


def validate_ssns(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's SSN checked for shape and issued ranges, and flagged when shared."""
    emp = read_table(spark, base, "employees").select("id", "ssn").dropDuplicates(["id"])
    shared = (emp.where(F.col("ssn").isNotNull()).groupBy("ssn")
              .agg(F.count_distinct("id").alias("_ids")))
    return (emp.join(shared, "ssn", "left")
            .select("id", "ssn", text.is_valid_ssn("ssn").alias("valid"),
                    F.coalesce(F.col("_ids") > 1, F.lit(False)).alias("shared")))


def normalize_column_types(catalog: DataFrame, column: str = "vendor_type") -> DataFrame:
    """A column catalog with each vendor type name mapped to one of the nine value types."""
    if not isinstance(catalog.schema[column].dataType, StringType):
        raise TypeError(f"{column} must be a string column")
    return catalog.withColumn("data_type", normalize_type(column))

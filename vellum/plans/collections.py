"""Nested and relational views of the HR collections, the metadata catalog and
row messages parsed back into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DataType, DateType,
                               DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructType, TimestampType)

from vellum.functions.json import json_document
from vellum.operators.catalog import infer_catalog
from vellum.operators.extract import parse_attributes, to_messages
from vellum.operators.nested import flatten, nested_messages, unnest
from vellum.plans.quality import with_one_row
from vellum.sinks.parts import write_parts
from vellum.session import run_dir
from vellum.sources.tables import read_table, stored_schema

UNNESTED_PAY_CHECKS_SQL = """
SELECT id AS employee_id, CAST(pos AS INTEGER) AS position, pc.payment_date, pc.amount
FROM (SELECT id, unnest(pay_checks) AS pc, unnest(range(1, len(pay_checks) + 1)) AS pos
      FROM employee_records WHERE pay_checks IS NOT NULL)
WHERE pc IS NOT NULL
"""


# Employees with their linked addresses, phone numbers and pay checks as lists.
NESTED_EMPLOYEES_SQL = """
WITH emp AS (SELECT DISTINCT ON (id) id, first_name, last_name FROM employees),
addr AS (
  SELECT l.employee_id AS id,
         list(struct_pack(street := a.street, city := a.city, region := a.region,
                          postal_code := a.postal_code, country := a.country)
              ORDER BY a.id) AS addresses
  FROM (SELECT DISTINCT employee_id, address_id FROM employee_addresses) l
  JOIN addresses a ON a.id = l.address_id
  GROUP BY l.employee_id),
ph AS (
  SELECT employee_id AS id, list_sort(list(DISTINCT number)) AS phone_numbers
  FROM phone_numbers WHERE number IS NOT NULL GROUP BY employee_id),
pay AS (
  SELECT employee_id AS id,
         list(struct_pack(payment_date := payment_date, amount := amount)
              ORDER BY payment_date NULLS LAST, pid, amount) AS pay_checks
  FROM (SELECT DISTINCT id AS pid, employee_id, payment_date, amount FROM paychecks) p
  GROUP BY employee_id)
SELECT e.id, e.first_name, e.last_name, addr.addresses, ph.phone_numbers, pay.pay_checks
FROM emp e LEFT JOIN addr ON addr.id = e.id LEFT JOIN ph ON ph.id = e.id
LEFT JOIN pay ON pay.id = e.id
"""


# The test spec id, addresses(city, country), pay_checks(amount) flattened with "_".
FLATTENED_EMPLOYEES_SQL = """
SELECT id, list_transform(addresses, lambda a: a.city) AS addresses_city,
       list_transform(addresses, lambda a: a.country) AS addresses_country,
       list_transform(pay_checks, lambda p: p.amount) AS pay_checks_amount
FROM employee_records
"""


def nest_employees(employees: DataFrame, addresses: DataFrame, links: DataFrame,
                   phones: DataFrame, paychecks: DataFrame) -> DataFrame:
    """Employees with their addresses, phone numbers and pay checks as lists.

    Each child list is one aggregate keyed by employee id (sorted with
    ``array_sort`` on a struct whose first fields are the order key), then
    joined to the distinct employees; an empty list is null.
    """
    emp = employees.dropDuplicates(["id"])
    addr_fields = ["street", "city", "region", "postal_code", "country"]
    linked = (links.select("employee_id", "address_id").distinct()
              .join(addresses.select(F.col("id").alias("address_id"), *addr_fields), "address_id"))
    addr = linked.groupBy("employee_id").agg(
        F.array_sort(F.collect_list(F.struct("address_id", *addr_fields))).alias("_a"))
    addr = addr.select(F.col("employee_id").alias("id"), F.transform(
        "_a", lambda e: F.struct(*[e.getField(f).alias(f) for f in addr_fields])).alias("addresses"))
    ph = (phones.groupBy("employee_id")
          .agg(F.array_sort(F.collect_set("number")).alias("phone_numbers"))
          .withColumnRenamed("employee_id", "id"))
    pay = (paychecks.select("id", "employee_id", "payment_date", "amount").distinct()
           .groupBy("employee_id")
           .agg(F.array_sort(F.collect_list(F.struct(
               F.col("payment_date").isNull().alias("_late"), "payment_date",
               F.col("id").alias("_id"), "amount"))).alias("_p")))
    pay = pay.select(F.col("employee_id").alias("id"), F.transform(
        "_p", lambda e: F.struct(e.getField("payment_date").alias("payment_date"),
                                 e.getField("amount").alias("amount"))).alias("pay_checks"))
    return emp.join(addr, "id", "left").join(ph, "id", "left").join(pay, "id", "left")


def nest_employee_tables(spark: SparkSession, base: str) -> DataFrame:
    """Nested employee objects built from the five relational HR tables."""
    t = {n: read_table(spark, base, n) for n in
         ["employees", "addresses", "employee_addresses", "phone_numbers", "paychecks"]}
    nested = nest_employees(t["employees"], t["addresses"], t["employee_addresses"],
                            t["phone_numbers"], t["paychecks"])
    return nested.select("id", "first_name", "last_name", "addresses", "phone_numbers",
                         "pay_checks")


FLATTEN_SPEC = [{"name": "id"},
                {"name": "addresses", "children": [{"name": "city"}, {"name": "country"}]},
                {"name": "pay_checks", "children": [{"name": "amount"}]}]


def flatten_nested_employees(spark: SparkSession, base: str, sep: str = "_") -> DataFrame:
    """Requested children of nested employee attributes as ``parent_child`` columns."""
    return flatten(read_table(spark, base, "employee_records"), parse_attributes(FLATTEN_SPEC), sep)


def unnest_pay_checks(spark: SparkSession, base: str) -> DataFrame:
    """One relational row per pay check of the nested employee records."""
    return unnest(read_table(spark, base, "employee_records"), "id", "pay_checks", "employee_id")


# ---------------------------------------------------------------------------
# Metadata catalog
# ---------------------------------------------------------------------------

# Key roles of the HR collections' attributes; everything else has none.
KEY_ROLES = {
    ("employees", "id"): "primary", ("addresses", "id"): "primary",
    ("paychecks", "id"): "primary", ("employee_records", "id"): "primary",
    ("phone_numbers", "number"): "primary",
    ("employees", "manager_id"): "foreign", ("employee_records", "manager_id"): "foreign",
    ("paychecks", "employee_id"): "foreign",
    ("employee_addresses", "employee_id"): "both", ("employee_addresses", "address_id"): "both",
    ("phone_numbers", "employee_id"): "both",
}

CATALOG_COLLECTIONS = ["employees", "addresses", "employee_addresses", "phone_numbers",
                       "paychecks", "employee_records"]


def value_type(dtype: DataType) -> str | None:
    """The service's value type of a Spark type, or None."""
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        return "integer"
    if isinstance(dtype, DecimalType):
        return "decimal"
    if isinstance(dtype, (DateType, TimestampType)):
        return "date"
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, BinaryType):
        return "binary"
    if isinstance(dtype, BooleanType):
        return "boolean"
    if isinstance(dtype, (DoubleType, FloatType)):
        return "float"
    return None


def catalog_rows(collection: str, schema: StructType, prefix: str = "") -> list[tuple]:
    """(collection, path, position, kind, data_type, nullable, key_role) per attribute path."""
    rows = []
    for pos, f in enumerate(schema.fields, start=1):
        path = f"{prefix}{f.name}"
        dtype = f.dataType
        element = dtype.elementType if isinstance(dtype, ArrayType) else None
        if isinstance(dtype, StructType):
            kind, vtype = "object", None
        elif isinstance(dtype, ArrayType):
            kind = "list"
            vtype = None if isinstance(element, (StructType, ArrayType)) else value_type(element)
        else:
            kind, vtype = "value", value_type(dtype)
        role = KEY_ROLES.get((collection, path), "none")
        rows.append((collection, path, pos, kind, vtype, f.nullable, role))
        if isinstance(dtype, StructType):
            rows += catalog_rows(collection, dtype, path + ".")
        elif isinstance(element, StructType):
            rows += catalog_rows(collection, element, path + ".")
    return rows


def catalog_collections(spark: SparkSession, base: str) -> DataFrame:
    """The attribute catalog of every HR collection, from the stored schemas."""
    rows = []
    for name in CATALOG_COLLECTIONS:
        rows += catalog_rows(name, stored_schema(spark, base, name))
    return spark.createDataFrame(
        rows, "collection string, path string, position int, kind string, data_type string, "
              "nullable boolean, key_role string")


# ---------------------------------------------------------------------------
# Row messages
# ---------------------------------------------------------------------------

def is_json_object(body: Column) -> Column:
    """True when the body is exactly one JSON object."""
    return F.coalesce(F.schema_of_variant(json_document(body)).startswith("OBJECT"), F.lit(False))


def _json_type(value: Column, raw: Column) -> Column:
    """JSON type name of a variant value; ``raw`` is its source text for numbers."""
    t = F.schema_of_variant(value)
    integral = raw.rlike(r"^-?[0-9]+\z")
    return (F.when(t == "STRING", "string").when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null").when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(t.isin("DOUBLE", "FLOAT"), "float")
            .when(t.startswith("DECIMAL"), F.when(integral, "integer").otherwise("float")))


def last_raw_value(raw: Column, key: Column) -> Column:
    """Source text of the last value of ``key`` in a body parsed as a string map."""
    values = F.transform(F.filter(F.map_entries(raw), lambda e: e["key"] == key),
                         lambda e: e["value"])
    return F.try_element_at(values, F.lit(-1))


def _with_duplicate_keys(spark: SparkSession):
    """Variant parsing that keeps the last of repeated keys, as JSON readers usually do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def message_attributes(messages: DataFrame) -> DataFrame:
    """(job_id, attribute, json_type) per top-level key of every delivery.

    A body that is not one JSON object gives one row with attribute null and
    type ``malformed``. Repeated keys count once, with their last value.
    """
    _with_duplicate_keys(messages.sparkSession)
    v = json_document(F.col("body"))
    obj = is_json_object(F.col("body"))
    raw = F.from_json(F.col("body"), "map<string,string>")
    base = messages.select("delivery_id", "job_id", "body", obj.alias("_obj"), v.alias("_v"),
                           raw.alias("_raw"))
    bad = base.where(~F.col("_obj")).select(
        "job_id", F.lit(None).cast("string").alias("attribute"), F.lit("malformed").alias("json_type"))
    good = base.where(F.col("_obj")).select(
        "job_id", "_raw",
        F.explode(F.col("_v").cast("map<string,variant>")).alias("attribute", "_value"))
    last_raw = last_raw_value(F.col("_raw"), F.col("attribute"))
    typed = good.select("job_id", "attribute",
                        _json_type(F.col("_value"), F.coalesce(last_raw, F.lit(""))).alias("json_type"))
    return typed.unionByName(bad)


def infer_message_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Per job: each top-level attribute of the queued messages, its JSON types and counts."""
    attrs = message_attributes(read_table(spark, base, "queue_messages"))
    return attrs.groupBy("job_id", "attribute", "json_type").agg(
        F.count(F.lit(1)).alias("messages"))


def infer_nested_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalog of the nested employees and of all queued rows, at any depth, from their messages alone."""
    records = read_table(spark, base, "employee_records")
    jobs = read_table(spark, base, "extraction_jobs").select("job_id", "collection")
    queued = read_table(spark, base, "queue_messages").join(jobs, "job_id", "left")
    return infer_catalog(records.select(F.lit("employee_records").alias("collection"),
                                        nested_messages(records, []).alias("message")).unionByName(
        queued.select("collection", F.col("body").alias("message"))))


EMPLOYEE_FIELDS = {"id": "integer", "first_name": "string", "last_name": "string",
                   "ssn": "string", "email": "string", "hire_date": "date", "dob": "date",
                   "nationality": "string", "salary": "integer", "commission_pct": "integer",
                   "manager_id": "integer"}
EMPLOYEE_TYPES = {"id": "bigint", "salary": "decimal(10,0)", "commission_pct": "decimal(10,0)",
                  "manager_id": "bigint"}

PAYCHECK_FIELDS = {"id": "integer", "employee_id": "integer", "payment_date": "date",
                   "amount": "integer"}
PAYCHECK_TYPES = {"id": "bigint", "employee_id": "bigint", "amount": "decimal(10,0)"}


def checked_messages(messages: DataFrame, fields: dict[str, str],
                     spark_types: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Every message with its typed fields and ``reason`` (null for a good message).

    A body is good when it is one JSON object with an integer ``id`` and
    every present field has its declared JSON type; dates must be valid
    ``yyyy-MM-dd`` strings. Missing fields and JSON nulls give null. ``keep``
    names further columns of the deliveries to pass on.
    """
    _with_duplicate_keys(messages.sparkSession)
    body = F.col("body")
    v = json_document(body)
    raw = F.from_json(body, "map<string,string>")
    df = messages.select("delivery_id", "job_id", *keep, "body", v.alias("_v"), raw.alias("_raw"),
                         is_json_object(body).alias("_obj"))
    checks = [(~F.col("_obj"), F.lit("not a JSON object"))]
    values = {}
    for name, kind in fields.items():
        # Key names are matched exactly through a bracketed path.
        field = F.variant_get(F.col("_v"), f"$['{name}']", "variant")
        rawv = last_raw_value(F.col("_raw"), F.lit(name))
        jt = _json_type(field, F.coalesce(rawv, F.lit("")))
        present = field.isNotNull() & (jt != "null")
        if kind == "integer":
            target = spark_types.get(name, "bigint")
            typed = F.try_variant_get(F.col("_v"), f"$['{name}']", target)
            ok = ~present | ((jt == "integer") & typed.isNotNull())
            values[name] = F.when(present, typed)
        elif kind == "date":
            s = F.try_variant_get(F.col("_v"), f"$['{name}']", "string")
            d = F.try_to_date(s, "yyyy-MM-dd")
            ok = ~present | ((jt == "string") & s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
                             & d.isNotNull())
            values[name] = F.when(present, d)
        else:
            s = F.try_variant_get(F.col("_v"), f"$['{name}']", "string")
            ok = ~present | (jt == "string")
            values[name] = F.when(present, s)
        if name == "id":
            checks.append((~present, F.lit("missing id")))
        checks.append((~ok, F.lit(f"wrong type for {name}")))
    reason = None
    for cond, why in checks:
        reason = F.when(cond, why) if reason is None else reason.when(cond, why)
    return df.select("delivery_id", "job_id", *keep, "body", reason.alias("reason"),
                     *[values[n].alias(n) for n in fields])


def parse_messages(messages: DataFrame, fields: dict[str, str],
                   spark_types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Typed rows of good messages and the quarantined rest with a reason.

    Both are filters of ``checked_messages``; a job that needs both should
    write that frame once (see ``parse_and_quarantine``) rather than run the
    parse twice.
    """
    checked = checked_messages(messages, fields, spark_types)
    good = checked.where(F.col("reason").isNull()).select("delivery_id", "job_id", *fields)
    bad = checked.where(F.col("reason").isNotNull()).select("delivery_id", "job_id", "body",
                                                             "reason")
    return good, bad


def collection_messages(spark: SparkSession, base: str, collection: str) -> DataFrame:
    jobs = read_table(spark, base, "extraction_jobs").where(
        (F.col("collection") == collection) & (F.col("source_type") == "relational")
    ).select("job_id")
    return read_table(spark, base, "queue_messages").join(jobs, "job_id", "left_semi")


def parse_and_quarantine(messages: DataFrame, fields: dict[str, str],
                         spark_types: dict[str, str], out_dir: str,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Parse once, writing ``outcome=parsed`` and ``outcome=quarantine`` in one pass.

    Parsed rows keep their typed fields, quarantined rows their body and
    reason. Returns the parsed rows read back.
    """
    checked = checked_messages(messages, fields, spark_types, keep)
    good = F.col("reason").isNull()
    staged = checked.select(
        "delivery_id", "job_id", *keep,
        *[F.when(good, F.col(n)).alias(n) for n in fields],
        F.when(~good, F.col("body")).alias("body"), "reason",
        F.when(good, "parsed").otherwise("quarantine").alias("outcome"))
    return (write_parts(staged, out_dir, "outcome", ["parsed", "quarantine"])
            .where("outcome = 'parsed'").select("delivery_id", "job_id", *keep, *fields))


def _parse_and_quarantine(spark: SparkSession, base: str, collection: str, fields, types,
                          name: str) -> DataFrame:
    return parse_and_quarantine(collection_messages(spark, base, collection), fields, types,
                                run_dir(spark, name))


def parse_employee_messages(spark: SparkSession, base: str) -> DataFrame:
    """Queued Employees messages as typed rows; bad ones quarantined with a reason."""
    return _parse_and_quarantine(spark, base, "Employees", EMPLOYEE_FIELDS, EMPLOYEE_TYPES,
                                 "parse_employee_messages")


def parse_paycheck_messages(spark: SparkSession, base: str) -> DataFrame:
    """Queued PayChecks messages as typed rows; bad ones quarantined with a reason."""
    return _parse_and_quarantine(spark, base, "PayChecks", PAYCHECK_FIELDS, PAYCHECK_TYPES,
                                 "parse_paycheck_messages")


def message_round_trip(rows: DataFrame, fields: dict[str, str], spark_types: dict[str, str],
                       job_id: str = "round-trip") -> DataFrame:
    """Rows turned into JSON row messages and parsed back, compared with the input.

    The comparison is a multiset difference in one aggregate: input rows
    count +1 and parsed rows -1 per distinct row, so repeated rows and nulls
    are compared exactly and partial sums combine before the shuffle. One
    row: rows, parsed, quarantined, missing (input rows not returned) and
    extra (returned rows not in the input).
    """
    names = list(fields)
    msgs = rows.select(F.lit(job_id).alias("job_id"),
                       F.monotonically_increasing_id().cast("string").alias("delivery_id"),
                       to_messages([F.col(n) for n in names]).alias("body"))
    good, bad = parse_messages(msgs, fields, spark_types)
    source = rows.select(*[F.col(n).cast(good.schema[n].dataType) for n in names])
    tagged = (source.select(*names, F.lit(1).alias("_in"), F.lit(0).alias("_out"))
              .unionByName(good.select(*names, F.lit(0).alias("_in"), F.lit(1).alias("_out"))))
    per_row = tagged.groupBy(*names).agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
    report = per_row.agg(
        F.coalesce(F.sum("_in"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_out"), F.lit(0)).alias("parsed"),
        F.coalesce(F.sum(F.greatest(F.col("_in") - F.col("_out"), F.lit(0))), F.lit(0))
        .alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("_out") - F.col("_in"), F.lit(0))), F.lit(0))
        .alias("extra"))
    return with_one_row(report, bad.agg(F.count(F.lit(1)).alias("quarantined"))).select(
        "rows", "parsed", "quarantined", "missing", "extra")


def employee_message_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every employee row published as a row message and parsed back, checked for equality."""
    return message_round_trip(read_table(spark, base, "employees"), EMPLOYEE_FIELDS,
                              EMPLOYEE_TYPES)

"""Shareable copies of the HR tables in which invented values replace personal ones.

A value is known by a keyed hash only: the same text gives the same invented
value in every table, and nobody without the secret seed can tell which. The
seed reaches Spark as a row of data, so no query plan shows it.

Names, streets and email addresses follow from the hash alone. Social security
and phone numbers are too short for that to keep them apart, so each distinct
hash gets a number of its own among those that the tables do not hold.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions import synth
from vellum.operators.sampling import with_global_position
from vellum.plans.quality import with_one_row
from vellum.session import run_dir
from vellum.sources.tables import HR_TABLES, read_table

# Phone numbers from 200-000-0000 on; their order is scattered by an odd step that shares no factor with them.
PHONE_SPACE, PHONE_STEP = 8 * 10 ** 9, 618_033_989


def _secret(spark: SparkSession, seed: str) -> DataFrame:
    """One row with the two padded keys of HMAC-SHA-256 and a place to start counting numbers from."""
    key = hashlib.sha256(seed.encode()).digest()
    pads = [bytes(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C)]
    offset = int.from_bytes(hashlib.sha256(key).digest()[:6], "big")
    return spark.createDataFrame([(*pads, offset)], "_inner binary, _outer binary, _offset long")


def _token(kind: str, value: Column) -> Column:
    """The keyed hash of a value of one kind in hexadecimal, null for null."""
    text = F.concat(F.lit(f"{kind}:"), value).cast("binary")
    return F.sha2(F.concat("_outer", F.unhex(F.sha2(F.concat("_inner", text), 256))), 256)


def _name(kind: str, names: list[str]) -> Callable[[Column], Column]:
    def invented(value: Column) -> Column:
        at = F.pmod(synth.draw(0, _token(kind, value), kind), F.lit(len(names))).cast("int")
        listed = F.array(*map(F.lit, names))
        new = F.get(listed, at)
        # Nobody keeps their own name by chance.
        return F.when(F.lower(new) == F.lower(value), F.get(listed, (at + 1) % len(names))).when(value.isNotNull(), new)
    return invented


first_name = _name("first_name", synth.FIRST_NAMES)
last_name = _name("last_name", synth.LAST_NAMES)


def email(value: Column) -> Column:
    """An invented address; half of the hash keeps it apart from all others."""
    token = _token("email", value)
    name = F.lower(F.concat(synth.pick(synth.FIRST_NAMES, 0, token, "first"), synth.pick(synth.LAST_NAMES, 0, token, "last")))
    return F.when(value.isNotNull(), F.concat(name, F.lit("."), F.substring(token, 1, 32), F.lit("@"),
                                            synth.pick(synth.EMAIL_DOMAINS, 0, token, "domain")))


def street(value: Column) -> Column:
    return F.when(value.isNotNull(), synth.street(0, _token("street", value)))


def _ssn(place: Column) -> Column:
    return synth.unique_ssn(F.pmod(place, F.lit(synth.SSN_SPACE)), 0)


def _phone(place: Column) -> Column:
    number = F.pmod(F.pmod(place, F.lit(PHONE_SPACE)) * PHONE_STEP, F.lit(PHONE_SPACE)) + 2 * 10 ** 9
    return F.regexp_replace(number.cast("string"), "^(...)(...)(....)$", "$1-$2-$3")


def _plain(value: Column) -> Column:
    """A number without case, spaces and punctuation."""
    return F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]", "")


def _numbers(kind: str, values: DataFrame, secret: DataFrame, number: Callable[[Column], Column],
             space: int, plain: Callable[[Column], Column] = _plain) -> DataFrame:
    """(token, new): a number of its own for each distinct ``value``, none of them held by ``values``.

    Twice as many numbers as values are laid out, of which each value can rule
    out one. Both sides are numbered in an order that does not depend on how
    rows are divided; what is stored for that holds hashes or new numbers only.
    """
    values = values.where("value is not null").distinct()
    tokens = with_global_position(with_one_row(values, secret).select(_token(kind, F.col("value")).alias("token")),
                                  ["token"])
    wanted = tokens.count()
    if 2 * wanted > space:
        raise ValueError(f"too few numbers to replace {wanted} values of {kind}")
    laid_out = with_one_row(values.sparkSession.range(2 * wanted), secret).select(
        number(F.col("id") + F.col("_offset")).alias("new"))
    held = values.select(plain(F.col("value")).alias("held")).distinct()
    free = laid_out.join(held, _plain(F.col("new")) == F.col("held"), "left_anti")
    return tokens.join(with_global_position(free, ["new"]), "position").select("token", "new")


def _renumbered(df: DataFrame, column: str, kind: str, numbers: DataFrame, key: str) -> DataFrame:
    """``df``, which holds the secret, with the new numbers in ``column``."""
    # Rows without a value match nothing; their key spreads them over all tasks.
    token = F.coalesce(_token(kind, F.col(column)), F.concat(F.lit("none "), F.col(key)))
    return (df.withColumn("token", token).join(numbers, "token", "left")
            .withColumn(column, F.col("new")).drop("token", "new"))


def _renumbered_lists(df: DataFrame, column: str, kind: str, numbers: DataFrame, key: str) -> DataFrame:
    """The same for a column that holds lists: each distinct list looks its numbers up once."""
    df = df.withColumn("tokens", F.transform(column, lambda value: _token(kind, value)))
    lists = df.where(F.size("tokens") > 0).select("tokens").distinct()
    found = (lists.select("tokens", F.explode(F.array_distinct("tokens")).alias("token")).join(numbers, "token")
             .groupBy("tokens").agg(F.map_from_entries(F.collect_list(F.struct("token", "new"))).alias("found"))
             .withColumnRenamed("tokens", "list"))
    own = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.concat(F.lit("none "), F.col(key))))
    return (df.withColumn("own", own).join(found, F.col("own") == F.col("list"), "left")
            .withColumn(column, F.transform("tokens", lambda token: F.try_element_at("found", token)))
            .drop("tokens", "own", "list", "found"))


def pseudonymize(tables: dict[str, DataFrame], seed: str) -> dict[str, DataFrame]:
    """The HR ``tables``, each row with invented values in place of personal ones.

    Names, social security numbers, email addresses, phone numbers and streets
    are replaced, in nested lists too; keys and all else stay. Nulls stay null.
    Equal texts of one kind get equal values in all tables; different numbers
    and addresses get different ones, none of which the tables hold already.
    The same seed and tables give the same copies.
    """
    spark = tables["employees"].sparkSession
    secret = _secret(spark, seed)
    records = tables["employee_records"]

    def together(*columns: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, columns).toDF("value")

    ssns = _numbers("ssn", together(tables["employees"].select("ssn"), records.select("ssn")),
                    secret, _ssn, synth.SSN_SPACE)
    phones = _numbers("phone", together(tables["phone_numbers"].select("number"),
                                        records.select(F.explode("phone_numbers"))),
                      secret, _phone, PHONE_SPACE, lambda value: F.regexp_replace(_plain(value), "^1", ""))
    person = {"first_name": first_name(F.col("first_name")), "last_name": last_name(F.col("last_name")),
              "email": email(F.col("email"))}
    keyed = {name: with_one_row(df, secret) for name, df in tables.items()}
    copies = tables | {
        "employees": _renumbered(keyed["employees"].withColumns(person), "ssn", "ssn", ssns, "id"),
        "addresses": keyed["addresses"].withColumn("street", street(F.col("street"))),
        "phone_numbers": _renumbered(keyed["phone_numbers"], "number", "phone", phones, "employee_id"),
        "employee_records": _renumbered_lists(
            _renumbered(keyed["employee_records"].withColumns(person | {"addresses": F.transform(
                "addresses", lambda a: F.when(a.isNotNull(), a.withField("street", street(a["street"]))))}),
                "ssn", "ssn", ssns, "id"), "phone_numbers", "phone", phones, "id"),
    }
    return {name: copies[name].select(df.columns) for name, df in tables.items()}


def pseudonymize_data_set(spark: SparkSession, base: str, seed: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """A shareable copy of all HR tables with invented personal values; returns its employees.

    Without a ``seed`` a fresh one is drawn and forgotten. The copies below
    ``out_dir`` form a data set folder of their own.
    """
    out_dir = out_dir or run_dir(spark, "pseudonymous_data_set")
    tables = {name: read_table(spark, base, name) for name in [*HR_TABLES, "employee_records"]}
    for name, copy in pseudonymize(tables, seed or secrets.token_urlsafe(32)).items():
        copy.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
    return read_table(spark, out_dir, "employees")

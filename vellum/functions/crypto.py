"""Column encryption under a versioned key catalog.

A value is stored as ``version#base64(IV + ciphertext)``: AES-128 in CBC
mode with PKCS5 padding and a fresh random IV, the key being the first 16
bytes of SHA-1 of the key string. The newest (largest) version encrypts;
decryption picks the key by each value's prefix.

Key bytes never appear in query plans: the catalog becomes a one-row table
holding a version-to-key map, built from local data and broadcast.
"""

from __future__ import annotations

import hashlib
import secrets
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def derive_key(key: str) -> bytes:
    """AES-128 key bytes of a catalog key string."""
    return hashlib.sha1(key.encode("utf-8")).digest()[:16]


def newest_version(catalog: dict[int, str]) -> int:
    if not catalog:
        raise ValueError("the key catalog is empty")
    return max(catalog)


def add_key(catalog: dict[int, str], key: str | None = None) -> tuple[dict[int, str], int]:
    """A catalog with one more version (largest + 1, or 1 when empty); old keys kept."""
    version = max(catalog) + 1 if catalog else 1
    updated = dict(catalog)
    updated[version] = key if key is not None else secrets.token_urlsafe(24)
    return updated, version


def key_frame(spark: SparkSession, catalog: dict[int, str]) -> DataFrame:
    """One row holding ``_keys``: map from version to derived key bytes."""
    rows = [(int(v), derive_key(k)) for v, k in sorted(catalog.items())]
    entries = spark.createDataFrame(rows, "version int, key binary")
    return entries.agg(F.map_from_entries(F.collect_list(F.struct("version", "key")))
                       .alias("_keys"))


def _attach_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(keys.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def _b64(binary: Column) -> Column:
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


def encrypt_value(value: Column, key: Column, version: int | Column) -> Column:
    ciphertext = F.aes_encrypt(F.encode(value, "UTF-8"), key, F.lit("CBC"), F.lit("PKCS"))
    prefix = F.lit(f"{version}#") if isinstance(version, int) else F.concat(
        version.cast("string"), F.lit("#"))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(prefix, _b64(ciphertext)))


def encrypt_columns(df: DataFrame, columns: Sequence[str], catalog: dict[int, str]) -> DataFrame:
    """Encrypt ``columns`` under the newest key; nulls stay null, other columns unchanged."""
    version = newest_version(catalog)
    keyed = _attach_keys(df, key_frame(df.sparkSession, catalog))
    key = F.element_at(F.col("_keys"), F.lit(version))
    out = keyed.select(*[encrypt_value(F.col(c), key, version).alias(c) if c in columns
                         else F.col(c) for c in df.columns])
    return out


def encrypt_columns_with_versions(df: DataFrame, columns: Sequence[str], catalog: dict[int, str],
                                  version: Column) -> DataFrame:
    """Encrypt each row under the catalog version given by ``version`` (a catalog key)."""
    keyed = _attach_keys(df, key_frame(df.sparkSession, catalog))
    key = F.element_at(F.col("_keys"), version.cast("int"))
    return keyed.select(*[encrypt_value(F.col(c), key, version.cast("int")).alias(c)
                          if c in columns else F.col(c) for c in df.columns])


def decrypt_value(value: Column, keys: Column) -> tuple[Column, Column]:
    """(plaintext, ok) of one ``version#base64`` value; ``ok`` is false when it cannot be read."""
    has_sep = F.instr(value, "#") > 0
    prefix = F.substring_index(value, "#", 1)
    version = F.when(has_sep & prefix.rlike(r"^[0-9]{1,9}\z"), prefix.cast("int"))
    body = F.substring(value, F.instr(value, "#") + 1, 1 << 30)
    key = F.when(version.isNotNull(), F.try_element_at(keys, version))
    raw = F.when(key.isNotNull(), F.try_aes_decrypt(F.try_to_binary(body, F.lit("base64")), key,
                                                    F.lit("CBC"), F.lit("PKCS")))
    plain = F.decode(raw, "UTF-8")
    ok = value.isNull() | raw.isNotNull()
    return plain, ok


def decrypt_columns(df: DataFrame, columns: Sequence[str], catalog: dict[int, str],
                    row_id: str = "id", tolerant: bool = False) -> DataFrame:
    """Decrypt ``columns`` by each value's version prefix.

    A value without ``#``, with an unknown or non-numeric version, or that
    fails to decrypt fails the job naming the row; with ``tolerant`` it
    becomes null and ``_undecryptable`` counts the bad values of the row.
    """
    keyed = _attach_keys(df, key_frame(df.sparkSession, catalog))
    keys = F.col("_keys")
    out_cols, bad = [], []
    for c in df.columns:
        if c not in columns:
            out_cols.append(F.col(c))
            continue
        plain, ok = decrypt_value(F.col(c), keys)
        if tolerant:
            out_cols.append(F.when(ok, plain).alias(c))
            bad.append(F.when(ok, 0).otherwise(1))
        else:
            out_cols.append(F.when(ok, plain).otherwise(F.raise_error(F.concat(
                F.lit(f"cannot decrypt column {c} of row {row_id}="),
                F.col(row_id).cast("string")))).alias(c))
    if tolerant:
        total = bad[0]
        for b in bad[1:]:
            total = total + b
        out_cols.append(total.alias("_undecryptable"))
    return keyed.select(*out_cols)


def version_of(value: Column) -> Column:
    return F.when(F.instr(value, "#") > 0, F.substring_index(value, "#", 1))


def rotate_columns(df: DataFrame, columns: Sequence[str], catalog: dict[int, str],
                   row_id: str = "id") -> DataFrame:
    """Re-encrypt values not under the newest version; values already under it stay identical."""
    newest = newest_version(catalog)
    keyed = _attach_keys(df, key_frame(df.sparkSession, catalog))
    keys = F.col("_keys")
    new_key = F.element_at(keys, F.lit(newest))
    out_cols = []
    for c in df.columns:
        if c not in columns:
            out_cols.append(F.col(c))
            continue
        value = F.col(c)
        plain, ok = decrypt_value(value, keys)
        checked = F.when(ok, plain).otherwise(F.raise_error(F.concat(
            F.lit(f"cannot decrypt column {c} of row {row_id}="), F.col(row_id).cast("string"))))
        rewritten = encrypt_value(checked, new_key, newest)
        out_cols.append(F.when(value.isNull() | (version_of(value) == F.lit(str(newest))), value)
                        .otherwise(rewritten).alias(c))
    return keyed.select(*out_cols)

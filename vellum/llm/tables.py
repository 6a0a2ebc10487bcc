"""Table access and intermediate tables of the corpus operators."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import vellum
from vellum.session import run_dir

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package where it is not installed, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(vellum.__file__).parent
    path = os.path.join(tempfile.mkdtemp(prefix="vellum-"), "vellum.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for module in sorted(root.rglob("*.py")):
            archive.write(module, module.relative_to(root.parent))
    context.addPyFile(path)
    _shipped.add(context.applicationId)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``."""
    ship_package(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later reads start from the written files, so a lost executor costs only
    its running tasks, and no earlier stage is repeated.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

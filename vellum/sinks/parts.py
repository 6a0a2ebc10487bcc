"""Tables split into one folder for each value of a column, empty ones included."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from vellum.sources.files import filesystem_for


def write_parts(df: DataFrame, out_dir: str, column: str, values: Sequence[str]) -> DataFrame:
    """Write ``df`` as Parquet folders ``column=value`` and return the written table.

    Each of ``values`` gets a folder, also where no row has it.
    """
    df.write.mode("errorifexists").partitionBy(column).parquet(out_dir)
    filesystem, root = filesystem_for(out_dir)
    for value in values:
        filesystem.create_dir(f"{root}/{column}={value}", recursive=True)
    return df.sparkSession.read.schema(df.schema).parquet(out_dir)

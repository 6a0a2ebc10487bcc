"""The catalog of collections, inferred from their JSON messages alone.

Each place in the messages has a count for every kind of value seen there.
Counts add up, whatever the order: each task sums those of its own messages,
and one aggregation sums the tasks'.
"""

from __future__ import annotations

import datetime
import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The task functions travel to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ["objects", "lists", "booleans", "integers", "floats", "dates", "strings", "nulls"]
COUNT_SCHEMA = "collection string, path array<string>, " + ", ".join(f"{kind} long" for kind in KINDS)

# The step from a list to its elements.
ELEMENT = "[]"

# Places that a task counts at once; messages that use values as names have ever new ones.
PLACES_HELD = 100_000

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _refused(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _is_date(text: str) -> bool:
    if not DATE.fullmatch(text):
        return False
    try:
        datetime.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def _kind(value) -> int:
    """The place of a value's kind in ``KINDS``."""
    if isinstance(value, dict):
        return 0
    if isinstance(value, list):
        return 1
    if isinstance(value, bool):
        return 2
    if isinstance(value, (int, float)):
        return 3 if isinstance(value, int) else 4
    if isinstance(value, str):
        return 5 if _is_date(value) else 6
    return 7


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Of numbers only the notation matters; reading long ones would be slow or fail.
    decoder = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refused)
    found: dict[tuple[str | None, tuple[str, ...]], list[int]] = {}

    def rows() -> pd.DataFrame:
        table = [(collection, list(path), *counts) for (collection, path), counts in found.items()]
        found.clear()
        return pd.DataFrame(table, columns=["collection", "path", *KINDS])

    for batch in batches:
        for collection, message in zip(batch["collection"], batch["message"]):
            try:
                value = decoder.decode(message)
            except (TypeError, ValueError):
                continue
            if not isinstance(value, dict):
                continue
            places = [((), value)]
            while places:
                path, value = places.pop()
                found.setdefault((collection, path), [0] * len(KINDS))[_kind(value)] += 1
                if isinstance(value, dict):
                    places += [((*path, name), child) for name, child in value.items()]
                elif isinstance(value, list):
                    places += [((*path, ELEMENT), child) for child in value]
            if len(found) > PLACES_HELD:
                yield rows()
    if found:
        yield rows()


def infer_catalog(messages: DataFrame) -> DataFrame:
    """(collection, path, kind, data_type, nullable, occurrences) of every place in (collection, message).

    ``path`` lists the attribute names from the outside in; the elements of a
    list are a place of their own, with the step ``[]`` after the list's path.
    ``kind`` is object, list, value, union where these or unlike values mix, or
    null where nothing but null was seen. ``data_type`` of values is boolean,
    integer, float (also mixed with integers), date (yyyy-MM-dd only) or string
    (also mixed with dates). A place is nullable if it holds null somewhere, or
    if an object around it lacks it. ``occurrences`` counts the other values.

    Messages other than one JSON object are skipped. Of names repeated in one
    object the last counts.
    """
    counts = messages.select("collection", "message").mapInPandas(_counts, COUNT_SCHEMA).groupBy(
        "collection", "path").agg(*[F.sum(kind).alias(kind) for kind in KINDS])
    around = counts.select(F.col("collection").alias("owner"), F.col("path").alias("around"),
                           F.col("objects").alias("possible"))
    steps = F.size("path")
    placed = counts.where(steps > 0).join(
        around, F.col("collection").eqNullSafe(F.col("owner"))
        & (F.slice("path", F.lit(1), steps - 1) == F.col("around")))
    number, text = F.col("integers") + F.col("floats"), F.col("dates") + F.col("strings")
    seen = F.col("objects") + F.col("lists") + F.col("booleans") + number + text
    data_type = (F.when(F.col("booleans") == seen, "boolean").when(F.col("integers") == seen, "integer")
                 .when(number == seen, "float").when(F.col("dates") == seen, "date").when(text == seen, "string"))
    kind = (F.when(seen == 0, "null").when(F.col("objects") == seen, "object").when(F.col("lists") == seen, "list")
            .when(data_type.isNotNull(), "value").otherwise("union"))
    lacking = (F.element_at("path", -1) != ELEMENT) & (F.col("possible") > seen + F.col("nulls"))
    return placed.select("collection", "path", kind.alias("kind"), F.when(kind == "value", data_type).alias("data_type"),
                         ((F.col("nulls") > 0) | lacking).alias("nullable"), seen.alias("occurrences"))

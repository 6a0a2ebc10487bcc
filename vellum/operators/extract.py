"""Extraction requests: attribute specs, validation, transformations, messages.

A request names one collection, an ordered list of attributes (each with
optional children and transformations) and a scope. Validation runs on the
request and the collection's schema only, before any row is read. Projection
and transformations compile to ordinary Column expressions, so the whole
extraction is one lazy plan that Catalyst prunes down to the named columns.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vellum.functions import countries, text


class ExtractionError(Exception):
    """A request that cannot run; ``code`` is the service's error code."""

    def __init__(self, code: str, message: str = ""):
        super().__init__(f"{code}: {message}" if message else code)
        self.code = code


@dataclass(frozen=True)
class TransformationCall:
    function: str
    parameters: tuple[str, ...] = ()


@dataclass(frozen=True)
class Attribute:
    name: str
    children: tuple["Attribute", ...] = ()
    transformations: tuple[TransformationCall, ...] = ()


def _attribute_from(obj: dict) -> Attribute:
    if not isinstance(obj, dict) or not isinstance(obj.get("name"), str):
        raise ExtractionError("invalidDataExtractionSpec", "attribute without a name")
    children = tuple(_attribute_from(c) for c in (obj.get("children") or []))
    calls = []
    for t in obj.get("transformations") or []:
        if not isinstance(t, dict) or not isinstance(t.get("function"), str):
            raise ExtractionError("invalidDataExtractionSpec", "transformation without a function")
        params = t.get("parameters") or []
        if isinstance(params, dict):
            params = list(params.values())
        calls.append(TransformationCall(t["function"], tuple(str(p) for p in params)))
    return Attribute(obj["name"], children, tuple(calls))


def parse_attributes(spec: str | Sequence[dict] | None) -> list[Attribute]:
    """Attributes from the request's JSON list (a string or parsed objects)."""
    if spec is None:
        return []
    if isinstance(spec, str):
        try:
            spec = json.loads(spec)
        except ValueError as exc:
            raise ExtractionError("invalidDataExtractionSpec", "attributes are not JSON") from exc
    if not isinstance(spec, list):
        raise ExtractionError("invalidDataExtractionSpec", "attributes are not a list")
    return [_attribute_from(a) for a in spec]


# A transformation receives the current value, the call's parameters and an
# accessor for other columns of the same row; it returns the attribute's new
# name (None keeps it) and the new value.
TransformFn = Callable[[Column, Sequence[str], Callable[[str], Column]], tuple[str | None, Column]]


@dataclass(frozen=True)
class Transformation:
    name: str
    description: str
    fn: TransformFn
    strings_only: bool = True


@dataclass
class TransformationRegistry:
    """Transformations found by exact name: the built-ins plus user functions."""

    aliases: dict[str, str]
    _entries: dict[str, Transformation] = field(default_factory=dict)

    def __post_init__(self):
        aliases = self.aliases
        self.register("Trim", lambda v, p, row: (None, text.trim_control(v)),
                      "Strips characters U+0000..U+0020 from both ends", strings_only=True)
        self.register("UpperCase", lambda v, p, row: (None, text.upper_case(v)),
                      "Upper-cases a string", strings_only=True)
        self.register("CountryCode", lambda v, p, row: (None, countries.country_code(v, aliases)),
                      "Country name, alpha-3 or alpha-2 code to alpha-2", strings_only=True)

    def register(self, name: str, fn: TransformFn, description: str = "",
                 strings_only: bool = False) -> None:
        self._entries[name] = Transformation(name, description, fn, strings_only)

    def get(self, name: str) -> Transformation | None:
        return self._entries.get(name)

    def names(self) -> list[str]:
        return list(self._entries)


def validate_flat(schema: StructType, attributes: Sequence[Attribute],
                  registry: TransformationRegistry) -> None:
    """Check a relational request: per attribute in order, its column, children, functions."""
    columns = set(schema.fieldNames())
    for attr in attributes:
        if attr.name not in columns:
            raise ExtractionError("unknownColumn", attr.name)
        if attr.children:
            raise ExtractionError("invalidDataExtractionSpec", f"children on column {attr.name}")
        for call in attr.transformations:
            if registry.get(call.function) is None:
                raise ExtractionError("unknownTransformation", call.function)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _transformed(df: DataFrame, attr: Attribute, registry: TransformationRegistry,
                 job_label: str = "") -> tuple[Column, list[Column]]:
    """The attribute's final aliased value, and the values of other types that string functions get."""
    value, name, wrong = _quoted(attr.name), attr.name, []
    for call in attr.transformations:
        t = registry.get(call.function)
        if t is None:
            raise ExtractionError("unknownTransformation", call.function)
        if t.strings_only and not isinstance(df.select(value).schema[0].dataType, StringType):
            wrong.append(value)
            value = F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
                F.raise_error(F.lit(f"{call.function} needs a string value: "
                                    f"attribute {attr.name} {job_label}".strip())))
        new_name, value = t.fn(value, call.parameters, _quoted)
        name = new_name or name
    return value.alias(name), wrong


def transformed_columns(df: DataFrame, attributes: Sequence[Attribute],
                        registry: TransformationRegistry, job_label: str = "") -> list[Column]:
    """One aliased Column per attribute, with its transformations applied in order.

    Each function gets the previous one's result. A string-only transformation
    on a non-string value fails the Spark job through ``raise_error``; a null
    value passes through.
    """
    return [_transformed(df, attr, registry, job_label)[0] for attr in attributes]


def non_string_inputs(df: DataFrame, attributes: Sequence[Attribute],
                      registry: TransformationRegistry) -> list[Column]:
    """Values of other types that reach string-only functions; any non-null one fails the job."""
    return [wrong[0] for attr in attributes if (wrong := _transformed(df, attr, registry)[1])]


def to_messages(columns: Sequence[Column]) -> Column:
    """One JSON object per row: keys in order, null values left out.

    Dates render as yyyy-MM-dd and DECIMAL(p, 0) as integer numbers.
    """
    return F.to_json(F.struct(*columns))

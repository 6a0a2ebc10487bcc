"""String transformations as Column functions (JVM-side, inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 (controls and space), stripped by Trim; \z anchors
# at the very end so a trailing line separator cannot hide padding.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Social security number: area not 000, 666 or 9xx; group not 00; serial not 0000.
_VALID_SSN = r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_control(col: Column | str) -> Column:
    """Strip every leading and trailing character U+0000..U+0020; null stays null."""
    return F.regexp_replace(_c(col), _EDGE_CONTROL, "")


def upper_case(col: Column | str) -> Column:
    """Locale-free full Unicode upper-casing (ß becomes SS)."""
    return F.upper(_c(col))


def title_case(col: Column | str) -> Column:
    """Capitalize each space-separated word and lower-case the rest; spaces kept."""
    return F.initcap(_c(col))


def is_valid_ssn(col: Column | str) -> Column:
    """True for a well-formed issued SSN ``ddd-dd-dddd``; null for null."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c.rlike(_VALID_SSN))


def is_blank(col: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    c = _c(col)
    return c.isNull() | ~c.rlike(r"\P{javaWhitespace}")

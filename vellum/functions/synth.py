"""Deterministic synthetic values as Column expressions.

Every value is drawn from a hash of (seed, row id, field name), so a table
generated from ``spark.range`` is the same for any partitioning and needs no
shared state: uniqueness comes from arithmetic on the id, not from sets.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word lists of this generator (invented for synthetic data).
FIRST_NAMES = ["Ada", "Bela", "Cyra", "Dario", "Elin", "Farid", "Greta", "Hugo", "Ines", "Jonas",
               "Kira", "Luca", "Mara", "Nils", "Olga", "Pavel", "Quinn", "Rosa", "Sami", "Tara",
               "Umar", "Vera", "Wim", "Xenia", "Yusuf", "Zoe", "Arlo", "Bryn", "Cleo", "Dov"]
LAST_NAMES = ["Abbot", "Brandt", "Castell", "Dunmore", "Eklund", "Fairley", "Garrow", "Holt",
              "Ibsen", "Jarvis", "Kellan", "Lindqvist", "Moreau", "Nakata", "Okafor", "Pereira",
              "Quist", "Rasmussen", "Sandoval", "Thorne", "Ulrich", "Varga", "Whitlock", "Yoder",
              "Zeller", "Ashby", "Bianchi", "Calder", "Drummond", "Esposito"]
EMAIL_DOMAINS = ["mailhub.example", "postbox.example", "workmail.example", "inbox.example"]
STREET_NAMES = ["Alder", "Birch", "Cedar", "Dogwood", "Elm", "Fir", "Hawthorn", "Juniper",
                "Laurel", "Maple", "Oak", "Pine", "Rowan", "Spruce", "Willow", "Lake", "Hill",
                "Meadow", "River", "Sunset"]
STREET_TYPES = ["St", "Ave", "Rd", "Blvd", "Ln", "Dr", "Ct", "Way", "Pl", "Ter"]
DIRECTIONS = ["N", "S", "E", "W", "NE", "NW", "SE", "SW"]
# (city, region, postal code prefix) triples of this generator.
CITY_STATE_ZIP = [("Springfield", "IL", "627"), ("Riverton", "WY", "825"), ("Fairview", "OR", "970"),
                  ("Greenville", "SC", "296"), ("Madison", "WI", "537"), ("Clinton", "IA", "527"),
                  ("Georgetown", "TX", "786"), ("Salem", "MA", "019"), ("Franklin", "TN", "370"),
                  ("Ashland", "KY", "411"), ("Dover", "DE", "199"), ("Burlington", "VT", "054")]

# Configured weights: nationality out of 100, address country out of 105.
NATIONALITY_WEIGHTS = [("Australia", 3), ("Brazil", 9), ("China", 12), ("France", 6),
                       ("Germany", 8), ("India", 18), ("USA", 37), ("Ukraine", 7)]
COUNTRY_WEIGHTS = [("France", 6), ("Germany", 8), ("India", 18), ("UK", 23), ("USA", 43),
                   ("Ukraine", 7)]

# Valid SSN parts: areas 001-899 without 666, groups 01-99, serials 0001-9999.
SSN_AREAS, SSN_GROUPS, SSN_SERIALS = 898, 99, 9999
SSN_SPACE = SSN_AREAS * SSN_GROUPS * SSN_SERIALS


def draw(seed: int, row_id: Column, field: str) -> Column:
    """A non-negative 63-bit draw for one field of one row."""
    return F.xxhash64(F.lit(seed), row_id, F.lit(field)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uniform(seed: int, row_id: Column, field: str, lo: int, hi: int) -> Column:
    """An integer in [lo, hi]."""
    return (F.pmod(draw(seed, row_id, field), F.lit(hi - lo + 1)) + lo).cast("long")


def pick(values: Sequence, seed: int, row_id: Column, field: str) -> Column:
    """A uniform choice from ``values``."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, row_id, field), F.lit(len(values))) + 1).cast("int"))


def pick_weighted(weights: Sequence[tuple[str, int]], seed: int, row_id: Column, field: str) -> Column:
    """A choice by cumulative integer weight."""
    total = sum(w for _, w in weights)
    u = F.pmod(draw(seed, row_id, field), F.lit(total))
    out, bound = None, 0
    for value, w in weights:
        bound += w
        out = F.when(u < bound, F.lit(value)) if out is None else out.when(u < bound, F.lit(value))
    return out


def _coprime_multiplier(seed: int, modulus: int) -> int:
    a = (seed * 2654435761 + 40503) % modulus or 1
    while math.gcd(a, modulus) != 1:
        a = (a + 1) % modulus or 1
    return a


def unique_ssn(row_id: Column, seed: int) -> Column:
    """A valid SSN that is distinct for distinct ids from 0 to 888,931,097; other ids fail the job.

    The id is mapped by an affine permutation of the valid SSN space, then
    split into area, group and serial (area 666 skipped).
    """
    a = _coprime_multiplier(seed, SSN_SPACE)
    b = (seed * 97 + 13) % SSN_SPACE
    row_id = row_id.cast("long")
    within = F.when(row_id.isNull() | row_id.between(0, SSN_SPACE - 1), row_id).otherwise(
        F.raise_error(F.concat(F.lit("no SSN is left for id "), row_id.cast("string"))).cast("long"))
    k = F.pmod(within * F.lit(a) + F.lit(b), F.lit(SSN_SPACE))
    serial = F.pmod(k, F.lit(SSN_SERIALS)) + 1
    group = F.pmod(F.floor(k / SSN_SERIALS), F.lit(SSN_GROUPS)) + 1
    area0 = F.floor(k / (SSN_SERIALS * SSN_GROUPS)) + 1
    area = F.when(area0 >= 666, area0 + 1).otherwise(area0)
    return F.format_string("%03d-%02d-%04d", area.cast("int"), group.cast("int"), serial.cast("int"))


def email(first: Column, last: Column, seed: int, row_id: Column) -> Column:
    """Lower-case ``first.last``, ``flast``, ``firstl`` or ``first`` plus 1-1000, at a listed domain."""
    f, l_ = F.lower(first), F.lower(last)
    style = F.pmod(draw(seed, row_id, "email_style"), F.lit(4))
    local = (F.when(style == 0, F.concat_ws(".", f, l_))
             .when(style == 1, F.concat(F.substring(f, 1, 1), l_))
             .when(style == 2, F.concat(f, F.substring(l_, 1, 1)))
             .otherwise(F.concat(f, uniform(seed, row_id, "email_n", 1, 1000).cast("string"))))
    return F.concat(local, F.lit("@"), pick(EMAIL_DOMAINS, seed, row_id, "email_domain"))


def phone(seed: int, row_id: Column, field: str, line_parity: int | None = None) -> Column:
    """One of five US formats; area and exchange never start with 0.

    ``line_parity`` fixes the parity of the line number so that two phones
    of one person never coincide.
    """
    area = uniform(seed, row_id, field + "_a", 100, 999)
    exch = uniform(seed, row_id, field + "_e", 100, 999)
    line = uniform(seed, row_id, field + "_l", 0, 9999)
    if line_parity is not None:
        line = F.pmod(line, F.lit(5000)) * 2 + line_parity
    style = F.pmod(draw(seed, row_id, field + "_s"), F.lit(5))
    a, e, n = area.cast("int"), exch.cast("int"), line.cast("int")
    return (F.when(style == 0, F.format_string("%03d-%03d-%04d", a, e, n))
            .when(style == 1, F.format_string("(%03d) %03d-%04d", a, e, n))
            .when(style == 2, F.format_string("1-%03d-%03d-%04d", a, e, n))
            .when(style == 3, F.format_string("+1-%03d-%03d-%04d", a, e, n))
            .otherwise(F.format_string("%03d-%04d", e, n)))


def ordinal(n: Column) -> Column:
    """1st, 2nd, 3rd, 4th, 11th, 12th, 13th, 21st..."""
    teen = F.pmod(n, F.lit(100)).between(11, 13)
    last = F.pmod(n, F.lit(10))
    suffix = (F.when(teen, "th").when(last == 1, "st").when(last == 2, "nd")
              .when(last == 3, "rd").otherwise("th"))
    return F.concat(n.cast("string"), suffix)


def street(seed: int, row_id: Column, field: str = "street") -> Column:
    """Number 0-29,999, a name or an ordinal 1-299, a street type, a direction before or after."""
    number = uniform(seed, row_id, field + "_no", 0, 29999).cast("string")
    use_ordinal = F.pmod(draw(seed, row_id, field + "_kind"), F.lit(3)) == 0
    name = F.when(use_ordinal, ordinal(uniform(seed, row_id, field + "_ord", 1, 299))).otherwise(
        pick(STREET_NAMES, seed, row_id, field + "_name"))
    kind = pick(STREET_TYPES, seed, row_id, field + "_type")
    direction = pick(DIRECTIONS, seed, row_id, field + "_dir")
    place = F.pmod(draw(seed, row_id, field + "_place"), F.lit(2))
    return (F.when(place == 0, F.concat_ws(" ", number, direction, name, kind))
            .otherwise(F.concat_ws(" ", number, name, kind, direction)))


def city_state_zip(seed: int, row_id: Column, field: str = "csz") -> tuple[Column, Column, Column]:
    idx = (F.pmod(draw(seed, row_id, field), F.lit(len(CITY_STATE_ZIP))) + 1).cast("int")
    cities = F.array(*[F.lit(c) for c, _, _ in CITY_STATE_ZIP])
    regions = F.array(*[F.lit(r) for _, r, _ in CITY_STATE_ZIP])
    prefixes = F.array(*[F.lit(p) for _, _, p in CITY_STATE_ZIP])
    zip_code = F.concat(F.element_at(prefixes, idx),
                        F.format_string("%02d", uniform(seed, row_id, field + "_zip", 0, 99).cast("int")))
    return F.element_at(cities, idx), F.element_at(regions, idx), zip_code


def date_between(seed: int, row_id: Column, field: str, first_year: int, last_year: int) -> Column:
    """A date with year in range, any month, day 1-28."""
    return F.make_date(uniform(seed, row_id, field + "_y", first_year, last_year).cast("int"),
                       uniform(seed, row_id, field + "_m", 1, 12).cast("int"),
                       uniform(seed, row_id, field + "_d", 1, 28).cast("int"))

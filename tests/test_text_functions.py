"""Trim, upper-case, title-case, SSN checks and country codes on hand-made values."""

from __future__ import annotations

import pytest

from vellum.functions import text


def _apply(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


def test_trim_strips_controls_and_spaces(spark):
    values = ["abc", "  abc", "abc  ", "\t\n abc \r\x00", "  abc def  ", "", "   ", None,
              " abc "]
    assert _apply(spark, values, text.trim_control) == [
        "abc", "abc", "abc", "abc", "abc def", "", "", None, " abc "]


def test_upper_case_is_full_unicode(spark):
    assert _apply(spark, ["abc", "aBc", "ABC", "straße", None], text.upper_case) == [
        "ABC", "ABC", "ABC", "STRASSE", None]


def test_title_case_lowers_the_rest(spark):
    assert _apply(spark, ["new YORK", "  sAN  josé", None], text.title_case) == [
        "New York", "  San  José", None]


def test_ssn_validation(spark):
    values = ["123-45-6789", "000-12-3456", "666-12-3456", "912-12-3456", "123-00-4567",
              "123-45-0000", "123456789", "123-45-6789\n", None]
    assert _apply(spark, values, text.is_valid_ssn) == [
        True, False, False, False, False, False, False, False, None]


def test_blank(spark):
    assert _apply(spark, ["", " \t\n", "x", None, " "], text.is_blank) == [
        True, True, False, True, True]


def test_nationality_lookup_job(spark, tmp_path):
    from vellum.plans import cleaning
    # Made-up employees: only the columns the job reads.
    values = [("Australia", "AU"), ("Brazil", "BR"), ("China", "CN"), ("France", "FR"),
              ("Germany", "DE"), ("India", "IN"), ("USA", "US"), ("usa", "US"), ("Ukraine", "UA"),
              ("United States of America", "US"), ("CN", "CN"), ("BRA", "BR"), ("INDIA", "IN"),
              ("USA ", None), (" India", None), ("the united states of america", None),
              ("Deutschland", None), ("Atlantis", None), ("", None), (None, None)]
    rows = [(i, v) for i, (v, _) in enumerate(values)] + [(0, values[0][0])]
    spark.createDataFrame(rows, "id long, nationality string").write.parquet(
        str(tmp_path / "employees.parquet"))
    got = {r["id"]: (r["code"], r["matched"])
           for r in cleaning.lookup_nationality_codes(spark, str(tmp_path)).collect()}
    assert got == {i: (code, code is not None) for i, (_, code) in enumerate(values)}

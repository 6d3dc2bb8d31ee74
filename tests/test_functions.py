import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators.relational import cast_columns, stamp_batch
from quarry.functions import (clean_text, normalize_email, roi_percentage, round_half_up,
                              starts_with_digit, title_case)


def one(spark, expr, value=None, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_title_case_runs_of_letters(spark):
    # made-up names for the test
    assert one(spark, title_case("v"), "  mary-jane o'NEIL ") == "Mary-Jane O'Neil"
    assert one(spark, title_case("v"), " ßen\t") == "Ssen"
    assert one(spark, title_case("v"), None) is None


def test_email_strips_unicode_space_and_lowers(spark):
    assert one(spark, normalize_email("v"), " MJ@Example.COM\t") == "mj@example.com"
    assert one(spark, normalize_email("v"), " A@B.DE ") == "a@b.de"


def test_clean_text_keeps_tabs(spark):
    assert one(spark, clean_text("v"), "  ALL_GOOD ") == "all_good"
    assert one(spark, clean_text("v"), "   ") is None
    assert one(spark, clean_text("v"), "\tx ") == "\tx"
    assert one(spark, clean_text("v", lower=False), "  North ") == "North"


def test_round_half_up_is_exact(spark):
    assert one(spark, round_half_up("v", 1), 25.05, "v double") == Decimal("25.1")
    assert one(spark, round_half_up("v", 1), 25.04, "v double") == Decimal("25.0")
    assert one(spark, round_half_up("v", 0), -2.5, "v double") == Decimal("-3")


def test_roi_examples(spark):
    df = spark.createDataFrame([(800, 801), (300, 100), (300000000, 3000000000), (None, 500),
                                (500, None)], "b bigint, r bigint")
    got = [r[0] for r in df.select(roi_percentage("r", "b")).collect()]
    assert got == [Decimal("0.13"), Decimal("-66.67"), Decimal("900.00"), None, None]


def test_starts_with_digit(spark):
    df = spark.createDataFrame([("123",), ("9X",), ("X9",), (" 1",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(starts_with_digit("v")).collect()] == \
        [True, True, False, False, False, False]


def test_casts_and_batch_stamps(spark):
    df = spark.createDataFrame([("1",), ("x",)], "a string")
    got = stamp_batch(cast_columns(df, {"a": "int"}, strict=False), batch=7)
    assert [tuple(r) for r in got.collect()] == [(1, 7), (None, 7)]

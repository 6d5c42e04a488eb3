"""Column functions against hand-picked edge values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inscribe import functions as X
from inscribe.functions.privacy import star_identity_fields


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def evaluate(spark, values, fn, type_="string"):
    return [r[0] for r in one_col(spark, values, type_).select(fn(F.col("v"))).collect()]


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", "true")


def test_trim_keeps_tabs(spark):
    assert evaluate(spark, ["\tx ", "  y  ", None], X.trim_text) == ["\tx", "y", None]


def test_title_text(spark):
    got = evaluate(spark, ["  mARY-ann o'NEIL  jr ", "a\tb c", None], X.title_text)
    assert got == ["Mary-ann O'neil  Jr", "A\tb C", None]


def test_parse_date(spark):
    vals = ["2024-02-30", "2024-1-5", "05/01/2024", " 2024-01-05", "2024-01-05 10:00:00", "2024-01-05", "n/a", ""]
    assert evaluate(spark, vals, X.parse_date) == [None] * 5 + [dt.date(2024, 1, 5), None, None]
    assert evaluate(spark, [" 2024-01-05"], lambda c: X.parse_date(c, trim=True)) == [dt.date(2024, 1, 5)]
    got = evaluate(spark, ["2024-01-05 10:00:00", "2024-01-05T10:00:00", "2024-01-05 25:00:00"], X.parse_source_date)
    assert got == [dt.date(2024, 1, 5), None, None]


def test_parse_amount(spark):
    vals = ["$1,200.50", "-$40", "1e3", "$120/month", "N/A", "(300)", "INR 1,500", " 9712.8 ", "12d", "NaN", ""]
    assert evaluate(spark, vals, X.parse_amount) == [1200.5, -40.0, 1000.0] + [None] * 4 + [9712.8, None, None, None]


def test_parse_amount_with_units(spark):
    vals = ["$120/month", "USD 75", "1.5M", "1e3", "2e3", "Rs. 500", "₹500", "N/A", "(300)", "1200,50"]
    assert evaluate(spark, vals, X.parse_amount_with_units) == [
        120.0, 75.0, 1.5, 13.0, 23.0, None, None, None, None, 120050.0]


def test_parse_unsigned(spark):
    assert evaluate(spark, ["72.5", "-3", " 7", "1.2.3", "high", "0", None], X.parse_unsigned) == [
        72.5, None, None, None, None, 0.0, None]


def test_parse_int(spark):
    assert evaluate(spark, [" 12 ", "12.7", "x", "-1", "34.0", "", "\t5"], X.parse_int) == [
        12, 12, None, -1, 34, None, None]


def test_parse_flag(spark):
    vals = ["Yes", "Y", "True", "1", "No", "N", "False", "0", "yes", "TRUE", " Y", "no ", "-", "", None]
    assert evaluate(spark, vals, X.parse_flag) == [True] * 4 + [False] * 4 + [None] * 7


def test_conform_parsers(spark):
    assert evaluate(spark, [" 42 ", "34.0", "12B", "3.59503730904E+11", "2345 6789 0123", "-3", "\t7"],
                    X.conform_int) == [42, None, None, None, None, -3, None]
    assert evaluate(spark, ["2024-01-05", "2024-01-05 10:00:00.123456", " 2024-01-05T10:00:00 ", "05/01/2024",
                            "2024-1-5", "2024-01-05 10:00"], X.conform_timestamp_ntz) == [
        dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 0, 0, 123456), dt.datetime(2024, 1, 5, 10),
        None, None, None]


def test_masks(spark):
    # made-up identity numbers
    h = "2a33349e7e606a8ad2e30e3c84521f9377450cf09083e162e0a9b1480ce0f972"
    assert evaluate(spark, ["123456789012", None], X.mask_hash) == [h, None]
    got = evaluate(spark, ["123456789012", "7", None], X.mask_hash_keep_suffix)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got == ["c775e7b757ede630cd0aa1113bd102661ab38829ca52a6422ab782862f26864612", empty + "7", None]
    assert evaluate(spark, ["123456789012", "7", None], lambda c: X.mask_keep_prefix(c, 4, 8)) == [
        "1234********", "7********", None]
    aad = evaluate(spark, ["123456789012", "12345678901"], lambda c: X.mask_keep_ends(c, "XXXXXX", exact_len=12))
    assert aad == ["12XXXXXX12", "12345678901"]
    dl = evaluate(spark, ["AB12345", "AB12"], lambda c: X.mask_keep_ends(c, "XXXXXXX", min_len=4))
    assert dl == ["ABXXXXXXX45", "AB12"]


def test_record_hash(spark):
    df = spark.createDataFrame([("C1", None, "P1")], "a string, b string, c string")
    assert df.select(X.record_hash(["a", "b", "c"])).first()[0] == (
        "467a8818f96ebbced31df54fa9a0715f253068e3331a4ac8575a2ba6ff393527")
    assert df.select(X.record_hash(["a", "c"], ":")).first()[0] == (
        "a6da9c596552eb94602486abc673eb5e5c359ee636a54bd489a0fb08662f68e7")


def test_salted_token(spark):
    got = evaluate(spark, ["1234 5678 9012", "123456789012", "12345", "x1"], lambda c: X.salted_token(c, "s", 12))
    assert got[0] == got[1] and got[0] is not None and got[2] is None and got[3] is None


def test_json_fields(spark):
    # made-up identity documents; the third is deliberately truncated
    docs = ['{"customer_id": " CU1", "aadhaar_number": 123456789012, "dl_number": null}',
            '{"customer_id": "CU2", "aadhaar_number": "0123", "age": 41.70}', '{"customer_id": "CU3"', "null", "[1]"]
    df = spark.createDataFrame([(d,) for d in docs], "data string")
    f = X.json_text_fields(F.col("data"), ["customer_id", "aadhaar_number", "dl_number", "age"])
    rows = df.select(*[f[k] for k in f], X.json_valid_object("data")).collect()
    assert tuple(rows[0]) == (" CU1", "123456789012", None, None, True)
    assert tuple(rows[1]) == ("CU2", "0123", None, "41.70", True)
    assert all(tuple(r) == (None, None, None, None, False) for r in rows[2:])


def test_final_line_break_is_no_number(spark):
    from pyspark.sql import functions as F

    from inscribe.functions.parse import conform_int, parse_date, parse_int, parse_unsigned
    row = spark.createDataFrame([("7\n", "2024-01-02\n")], "n string, d string").select(
        parse_int("n"), parse_unsigned("n"), conform_int("n"), parse_date(F.col("d"))).first()
    assert list(row) == [None] * 4


def test_json_text_after_the_object_and_nested_fields(spark):
    # made-up documents: text after the object, then a nested field named like a top-level one
    docs = ['{"age": 1} x}', '{"age": 1}, {}', '{"age": 1}, "x": {}', '{"age": 1}], [{}', '{"a": {"age": 1.50}, "age": 2.50}',
            '{"a": {"age": 2.50, "b": [{"age": 2.50}]}, "age": 2.5}', '{"a": "{[", "age": 2.50}']
    df = spark.createDataFrame([(d,) for d in docs], "data string")
    rows = df.select(X.json_valid_object("data"), X.json_text_fields(F.col("data"), ["age"])["age"]).collect()
    assert [tuple(r) for r in rows] == [(False, None)] * 4 + [(True, "2.50"), (True, "2.5"), (True, "2.50")]


def test_identity_fields_are_starred_out(spark):
    # made-up identity numbers; the second document is deliberately truncated
    docs = ['{"aadhaar_number": 123456789012, "dl_number": null, "age": 7}', '{"age": 7, "dl_number": "DL99']
    df = spark.createDataFrame([(d,) for d in docs], "data string")
    assert [r[0] for r in df.select(star_identity_fields("data")).collect()] == [
        '{"aadhaar_number": "***", "dl_number": null, "age": 7}', '{"age": 7, "dl_number": "***"']

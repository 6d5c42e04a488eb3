"""Sources and sinks: CSV and JDBC round trips, partition pruning, table definitions and the layer refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from inscribe import schemas
from inscribe.plans.leaks import clear_identity_leak_check
from inscribe.sources import files

UTC = dt.timezone.utc


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # made-up customer rows with awkward text: quotes, commas, tabs, line breaks, accents in NFC and NFD
    tricky = ['he said "hi", then left', "tab\there", "line\nbreak", "", None, "Amélie / Amélie",
              "  padded  ", "x" * 5000, "back\\slash\\"]
    rows = [tuple([t] * 12) + (dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 0, 0, 123456, tzinfo=UTC),
                               "u", "h", "m", "d") for t in tricky]
    df = spark.createDataFrame(rows, schemas.SILVER_CUSTOMER)
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", schemas.SILVER_CUSTOMER)
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_leak_check_finds_planted_number(spark):
    # made-up identity numbers planted inside output text
    numbers = spark.createDataFrame([("123456789012",), ("98765432",)], "number string")
    outputs = {"t": spark.createDataFrame([("ok",), ("x123456789012y",), ("no 9876543 here",), ("a98765432",)],
                                          "c string")}
    got = clear_identity_leak_check(outputs, numbers).collect()
    assert [(r["table_name"], r["column_name"], r["leaking_rows"]) for r in got] == [("t", "c", 2)]

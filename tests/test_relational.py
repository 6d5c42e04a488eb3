"""Projection, join, filter and check operators on small frames built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from inscribe.functions import id_to_text
from inscribe.operators import (
    dedup_by_key, derive_columns, drop_columns, filter_counts, high_count_alert, left_join, left_join_composite,
    left_join_on, lookup, lowercase_columns, null_rate_alert, project, rename_columns, require_not_null,
    require_range, since_cutoff, within_last_days,
)


def test_projections(spark):
    df = spark.createDataFrame([(1, "a", "x")], "ID int, Name string, Extra string")
    low = lowercase_columns(df)
    assert low.columns == ["id", "name", "extra"]
    assert rename_columns(low, {"name": "customer_name", "missing": "ignored"}).columns == ["id", "customer_name", "extra"]
    assert project(low, {"key": "id", "upper": F.upper("name")}).first().asDict() == {"key": 1, "upper": "A"}
    assert derive_columns(low, {"name": F.lit("b"), "n2": F.col("id") * 2}).first()["n2"] == 2
    assert drop_columns(low, ["extra"]).columns == ["id", "name"]


def test_joins_keep_left_rows_and_never_match_null(spark):
    left = spark.createDataFrame([("c1", "p1"), ("c2", None), (None, "p2")], "customer_id string, policy_id string")
    right = spark.createDataFrame([("c1", "p1", 5), ("c1", "p1", 7), (None, "p2", 9)], "customer_id string, policy_id string, v int")
    assert left_join(left, right.drop("policy_id"), "customer_id").count() == 4
    comp = left_join_composite(left, right, ["customer_id", "policy_id"])
    assert comp.filter("v is not null").count() == 2 and comp.count() == 4
    on = left_join_on(left, right.withColumnRenamed("customer_id", "cid"), [("customer_id", "cid")])
    assert "cid" in on.columns and on.count() == 4
    looked = lookup(left, right, "customer_id", ["v"])
    assert looked.count() == 3 and looked.filter("customer_id = 'c1'").first()["v"] == 5


def test_filters(spark):
    df = spark.createDataFrame([("a", 300, dt.date(2020, 1, 1)), ("", 900, dt.date(2019, 12, 31)), (None, 299, None),
                                ("b", None, dt.date(2026, 12, 29)), ("c", 901, dt.date(2026, 12, 28))],
                               "id string, score int, d date")
    assert require_not_null(df, ["id"]).count() == 4
    assert require_range(df, {"score": ("between", 300, 900)}).count() == 2
    assert require_range(df, {"score": (">", 299)}).count() == 3
    assert since_cutoff(df, "d", "2020-01-01").count() == 3
    assert within_last_days(df, "d", 3, dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)).count() == 1


def test_checks(spark):
    df = spark.createDataFrame([(i, None if i < 6 else i) for i in range(100)], "k int, v int")
    assert null_rate_alert(df, F.col("v").isNull()).first()["fired"] is True
    five = spark.createDataFrame([(i, None if i < 5 else i) for i in range(100)], "k int, v int")
    assert null_rate_alert(five, F.col("v").isNull()).first()["fired"] is False
    empty = null_rate_alert(df.limit(0), F.col("v").isNull()).first()
    assert empty["measured"] is None and empty["fired"] is False
    claims = spark.createDataFrame([("c1",)] * 4 + [("c2",)] * 3, "customer_id string")
    assert [r[0] for r in high_count_alert(claims, "customer_id", 3).collect()] == ["c1"]
    counts = filter_counts(df, F.col("v").isNotNull()).first()
    assert (counts["rows_in"], counts["rows_passed"], counts["rows_rejected"]) == (100, 94, 6)
    assert dedup_by_key(claims, ["customer_id"]).count() == 2


def test_id_to_text(spark):
    df = spark.createDataFrame([(123456789012.0,)], "v double")
    assert df.select(id_to_text("v", numeric=True)).first()[0] == "123456789012"

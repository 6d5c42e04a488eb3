"""One master record per person from all customer ids and both profile feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inscribe.functions.parse import parse_date, parse_int
from inscribe.functions.repair import floor_at_zero
from inscribe.functions.text import title_text

FIELDS = ["name", "dob", "credit_score", "risk_profile", "claims_history"]
PLACE = ["city", "state", "country"]


def _profile(rows: DataFrame, source: int, dob: Column, credit: Column, claims: Column) -> DataFrame:
    def text(c: str) -> Column:
        return F.when(title_text(c) != "", title_text(c)).alias(c)

    day = F.col("src_transaction_date")
    return rows.filter(F.col("customer_id").isNotNull()).select(
        F.trim("customer_id").alias("customer_id"),
        F.struct(day.isNull().alias("undated"), (-F.unix_date(day)).alias("age"), F.lit(source).alias("source")).alias("rank"),
        text("name"), dob.alias("dob"), credit.alias("credit_score"), text("risk_profile"),
        floor_at_zero(claims).alias("claims_history"), *map(text, PLACE))


def customer_master(silver: Mapping[str, DataFrame], clusters: DataFrame) -> DataFrame:
    """Per person the latest known value of each field.

    ``clusters`` maps ids that belong to one person to a ``cluster_id``; any other
    id is a person of its own.  The row with the latest source date that has a
    value supplies it; ties go to the customer feed, then to the smallest value.
    City, state and country come from one row.  Minimums of (rank, value) choose
    the values, first per id and then per person, so no person's rows are gathered.
    """
    rows = _profile(silver["silver_customer"], 0, parse_date("dob"), parse_int("credit_score"),
                    parse_int("claims_history")).unionByName(
        _profile(silver["silver_insurance_dataset"], 1, F.col("dob"), F.col("credit_score"), F.col("claims_history")))
    place = F.struct("rank", "city", *[F.struct(F.col(c).isNull().alias("none"), F.col(c).alias("value")).alias(c)
                                       for c in PLACE[1:]])
    choices = {c: F.when(F.col(c).isNotNull(), F.struct("rank", F.col(c).alias("value"))) for c in FIELDS}
    choices["place"] = F.when(F.col("city").isNotNull(), place)
    per_id = rows.groupBy("customer_id").agg(*[F.min(choice).alias(c) for c, choice in choices.items()])
    person = F.coalesce("cluster_id", "customer_id").alias("person_id")
    chosen = per_id.join(clusters.select("customer_id", "cluster_id"), "customer_id", "left").groupBy(person).agg(
        F.count(F.lit(1)).alias("customer_ids"), *[F.min(c).alias(c) for c in choices])
    return chosen.select(
        "person_id", "customer_ids", "name.value", "dob.value", "place.city", "place.state.value", "place.country.value",
        "credit_score.value", "risk_profile.value", "claims_history.value",
    ).toDF("person_id", "customer_ids", "name", "dob", *PLACE, "credit_score", "risk_profile", "claims_history")

"""Change capture and fuzzy matching on small raw folders written by the test (all people are made up)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from inscribe import schemas
from inscribe.plans.changes import customer_change_capture
from inscribe.plans.matching import fuzzy_customer_matches
from inscribe.sources.feeds import read_feed

UTC = dt.timezone.utc


def customer(cid, name, dob, city, score, src, received):
    row = dict.fromkeys(schemas.CUSTOMER_COLUMNS)
    row.update(customer_id=cid, name=name, dob=dob, age="40", city=city, credit_score=score, risk_profile="Low",
               src_transaction_date=src, received_at=received)
    return row


def write_feed(folder, feed, rows):
    fields = [pa.field(c, pa.string()) for c in schemas.TEXT_FEEDS.get(feed, [])]
    if feed in schemas.JSON_FEEDS:
        fields = [pa.field("id", pa.int64()), pa.field("data", pa.string())]
    fields.append(pa.field("received_at", pa.timestamp("us", tz="UTC")))
    schema = pa.schema(fields)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{feed}.parquet"))


def test_change_capture(spark, scratch):
    a, b = dt.datetime(2025, 6, 1, tzinfo=UTC), dt.datetime(2026, 6, 1, tzinfo=UTC)
    rows = [
        customer("C1", "Ravi Kumar", "1980-01-01", "Pune", "700", "2025-05-01", a),
        customer("C1", "Ravi Kumar", "1980-01-01", "Pune", "700", "2026-05-01", b),
        customer("C2", "Meena Iyer", "1975-02-02", "Agra", "650", "2025-05-01", a),
        customer("C2", "Meena Iyer", "1975-02-02", "Delhi", "650", "2026-05-01", b),
        customer("C3", "Arjun Das", "1990-03-03", "Goa", "720", "2026-05-01", b),
        customer("C4", "Old Only", "1960-04-04", "Kochi", "600", "2025-05-01", a),
        customer("C5", "No Arrival", "1960-04-04", "Kochi", "600", "2026-05-01", None),
    ]
    write_feed(scratch, "raw_customers", rows)
    got = {r["customer_id"]: r["change_type"] for r in
           customer_change_capture(spark, scratch, dt.datetime(2026, 1, 1, tzinfo=UTC), f"{scratch}/state").collect()}
    assert got == {"C1": "unchanged", "C2": "changed", "C3": "new"}
    merged = {r["customer_id"]: r["city"] for r in spark.read.parquet(f"{scratch}/state/current").collect()}
    assert merged == {"C1": "Pune", "C2": "Delhi", "C3": "Goa", "C4": "Kochi"}
    assert sorted(os.listdir(f"{scratch}/state")) == ["changes", "current"]


def test_fuzzy_matches(spark, scratch):
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    write_feed(scratch, "raw_customers", [
        customer("C1", "Anla Ravintawal", "1993-11-19", "Pune", "700", "2025-01-01", t),
        customer("C2", "ravintawal  ANLA", "1993-11-19", "Pune", "700", "2025-01-01", t),
        customer("C4", "Anla Ravintawal", "1993-11-20", "Pune", "700", "2025-01-01", t),
        customer("C5", "Zed Quinn", "1993-11-19", "Pune", "700", "2025-01-01", t),
    ])
    write_feed(scratch, "raw_insurance_dataset", [
        {"id": 1, "data": '{"customer_id": " C3 ", "name": "Anla Ravintawol", "dob": "1993-11-19", "city": "Agra"}',
         "received_at": t},
        {"id": 2, "data": "{broken", "received_at": t},
    ])
    feeds = {f: read_feed(spark, scratch, f) for f in ("raw_customers", "raw_insurance_dataset")}
    got = {r["customer_id"]: (r["match_group"], r["group_size"]) for r in fuzzy_customer_matches(feeds).collect()}
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3)}

"""Merged periods and master records against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from inscribe.operators.periods import NEVER, days_by_year, merged_periods
from inscribe.plans import jobs
from inscribe.plans.layers import silver_from_raw

DAY = dt.timedelta(days=1)


def test_merged_periods_cover_the_same_days(spark):
    rng, start = random.Random(1), dt.date(2023, 11, 1)
    rows = [(rng.choice("aab"), start + DAY * (s := rng.randrange(400)), start + DAY * (s + rng.randrange(-3, 25)))
            for _ in range(60)] + [("c", start, start - DAY), ("d", start, None), ("d", start + DAY * 9, start + DAY * 9)] * 2
    merged = merged_periods(spark.createDataFrame(rows, "k string, s date, e date"), "k", "s", "e")
    found = merged.orderBy("k", "start").collect()

    def days(first, last):
        return {first + DAY * i for i in range((last - first).days + 1)}

    for k in "ab":
        own = [r for r in found if r.k == k]
        assert set().union(*(days(r.start, r.end) for r in own)) == set().union(*(days(s, e) for x, s, e in rows if x == k))
        assert all((b.start - a.end).days > 1 for a, b in zip(own, own[1:]))
    assert [(r.k, r.start, r.end) for r in found if r.k > "b"] == [("d", start, NEVER)]
    by_year = days_by_year(merged.filter("k < 'c'")).collect()
    for k in "ab":
        for year in (2023, 2024, 2025):
            expected = sum(d.year == year for r in found if r.k == k for d in days(r.start, r.end))
            assert sum(r.days for r in by_year if (r.k, r.year) == (k, year)) == expected
    assert {r.year: r.year_days for r in by_year}[2024] == 366


def _number(text):
    text = str(text).strip(" ") if text is not None else ""
    whole, _, rest = text.partition(".")
    digits = whole.removeprefix("-").removeprefix("+")
    return int(whole) if digits.isdecimal() and (not rest or rest.isdecimal()) else None


def _date(text):
    try:
        return dt.date.fromisoformat(text) if len(text or "") == 10 else None
    except ValueError:
        return None


def _title(text):
    return " ".join(w[:1].upper() + w[1:].lower() for w in text.strip(" ").split(" ")) or None if text is not None else None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_master_takes_the_latest_known_values(spark, tables, request):
    folder = request.getfixturevalue(tables)
    silver = silver_from_raw(spark, folder)
    person = {r.customer_id: r.cluster_id for r in jobs.identity_clusters_job(spark, folder).collect()}
    rows = [(0, r) for r in silver["silver_customer"].collect()] + [(1, r) for r in silver["silver_insurance_dataset"].collect()]
    people = {}
    for source, r in rows:
        if r.customer_id is not None:
            own = r.customer_id.strip(" ")
            people.setdefault(person.get(own, own), []).append((source, r, own))

    def chosen(records, value):
        known = [(r.src_transaction_date is None, -(r.src_transaction_date or dt.date.min).toordinal(), source, v)
                 for source, r, _ in records if (v := value(r)) is not None]
        return min(known)[3] if known else None

    def place(r):
        city, *rest = (_title(r[c]) for c in ("city", "state", "country"))
        return (city, *((x is None, x or "") for x in rest)) if city else None

    expected = {}
    for name, records in people.items():
        city, state, country = chosen(records, place) or (None, (True, ""), (True, ""))
        history = chosen(records, lambda r: None if (n := _number(r.claims_history)) is None else max(0, n))
        expected[name] = (
            len({own for _, _, own in records}), chosen(records, lambda r: _title(r.name)),
            chosen(records, lambda r: r.dob if isinstance(r.dob, dt.date) else _date(r.dob)), city, state[1] or None,
            country[1] or None, chosen(records, lambda r: _number(r.credit_score)), chosen(records, lambda r: _title(r.risk_profile)),
            history)
    got = {r[0]: tuple(r)[1:] for r in jobs.customer_master_job(spark, folder).collect()}
    assert got == expected
    assert len(got) < len({own for records in people.values() for *_, own in records})

"""Lapses, cohorts, profile versions and the churn forecast on small hand-made areas."""

from __future__ import annotations

import datetime as dt

import pytest

from dropwise.operators import churn, forecast, history
from tests.builders import PROFILE_HEADER, TRANSFER_HEAD, listing, make_tables, profile, transfer

FIRST = "/landing/feed1/2025-05-12/03"
SECOND = "/landing/feed2/2025-05-13/07"
THIRD = "/landing/feed1/2025-05-14/00"
D = dt.date


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _sent(spark, *sent, profiles=()):
    path = f"{FIRST}/transactions.json"
    files = [listing(path, TRANSFER_HEAD)] + [listing(p, PROFILE_HEADER) for p in sorted({p[-2] for p in profiles})]
    rows = [transfer(path, i, sender=who, date=day) for i, (who, day) in enumerate(sent, 1)]
    return make_tables(spark, landing=files, transfers=rows, profiles=list(profiles))


def test_a_lapse_is_more_than_ninety_days(spark):
    a, b, c = "CUST000001", "CUST000002", "CUST000003"
    # a: 90 days apart, then 91; b: open since 91 days; c: 90 days, and a transfer after the report date.
    t = _sent(spark, (a, "2024-10-01"), (a, "2024-12-30"), (a, "2024-12-30"), (a, "2025-03-31"), (b, "2025-02-17"),
              (c, "2025-02-18"), (c, "2025-05-20"))
    assert _rows(history.churn_spells(t), "customer_id") == [
        (a, D(2024, 12, 30), D(2025, 3, 31), D(2025, 3, 31), 91),
        (b, D(2025, 2, 17), D(2025, 5, 19), None, 91),
        (c, D(2025, 2, 18), D(2025, 5, 20), D(2025, 5, 20), 91),
    ]


def test_open_lapses_are_the_churned_senders(spark, sf0001):
    from dropwise.sources.tables import Tables

    t = Tables.from_parquet(spark, sf0001)
    still = {r.customer_id for r in history.churn_spells(t).where("returned_on IS NULL").collect()}
    last = churn.flag_churn(churn.last_transfer(t))
    assert still and still == {r.customer_id for r in last.where("churned = 1").collect()}


def test_retention_counts_silent_customers_in_the_cohort(spark):
    path = f"{FIRST}/customer_profiles.csv"
    people = [profile(path, i, cid=f"CUST00000{i}", opened=f"2024-12-{i:02d}") for i in (1, 2, 3, 4)]
    t = _sent(spark, ("CUST000001", "2024-12-31"), ("CUST000001", "2025-02-01"), ("CUST000001", "2025-02-02"),
              ("CUST000002", "2025-02-28"), ("CUST000002", "2024-11-30"), ("CUST000009", "2025-02-01"), profiles=people)
    assert _rows(history.cohort_retention(t), "month") == [
        (D(2024, 12, 1), D(2024, 12, 1), 0, 4, 1, 0.25),
        (D(2024, 12, 1), D(2025, 2, 1), 2, 4, 2, 0.5),
    ]


def test_versions_reopen_and_neither_overlap_nor_leave_gaps(spark):
    def at(folder, line, city):
        return profile(f"{folder}/customer_profiles.csv", line, city=city)

    fourth = "/landing/feed1/2025-05-15/00"
    # Two lines in the first drop: the later one counts. A missing city equals a missing city.
    rows = [at(FIRST, 1, "Giza"), at(FIRST, 2, None), at(SECOND, 1, None), at(THIRD, 1, "Giza"), at(fourth, 1, None)]
    found = _rows(history.profile_history(_sent(spark, profiles=rows)).selectExpr(
        "date_format(valid_from, 'dd HH') f", "date_format(valid_to, 'dd HH') t", "city", "drops"), "f")
    assert found == [("12 03", "14 00", None, 2), ("14 00", "15 00", "Giza", 1), ("15 00", None, None, 1)]


@pytest.mark.parametrize("later", ["2025-02-18", "2025-05-01"])
def test_forecast_ignores_what_came_after_the_cutoff(spark, later):
    steady = [("CUST000001", f"2024-{m:02d}-10") for m in range(1, 13)] + [("CUST000001", "2025-02-10")]
    gone = [(f"CUST00000{i}", f"2024-{i:02d}-05") for i in range(2, 8)]
    t = _sent(spark, *steady, *gone, ("CUST000001", later), ("CUST000009", later))
    chance = {r.customer_id: r.churn_probability for r in forecast.churn_forecast(t).collect()}
    assert chance == {r.customer_id: r.churn_probability for r in forecast.churn_forecast(_sent(spark, *steady, *gone)).collect()}
    assert len(chance) == 7 and all(0 <= p <= 1 for p in chance.values())
    assert chance["CUST000001"] < min(p for c, p in chance.items() if c != "CUST000001")


def test_forecast_ranks_real_outcomes(spark, sf001):
    """Of two customers, one churned and one not, the churned one is ranked higher in most pairs."""
    from dropwise.sources.tables import Tables

    t = Tables.from_parquet(spark, sf001)
    last = {r.customer_id: r.last_transfer_date for r in churn.last_transfer(t).collect()}
    gone, stayed = [], []
    for r in forecast.churn_forecast(t).collect():
        (gone if last[r.customer_id] < forecast.DEFAULT_CUTOFF else stayed).append(r.churn_probability)
    right = sum((g > s) + (g == s) / 2 for g in gone for s in stayed)
    assert right / (len(gone) * len(stayed)) > 0.65


def test_jobs_over_empty_tables(spark):
    t = make_tables(spark)
    jobs = (history.churn_spells, history.cohort_retention, history.profile_history, forecast.churn_forecast)
    assert [job(t).count() for job in jobs] == [0, 0, 0, 0]

"""Enrichment and churn rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

from dropwise.operators import churn, enrich
from tests.builders import (
    BILL_HEADER, LOAN_HEADER, PROFILE_HEADER, TICKET_HEADER, TRANSFER_HEAD, bill, listing, loan, make_tables,
    profile, ticket, transfer,
)

DROP = "/landing/feed1/2025-05-18/14"
AS_OF = dt.date(2025, 5, 18)


def test_tenure_and_segment_boundaries(spark):
    path = f"{DROP}/customer_profiles.csv"
    days = [-1, 365, 366, 2191, 2192]
    rows = [profile(path, i + 1, cid=f"CUST00000{i}", opened=(AS_OF - dt.timedelta(days=d)).isoformat())
            for i, d in enumerate(days)]
    t = make_tables(spark, landing=[listing(path, PROFILE_HEADER + "\n")], profiles=rows)
    got = enrich.enriched(t, "customer_profiles").orderBy("line_no").select("tenure", "customer_segment").collect()
    assert [tuple(r) for r in got] == [
        (-1, "Newcomer"), (0, "Newcomer"), (1, "Normal"), (5, "Normal"), (6, "Loyal")]


def test_ticket_age_from_drop_date(spark):
    path = f"{DROP}/support_tickets.csv"
    t = make_tables(spark, landing=[listing(path, TICKET_HEADER + "\n")],
                    tickets=[ticket(path, 1, date="2025-05-08"), ticket(path, 2, date="2025-05-19")])
    got = [r.age for r in enrich.enriched(t, "support_tickets").orderBy("line_no").collect()]
    assert got == [10, -1]


def test_bill_examples(spark):
    path = f"{DROP}/credit_cards_billing.csv"
    t = make_tables(spark, landing=[listing(path, BILL_HEADER + "\n")], bills=[
        bill(path, 1, month="2023-01", due="100", paid="80", paid_on="2023-01-08"),
        bill(path, 2, month="2023-02", due="100", paid="120", paid_on="2023-01-30"),
    ])
    rows = enrich.enriched(t, "credit_cards_billing").orderBy("line_no").collect()
    a, b = rows
    assert (a.fully_paid, a.debt, a.late_days) == (False, 20.0, 7)
    assert abs(a.fine - 36.05) < 1e-9 and abs(a.total_amount - 136.05) < 1e-9
    assert (b.fully_paid, b.debt, b.late_days, b.fine, b.total_amount) == (True, 0.0, -2, 0.0, 100.0)
    assert a.due_date == dt.date(2023, 1, 1)


def test_transfer_fee_and_loan_charge(spark):
    tpath, lpath = f"{DROP}/transactions.json", f"{DROP}/loans.txt"
    t = make_tables(
        spark,
        landing=[listing(tpath, TRANSFER_HEAD), listing(lpath, LOAN_HEADER + "\n")],
        transfers=[transfer(tpath, 1, amount="100"), transfer(tpath, 2, amount="0")],
        loans=[loan(lpath, 1, amount="10000", date="2025-04-18")],
    )
    fees = enrich.enriched(t, "transactions").orderBy("line_no").collect()
    assert [(round(r.cost, 9), round(r.total_amount, 9)) for r in fees] == [(0.6, 100.6), (0.5, 0.5)]
    loans = enrich.enriched(t, "loans").collect()
    assert [(r.age, r.total_cost) for r in loans] == [(30, 3000.0)]


def _churn_tables(spark):
    ppath, tpath = f"{DROP}/customer_profiles.csv", f"{DROP}/transactions.json"
    as_of = churn.DEFAULT_AS_OF
    profiles = [profile(ppath, i + 1, cid=f"CUST00000{i}") for i in range(4)]
    transfers = [
        transfer(tpath, 1, sender="CUST000000", date=(as_of - dt.timedelta(days=90)).isoformat()),
        transfer(tpath, 2, sender="CUST000001", date=(as_of - dt.timedelta(days=91)).isoformat()),
        # CUST000002 never sends; CUST000003 only receives.
        transfer(tpath, 3, sender="CUST000009", receiver="CUST000003", date=as_of.isoformat()),
    ]
    return make_tables(spark, landing=[listing(ppath, PROFILE_HEADER + "\n"), listing(tpath, TRANSFER_HEAD)],
                       profiles=profiles, transfers=transfers)


def test_churn_threshold_is_strict(spark):
    flags = churn.churn_flags(_churn_tables(spark)).orderBy("customer_id").collect()
    assert [(r.customer_id, r.days_inactive, r.churned) for r in flags] == [
        ("CUST000000", 90, 0), ("CUST000001", 91, 1), ("CUST000002", None, 1), ("CUST000003", None, 1)]


def test_raising_threshold_never_adds_churn(spark):
    t = _churn_tables(spark)
    previous = None
    for threshold in (0, 30, 90, 91, 365):
        churned = {r.customer_id for r in churn.churn_flags(t, threshold=threshold).where("churned = 1").collect()}
        if previous is not None:
            assert churned <= previous
        previous = churned


def test_customer_counted_once_per_listing(spark):
    p1, p2 = "/landing/f/2025-05-18/01/customer_profiles.csv", "/landing/f/2025-05-18/02/customer_profiles.csv"
    t = make_tables(spark, landing=[listing(p1, PROFILE_HEADER + "\n"), listing(p2, PROFILE_HEADER + "\n")],
                    profiles=[profile(p1, 1), profile(p2, 1)])
    row = churn.churned_total(t).first()
    assert (row.churned, row.customers, row.churn_rate) == (2, 2, 1.0)
    top = churn.top_churn_cities(t).collect()
    assert [(r.rank, r.city, r.total_customers) for r in top] == [(1, "Cairo", 2)]


def test_top_cities_break_ties_by_city(spark):
    path = f"{DROP}/customer_profiles.csv"
    rows = [profile(path, i + 1, cid=f"CUST00000{i}", city=c) for i, c in enumerate(["b", "a", "C", "a"])]
    t = make_tables(spark, landing=[listing(path, PROFILE_HEADER + "\n")], profiles=rows)
    got = churn.top_churn_cities(t, n=2).collect()
    assert [(r.rank, r.city) for r in got] == [(1, "C"), (2, "a")]

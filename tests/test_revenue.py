"""Stored monthly revenue under resent and new files. The small loan files are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from dropwise.operators.gate import judged
from dropwise.plans import revenue
from dropwise.plans.revenue import StoredRevenue
from tests.builders import LOAN_HEADER, T0, listing, loan, make_tables

A, B = ("/landing/f/2025-05-19/10/loans.txt", "/landing/f/2025-05-19/11/loans.txt")


def _apply(spark, table, files, hours):
    sent = T0 + dt.timedelta(hours=hours)
    rows = [loan(path, n, amount=amount, date=day) for path, loans in files.items() for n, (amount, day) in enumerate(loans, 1)]
    tables = make_tables(spark, landing=[listing(path, LOAN_HEADER, modified=sent) for path in files], loans=rows)
    table.upsert(tables, judged(tables, "loans"))


def _figures(spark, table):
    return {(r.month.isoformat()[:7], r.source): (float(r.revenue), r.rows) for r in table.read(spark).collect()}


@pytest.mark.parametrize("late", [False, True])
def test_newest_accepted_version_of_each_file_counts(spark, scratch_dir, monkeypatch, late):
    monkeypatch.setattr(revenue, "FOLDED_VERSIONS", 2)
    first = {A: [("10000", "2025-01-05"), ("20000", "2025-02-05")], B: [("10000", "2025-01-07")]}
    mended, faulty = {A: [("30000", "2025-03-01")]}, {B: [("-1", "2025-01-07")]}
    table = StoredRevenue(scratch_dir)
    steps = [(mended, 1), (first, 0), (first, 0), (faulty, 2)] if late else [(first, 0), (mended, 1), (faulty, 2), (mended, 1)]
    for files, hours in steps:
        _apply(spark, table, files, hours)
    assert _figures(spark, table) == {("2025-01", "loan_charges"): (3000.0, 1), ("2025-03", "loan_charges"): (7000.0, 1)}
    if not late:
        change = {r.month.month: tuple(r)[2:] for r in table.restated(spark, since=0).collect()}
        assert change == {1: (6000.0, 2, 3000.0, 1), 2: (5000.0, 1, 0.0, 0), 3: (0.0, 0, 7000.0, 1)}


def test_a_stopped_update_counts_no_file_twice(spark, scratch_dir, monkeypatch):
    table = StoredRevenue(scratch_dir)
    _apply(spark, table, {A: [("10000", "2025-01-05")]}, 0)
    again = {A: [("20000", "2025-01-05")]}
    with monkeypatch.context() as m:
        # The update has written its files, but can't add up the months.
        m.setattr(StoredRevenue, "read", lambda *_: spark.range(1))
        with pytest.raises(Exception):
            _apply(spark, table, again, 1)
    assert os.path.exists(table._path(1, "files")) and table.newest(spark) == 0
    _apply(spark, table, again, 1)
    assert _figures(spark, table) == {("2025-01", "loan_charges"): (5000.0, 1)}

"""Small hand-built landing areas for tests.

Every name, ID and text below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from dropwise.sources.tables import SCHEMAS, TABLE_NAMES, Tables

PROFILE_HEADER = "customer_id,name,gender,age,city,account_open_date,product_type,customer_tier"
TICKET_HEADER = "ticket_id,customer_id,complaint_category,complaint_date,severity"
BILL_HEADER = "bill_id,customer_id,month,amount_due,amount_paid,payment_date"
TRANSFER_HEAD = '[\n  {\n    "sender": "CUST000001",\n    "receiver": "CUST000002",\n    "transaction_amount": 5,\n    "transaction_date": "2025-05-01"\n  }'
LOAN_HEADER = "customer_id|loan_type|amount_utilized|utilization_date|loan_reason"

T0 = dt.datetime(2025, 5, 18, 14, 5, tzinfo=dt.timezone.utc)


def listing(path: str, head: str | None, size: int = 100, modified: dt.datetime = T0) -> tuple:
    return (path, size, modified, head)


def profile(path, line, cid="CUST000001", name="Test Person", gender="Male", age="30", city="Cairo",
            opened="2020-01-01", product="Savings", tier="Gold"):
    return (cid, name, gender, age, city, opened, product, tier, path, line)


def ticket(path, line, tid="TICKET000001", cid="CUST000001", cat="Delayed Refund", date="2025-05-08", sev="3"):
    return (tid, cid, cat, date, sev, path, line)


def bill(path, line, bid="BILL0000001", cid="CUST000001", month="2023-01", due="100", paid="80",
         paid_on="2023-01-08"):
    return (bid, cid, month, due, paid, paid_on, path, line)


def transfer(path, line, sender="CUST000001", receiver="CUST000002", amount="5", date="2025-05-01"):
    return (sender, receiver, amount, date, path, line)


def loan(path, line, cid="CUST000001", kind="Auto Loan", amount="10000", date="2025-04-18", reason="a new car"):
    return (cid, kind, amount, date, reason, path, line)


def make_tables(spark, **rows) -> Tables:
    """Tables from lists of tuples; tables not given are empty."""
    names = {
        "landing": "landing_files", "profiles": "profiles_raw", "tickets": "tickets_raw", "bills": "bills_raw",
        "transfers": "transfers_raw", "loans": "loans_raw", "ledger": "folder_status", "words": "word_list",
    }
    frames = {}
    for short, table in names.items():
        data = rows.get(short, [])
        if short == "words":
            data = [(w,) for w in data]
        frames[table] = spark.createDataFrame(data, SCHEMAS[table])
    assert set(frames) == set(TABLE_NAMES)
    return Tables.from_frames(spark, **frames)

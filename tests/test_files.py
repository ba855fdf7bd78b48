"""Reading a landing folder into the landed-data tables, checked row by row.

All file contents are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest

from dropwise.sources.files import file_records, landed_contents, listing_of, raw_table, read_records, write_landed_tables
from dropwise.operators import gate
from dropwise.session import new_work_dir
from dropwise.sources.tables import Tables


def _write(root, rel, text, binary=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(binary if binary is not None else text.encode("utf-8"))


def _tree(root):
    d = "feed1/2025-05-18/14"
    _write(root, f"{d}/customer_profiles.csv",
           "customer_id,name,gender,age,city,account_open_date,product_type,customer_tier\n"
           'CUST000001,"Doe, Jane",Female,30,Cairo,2020-01-01,Savings,Gold\n'
           'CUST000002,"Say ""hi""",Male,41, Giza,2019-3-7,CreditCard,Silver\n'
           "CUST000002,Same Line,Male,41,Giza,2019-03-07,CreditCard,Silver\n")
    _write(root, "feed1/2025-05-18/15/customer_profiles.csv",
           "name;customer_id;age;gender;city;account_open_date;product_type;customer_tier\n"
           "Ali;CUST000003;17;Male;Doha;2020-01-01;Savings;Gold\n")
    _write(root, f"{d}/Loans.TXT",
           "customer_id|loan_type|amount_utilized|utilization_date|loan_reason\n"
           "CUST000001|Auto Loan|10000|2025-04-18|a car, quickly\n"
           "CUST000002|Home Loan|20000|2025-04-19|roof; été repairs")
    records = [{"sender": "CUST000001", "receiver": "CUST000002", "transaction_amount": 36,
                "transaction_date": "2024-06-01"},
               {"sender": "CUST000002", "receiver": "CUST000001", "transaction_amount": "ten",
                "transaction_date": "2024-06-02"}]
    _write(root, f"{d}/transactions.json", json.dumps(records, indent=4))
    _write(root, f"{d}/support_tickets.csv", "")
    _write(root, f"{d}/notes.csv", "note\nx\n")
    _write(root, f"{d}/credit_cards_billing.csv", "", binary=b"\xff\xfe\x00bad")


def test_listing_reads_heads(spark, scratch_dir):
    _tree(scratch_dir)
    rows = {r.path.rsplit("landing", 1)[-1].split(scratch_dir)[-1]: r for r in listing_of(landed_contents(spark, scratch_dir)).collect()}
    by_name = {k.split("/", 1)[1] if k.startswith("/") else k: v for k, v in rows.items()}
    assert len(rows) == 7
    empty = [r for r in rows.values() if r.path.endswith("support_tickets.csv")][0]
    assert (empty.size_bytes, empty.head_text) == (0, "")
    bad = [r for r in rows.values() if r.path.endswith("credit_cards_billing.csv")][0]
    assert bad.head_text is None
    loans = [r for r in rows.values() if r.path.endswith("Loans.TXT")][0]
    assert loans.head_text.startswith("customer_id|loan_type")
    assert by_name


def test_raw_rows_by_header_name_with_line_numbers(spark, scratch_dir):
    _tree(scratch_dir)
    records = read_records(landed_contents(spark, scratch_dir))
    profiles = raw_table(records, "customer_profiles").collect()
    got = sorted((r.source_file.split("/")[-2], r.line_no, r.customer_id, r.name, r.age, r.city) for r in profiles)
    assert got == [
        ("14", 1, "CUST000001", "Doe, Jane", "30", "Cairo"),
        ("14", 2, "CUST000002", 'Say "hi"', "41", " Giza"),
        ("14", 3, "CUST000002", "Same Line", "41", "Giza"),
        ("15", 1, "CUST000003", "Ali", "17", "Doha"),
    ]
    transfers = sorted((r.line_no, r.sender, r.transaction_amount) for r in
                       raw_table(records, "transactions").collect())
    assert transfers == [(1, "CUST000001", "36"), (2, "CUST000002", "ten")]
    loans = sorted((r.line_no, r.loan_reason) for r in raw_table(records, "loans").collect())
    assert loans == [(1, "a car, quickly"), (2, "roof; été repairs")]


def test_files_feed_the_gate(spark, scratch_dir):
    _tree(scratch_dir)
    tables = new_work_dir(spark, "landed")
    write_landed_tables(landed_contents(spark, scratch_dir), tables)
    verdicts = {r.path.split("/")[-2] + "/" + r.path.rsplit("/", 1)[1]: r.reason
                for r in gate.file_gate(Tables.from_parquet(spark, tables)).collect()}
    assert verdicts == {
        "14/customer_profiles.csv": None,
        "15/customer_profiles.csv": "invalid rows",
        "14/Loans.TXT": None,
        "14/transactions.json": "invalid rows",
        "14/support_tickets.csv": "empty",
        "14/credit_cards_billing.csv": "unreadable",
    }


def test_a_character_across_the_end_of_the_head(spark):
    head = "x" * 2047
    rows = [("a", head + "é" + "y" * 50), ("b", head + "é"), ("c", "x" * 2045 + "漢"), ("d", "x" * 2044 + "👍 more")]
    contents = [(p, None, bytearray(t.encode())) for p, t in rows]
    contents += [("e", None, bytearray(head.encode() + b"\xff" + b"y" * 50)), ("f", None, bytearray("é".encode()[:1])), ("g", None, bytearray())]
    table = spark.createDataFrame(contents, "path string, sent_at timestamp, content binary")
    found = {r.path: r.head_text for r in listing_of(table).collect()}
    assert found == {"a": head, "b": head, "c": rows[2][1], "d": "x" * 2044 + "👍", "e": head, "f": None, "g": ""}


TICKETS = ["ticket_id", "severity"]


@pytest.mark.parametrize(
    ("content", "extension", "want"),
    [
        # Made-up files with the faults and oddities that producers send.
        ('severity,ticket_id\r\n3,"a\nb"\r\n\r\n,"say ""hi"""', "csv", [["a\nb", "3"], ['say "hi"', None]]),
        ("\ufeffticket_id,severity,ticket_id\nx,1,y\nz\n", "csv", [["x", "1"], ["z", None]]),
        ("ticket_id,severity\nx,\n\"\",2\n", "csv", [["x", None], [None, "2"]]),
        ("ticket_id,severity\nx,1,2\n", "csv", None),
        ("", "csv", []),
        ("ticket_id,severity", "csv", []),
        ('[{"ticket_id": "x", "severity": 10000000000000000000000}, {"severity": null}]', "json", [["x", "1" + "0" * 22], [None, None]]),
        ('[{"ticket_id": "x"}, {"tick', "json", None),
        ('{"ticket_id": "x"}', "json", None),
        ("[]", "json", []),
    ],
)
def test_records_of_one_file(content, extension, want):
    if want is None:
        with pytest.raises(ValueError):
            file_records(content.encode(), extension, ",", TICKETS)
    else:
        assert file_records(content.encode(), extension, ",", TICKETS)[1] == want


def test_a_bad_file_gives_its_reason_and_a_blank_in_a_path_is_kept(spark, scratch_dir):
    header = "customer_id|loan_type|amount_utilized|utilization_date|loan_reason\n"
    _write(scratch_dir, "feed 1 b/2025-05-18/14/loans.txt", header + "CUST000001|Auto Loan|10000|2025-04-18|a car\n")
    _write(scratch_dir, "feed 1 b/2025-05-18/15/loans.txt", header + "a|b|c|d|e|f\n")
    found = {r.source_file.split("/")[-2]: r for r in read_records(landed_contents(spark, scratch_dir)).collect()}
    assert found["14"].fields[4] == "a car" and "/feed 1 b/" in found["14"].source_file
    assert "more fields" in found["15"].problem and found["15"].line_no is None

"""Whole-file acceptance, reports and alerts on hand-built landing areas."""

from __future__ import annotations

from dropwise.operators import gate
from dropwise.sources import landing
from tests.builders import PROFILE_HEADER, TICKET_HEADER, listing, loan, make_tables, profile, ticket

D = "/landing/feed1/2025-05-18/14"


def _area(spark):
    good = f"{D}/customer_profiles.csv"
    bad = "/landing/feed1/2025-05-18/15/customer_profiles.csv"
    reordered = f"{D}/Loans.TXT"
    semicolon = f"{D}/support_tickets.csv"
    return make_tables(
        spark,
        landing=[
            listing(good, PROFILE_HEADER + "\n"),
            listing(bad, PROFILE_HEADER + "\r\n"),
            listing(reordered, "loan_type|customer_id|amount_utilized|utilization_date|loan_reason\n"),
            listing(semicolon, TICKET_HEADER.replace(",", ";") + "\n"),
            listing(f"{D}/transactions.json", None),
            listing(f"{D}/credit_cards_billing.csv", "", size=0),
            listing(f"{D}/loans.xml", "<loans/>"),
            listing("/landing/feed1/2025-05-18/16/credit_cards_billing.csv", "bill_id,customer_id,month\n"),
            listing("/landing/feed1/2025-05-18/16/support_tickets.csv", TICKET_HEADER + "\n"),
            listing(f"{D}/notes.csv", "note\n"),
            listing(f"{D}/_status.json", "{}"),
        ],
        profiles=[
            profile(good, 1), profile(good, 2), profile(good, 3, cid="CUST000002"),
            profile(bad, 1), profile(bad, 2, age="17"), profile(bad, 3, gender=None, tier="gold"),
        ],
        loans=[loan(reordered, 1, reason=None)],
        tickets=[ticket(semicolon, 1)],
    )


def test_gate_reasons(spark):
    got = {r.path.split("/landing/feed1/2025-05-18/")[1]: (r.passed, r.reason)
           for r in gate.file_gate(_area(spark)).collect()}
    assert got == {
        "14/customer_profiles.csv": (True, None),
        "15/customer_profiles.csv": (False, "invalid rows"),
        "14/Loans.TXT": (True, None),
        "14/support_tickets.csv": (True, None),
        "14/transactions.json": (False, "unreadable"),
        "14/credit_cards_billing.csv": (False, "empty"),
        "14/loans.xml": (False, "unsupported"),
        "16/credit_cards_billing.csv": (False, "header"),
        "16/support_tickets.csv": (False, "no rows"),
    }


def test_header_check_lists_missing_and_extra(spark):
    t = make_tables(spark, landing=[
        listing(f"{D}/credit_cards_billing.csv", "bill_id,customer_id,month,amount_due,payment_date,card_type\n"),
    ])
    r = landing.header_check(t.landing_files).first()
    assert (r.ok, r.missing, r.extra) == (False, ["amount_paid"], ["card_type"])


def test_error_report_text(spark):
    rows = gate.error_report(_area(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.rows, r.errors) == (2, 3)
    assert r.report == (
        '\nRow (2)\n  - age: "17" is an invalid range(18, 81).'
        '\n\nRow (3)\n  - gender: "nan" is an invalid choice.\n  - customer_tier: "gold" is an invalid choice.'
    )


def test_alerts_for_every_rejection(spark):
    alerts = {r.subject.rsplit("/", 2)[-2] + "/" + r.subject.rsplit("/", 1)[-1]: r
              for r in gate.rejection_alerts(_area(spark)).collect()}
    assert set(alerts) == {
        "15/customer_profiles.csv", "14/transactions.json", "14/credit_cards_billing.csv", "14/loans.xml",
        "16/credit_cards_billing.csv", "16/support_tickets.csv",
    }
    bad = alerts["15/customer_profiles.csv"]
    assert bad.errors == 3
    assert bad.first_errors == [
        'Row (2) age: "17" is an invalid range(18, 81)',
        'Row (3) gender: "nan" is an invalid choice',
        'Row (3) customer_tier: "gold" is an invalid choice',
    ]
    assert alerts["14/loans.xml"].first_errors == [] and alerts["14/loans.xml"].errors == 0


def test_first_errors_keep_ten(spark):
    path = f"{D}/customer_profiles.csv"
    t = make_tables(spark, landing=[listing(path, PROFILE_HEADER + "\n")],
                    profiles=[profile(path, i, age="200") for i in range(1, 30)])
    a = gate.rejection_alerts(t).first()
    assert a.errors == 29 and len(a.first_errors) == 10
    assert a.first_errors[0].startswith("Row (1) ") and a.first_errors[-1].startswith("Row (10) ")


def test_quarantine_only_content_rejections(spark):
    rows = gate.quarantine_rows(_area(spark)).orderBy("line_no").collect()
    assert [(r.line_no, r.reason, r.errors) for r in rows] == [
        (1, "invalid rows", []),
        (2, "invalid rows", ["age: is an invalid range(18, 81)"]),
        (3, "invalid rows", ["gender: is an invalid choice", "customer_tier: is an invalid choice"]),
    ]


def test_accepted_rows_come_only_from_passing_files(spark):
    t = _area(spark)
    rows = gate.accepted_rows(t, "customer_profiles").collect()
    assert sorted((r.source_file.split("/")[-2], r.line_no) for r in rows) == [("14", 1), ("14", 2), ("14", 3)]
    assert {(r.feed, str(r.ingest_date), r.ingest_hour) for r in rows} == {("feed1", "2025-05-18", 14)}


def test_drop_completeness(spark):
    rows = {r.folder.rsplit("/", 1)[1]: r for r in gate.drop_completeness(_area(spark)).collect()}
    assert rows["14"].passed == ["customer_profiles", "loans", "support_tickets"]
    assert rows["14"].missing == []
    assert rows["15"].missing == ["credit_cards_billing", "loans", "support_tickets", "transactions"]
    assert not rows["14"].complete


def test_delimiters(spark):
    t = make_tables(spark, landing=[
        listing(f"{D}/customer_profiles.csv", "a;b;c,d\n"),
        listing(f"{D}/loans.txt", "a|b\tc\r\n"),
        listing(f"{D}/support_tickets.csv", ""),
        listing(f"{D}/credit_cards_billing.csv", "abc"),
    ])
    got = {r.path.rsplit("/", 1)[1]: r.delimiter for r in landing.file_delimiter(t.landing_files).collect()}
    assert got == {"customer_profiles.csv": ";", "loans.txt": "|", "support_tickets.csv": ",",
                   "credit_cards_billing.csv": ","}


def test_custom_checks_return_messages(spark):
    from dropwise.operators.checks import custom_check

    path = f"{D}/customer_profiles.csv"
    t = make_tables(spark, landing=[listing(path, PROFILE_HEADER + "\n")], profiles=[
        profile(path, 1, name="Ali", city="Cairo"), profile(path, 2, name="1234", city=" Giza"),
        profile(path, 3, name=None, city=None), profile(path, 4, name="ليلى", city="Doha")])
    got = sorted((r.line_no, r.field, r.message) for r in custom_check(t).collect())
    assert got == [(2, "city", "has surrounding blanks"), (2, "name", "has no letters")]


def test_error_report_order_across_chunks(spark):
    path = f"{D}/customer_profiles.csv"
    bad_lines = [3, 4095, 4096, 4097, 9000, 12289]
    rows = [profile(path, i, age="99" if i in bad_lines else "30") for i in range(1, 12300)]
    t = make_tables(spark, landing=[listing(path, PROFILE_HEADER + "\n")], profiles=rows)
    r = gate.error_report(t).first()
    assert (r.rows, r.errors) == (len(bad_lines), len(bad_lines))
    assert r.report == "\n".join(
        f'\nRow ({n})\n  - age: "99" is an invalid range(18, 81).' for n in bad_lines
    )

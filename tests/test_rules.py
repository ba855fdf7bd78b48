"""Value parsing and row rules on hand-picked boundary values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dropwise.contract import CONTRACTS, dataset_from, resolve_rule
from dropwise.functions.parse import parse_date, parse_float, parse_integer, parse_month
from dropwise.operators.checks import contract_errors, rule_passes


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_integer_rule(spark):
    got = _eval(spark, ["34", "+5", "-5", " 34", "34.5", "1e3", "", None, "9223372036854775808", "٣"], parse_integer)
    assert got == [34, 5, -5, None, None, None, None, None, None, None]


def test_float_rule(spark):
    got = _eval(spark, ["100", "12.50", "-0.01", "1e3", "NaN", "Infinity", "1,250.00", "$40", "", " 5", None],
                parse_float)
    assert got[:4] == [100.0, 12.5, -0.01, 1000.0]
    assert math.isnan(got[4]) and got[5] == math.inf
    assert got[6:] == [None] * 5


def test_date_rule(spark):
    got = _eval(spark, ["2019-3-7", "2024-02-29", "2025-02-30", "18/05/2025", "", "2025-001-01", "0000-01-01",
                        "2025-01-05 ", None], parse_date)
    assert got == [dt.date(2019, 3, 7), dt.date(2024, 2, 29)] + [None] * 7


def test_month_rule(spark):
    got = _eval(spark, ["2025-4", "2025-04", "2025-13", "2025-04-01", "04-2025", None], parse_month)
    assert got == [dt.date(2025, 4, 1), dt.date(2025, 4, 1), None, None, None, None]


def _passes(spark, dataset, column, values):
    rule = resolve_rule(dataset, column)
    return _eval(spark, values, lambda c: rule_passes(rule, c))


def test_range_is_inclusive(spark):
    assert _passes(spark, "customer_profiles", "age", ["17", "18", "80", "81", None, "abc"]) == [
        False, True, True, False, False, False]


def test_enum_is_exact(spark):
    assert _passes(spark, "customer_profiles", "gender", ["Male", "male", "Female ", None]) == [
        True, False, False, False]


def test_id_format_full_match_any_decimal_digit(spark):
    values = ["CUST000001", "CUST00001", "CUST0000001", "CUST000001\n", "cust000001", "CUST٠٠١٦٦٧", None]
    assert _passes(spark, "customer_profiles", "customer_id", values) == [
        True, False, False, False, False, True, False]


def test_inherited_rule_is_format_only(spark):
    # A sender with no profile anywhere still passes.
    assert _passes(spark, "transactions", "sender", ["CUST999999"]) == [True]
    assert resolve_rule("loans", "customer_id") == resolve_rule("customer_profiles", "customer_id")


def test_amounts_allow_zero(spark):
    assert _passes(spark, "credit_cards_billing", "amount_due", ["0", "-0.01", "NaN", "1,250.00", None, "12"]) == [
        True, False, False, False, False, True]
    assert _passes(spark, "transactions", "transaction_amount", ["0", "12.5", "-5", "1e3"]) == [
        True, False, False, False]


def test_dates_and_months(spark):
    assert _passes(spark, "customer_profiles", "account_open_date", ["2025-02-30", "2024-02-29", "2025-1-5"]) == [
        False, True, True]
    assert _passes(spark, "credit_cards_billing", "month", ["2025-4", "2025-13", "2025-04-01"]) == [
        True, False, False]


def test_unchecked_columns_have_no_rule():
    assert resolve_rule("customer_profiles", "city") is None
    assert resolve_rule("customer_profiles", "name") is None
    assert resolve_rule("loans", "loan_reason") is None


def test_every_contract_column_listed():
    assert CONTRACTS["transactions"].column_names == ["sender", "receiver", "transaction_amount", "transaction_date"]


@pytest.mark.parametrize("dataset", sorted(CONTRACTS))
def test_inheritance_resolves(dataset):
    for col in CONTRACTS[dataset].columns:
        resolve_rule(dataset, col.name)


def test_contract_given_as_data_with_settings_and_several_rules(spark):
    branches = dataset_from("branches", {
        "branch_id": {"rules": [{"kind": "id", "prefix": "BR", "digits": 2, "message": "has a wrong format"}]},
        "manager": {"inherits": "customer_profiles.customer_id"},
        "street": {"rules": [
            {"kind": "custom", "check": "max_length", "settings": {"limit": 5}},
            {"kind": "custom", "check": "has_letters"},
        ]},
        "note": {},
    })
    rows = spark.createDataFrame(
        [("f", 1, "BR01", "CUST000001", "Nile", None), ("f", 2, "B1", "CUST1", "123456", "x")],
        "source_file string, line_no bigint, branch_id string, manager string, street string, note string",
    )
    got = [(r.line_no, r.field, r.message) for r in contract_errors(rows, branches).collect()]
    assert got == [
        (2, "branch_id", "has a wrong format"),
        (2, "manager", "has an invalid format (CUST{i:06d})"),
        (2, "street", "is longer than 5 characters"),
        (2, "street", "has no letters"),
    ]


def test_contract_with_an_unknown_rule_is_refused():
    with pytest.raises(ValueError, match="unknown rule kind"):
        dataset_from("branches", {"branch_id": {"rules": [{"kind": "colour"}]}})

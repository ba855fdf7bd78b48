"""Dataset contracts: the five bank datasets, their columns and their rules.

A contract lists each dataset's columns in order and, for the checked ones,
a rule with the message it reports (and further rules, where one is not
enough). The rules are plain data here; ``dropwise.operators.checks`` turns them
into Spark column expressions. ``dataset_from`` builds a contract from plain
data, such as a parsed YAML or JSON file.

Rule kinds:

* ``id``      whole-string match of a prefix plus a fixed number of decimal
              digits (any Unicode decimal digit counts);
* ``enum``    exact, case-sensitive membership;
* ``range``   an integer within an inclusive range;
* ``date``    a real calendar date written year-month-day;
* ``month``   a year-month with a month 1..12;
* ``amount``  a number of the column's type, not NaN and at least zero;
* ``custom``  a user-registered named check (see ``register_check``).

A column may also *inherit* another column's rule (``inherits``), as every
customer reference inherits the format of ``customer_profiles.customer_id``.
Inheritance is a format rule only; it never checks that the customer exists.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column

RULE_KINDS = ("id", "enum", "range", "date", "month", "amount", "custom")

# Dataset names, which are also the lower-cased file stems that carry them.
DATASETS = (
    "customer_profiles",
    "support_tickets",
    "credit_cards_billing",
    "transactions",
    "loans",
)

# File extensions that can be read; any other extension is rejected.
READABLE_EXTENSIONS = ("csv", "txt", "json")

# Allowed values of the enum columns, as the contract states them.
GENDERS = ("Male", "Female")
PRODUCT_TYPES = ("CreditCard", "Savings", "PremiumAccount")
CUSTOMER_TIERS = ("Gold", "Platinum", "Silver")
COMPLAINT_CATEGORIES = (
    "Unauthorized Transaction",
    "Delayed Refund",
    "Card Not Working",
    "Loan Application Rejected",
    "Account Locked",
    "Incorrect Charges",
    "Mobile App Issues",
    "Poor Customer Service",
    "ATM Withdrawal Failed",
    "KYC Verification Delay",
)
LOAN_TYPES = (
    "Personal Loan",
    "Auto Loan",
    "Home Loan",
    "Credit Card Loan",
    "Education Loan",
    "Business Loan",
    "Medical Loan",
    "Travel Loan",
    "Top-Up Loan",
    "Loan Against Deposit",
)

# Error messages, word for word as the reports print them.
MSG_CHOICE = "is an invalid choice"
MSG_DATE = "is an invalid date"
MSG_NEGATIVE = "is a negative number"


def range_message(low: int, high: int) -> str:
    """Message of a range rule; the printed upper end is exclusive."""
    return f"is an invalid range({low}, {high + 1})"


def format_message(template: str) -> str:
    """Message of an ID rule, quoting the ID's format template."""
    return f"has an invalid format ({template})"


@dataclass(frozen=True)
class Rule:
    kind: str
    message: str
    prefix: str | None = None
    digits: int | None = None
    values: tuple[str, ...] = ()
    low: int | None = None
    high: int | None = None
    type: str = "str"
    check: str | None = None
    settings: tuple[tuple[str, object], ...] = ()  # what a custom check is given


@dataclass(frozen=True)
class Column_:
    name: str
    type: str = "str"  # str, int, float, date, month
    rule: Rule | None = None
    inherits: str | None = None  # "dataset.column" whose rule applies
    more_rules: tuple[Rule, ...] = ()  # checked as well, each with its own message


@dataclass(frozen=True)
class Dataset:
    name: str
    raw_table: str
    columns: tuple[Column_, ...]
    file_format: str  # csv, delimited or json, as the bank sends it

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column_:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


CUSTOMER_ID_RULE = Rule("id", format_message("CUST{i:06d}"), prefix="CUST", digits=6)


def _customer_ref(name: str) -> Column_:
    return Column_(name, "str", inherits="customer_profiles.customer_id")


CONTRACTS: dict[str, Dataset] = {
    "customer_profiles": Dataset(
        "customer_profiles",
        "profiles_raw",
        (
            Column_("customer_id", "str", CUSTOMER_ID_RULE),
            Column_("name"),
            Column_("gender", "str", Rule("enum", MSG_CHOICE, values=GENDERS)),
            Column_("age", "int", Rule("range", range_message(18, 80), low=18, high=80)),
            Column_("city"),
            Column_("account_open_date", "date", Rule("date", MSG_DATE)),
            Column_("product_type", "str", Rule("enum", MSG_CHOICE, values=PRODUCT_TYPES)),
            Column_("customer_tier", "str", Rule("enum", MSG_CHOICE, values=CUSTOMER_TIERS)),
        ),
        "csv",
    ),
    "support_tickets": Dataset(
        "support_tickets",
        "tickets_raw",
        (
            Column_("ticket_id", "str", Rule("id", format_message("TICKET{i:06d}"), prefix="TICKET", digits=6)),
            _customer_ref("customer_id"),
            Column_("complaint_category", "str", Rule("enum", MSG_CHOICE, values=COMPLAINT_CATEGORIES)),
            Column_("complaint_date", "date", Rule("date", MSG_DATE)),
            Column_("severity", "int", Rule("range", range_message(0, 10), low=0, high=10)),
        ),
        "csv",
    ),
    "credit_cards_billing": Dataset(
        "credit_cards_billing",
        "bills_raw",
        (
            Column_("bill_id", "str", Rule("id", format_message("BILL{i:07d}"), prefix="BILL", digits=7)),
            _customer_ref("customer_id"),
            Column_("month", "month", Rule("month", MSG_DATE)),
            Column_("amount_due", "float", Rule("amount", MSG_NEGATIVE, type="float")),
            Column_("amount_paid", "float", Rule("amount", MSG_NEGATIVE, type="float")),
            Column_("payment_date", "date", Rule("date", MSG_DATE)),
        ),
        "csv",
    ),
    "transactions": Dataset(
        "transactions",
        "transfers_raw",
        (
            _customer_ref("sender"),
            _customer_ref("receiver"),
            Column_("transaction_amount", "int", Rule("amount", MSG_NEGATIVE, type="int")),
            Column_("transaction_date", "date", Rule("date", MSG_DATE)),
        ),
        "json",
    ),
    "loans": Dataset(
        "loans",
        "loans_raw",
        (
            _customer_ref("customer_id"),
            Column_("loan_type", "str", Rule("enum", MSG_CHOICE, values=LOAN_TYPES)),
            Column_("amount_utilized", "int", Rule("amount", MSG_NEGATIVE, type="int")),
            Column_("utilization_date", "date", Rule("date", MSG_DATE)),
            Column_("loan_reason"),
        ),
        "delimited",
    ),
}

RAW_TABLES = {d.raw_table: d.name for d in CONTRACTS.values()}


def resolve_rule(dataset: str, column: str, _seen: frozenset[str] = frozenset()) -> Rule | None:
    """The rule that applies to a column, following inheritance chains.

    A chain that loops back on itself is refused rather than followed forever.
    """
    key = f"{dataset}.{column}"
    if key in _seen:
        raise ValueError(f"rule inheritance cycle through {key}")
    col = CONTRACTS[dataset].column(column)
    if col.inherits:
        parent_ds, parent_col = col.inherits.split(".")
        return resolve_rule(parent_ds, parent_col, _seen | {key})
    return col.rule


def resolve_type(dataset: str, column: str) -> str:
    col = CONTRACTS[dataset].column(column)
    if col.inherits:
        parent_ds, parent_col = col.inherits.split(".")
        return resolve_type(parent_ds, parent_col)
    return col.type


def checked_columns(dataset: str | Dataset) -> list[tuple[int, str, Rule]]:
    """(position, column, rule) for every rule, in contract order.

    Takes the name of a built-in dataset or a contract of your own, whose
    columns may inherit the rules of built-in ones.
    """
    contract = CONTRACTS[dataset] if isinstance(dataset, str) else dataset
    out = []
    for pos, col in enumerate(contract.columns):
        rule = resolve_rule(*col.inherits.split(".")) if col.inherits else col.rule
        out += [(pos, col.name, r) for r in (rule, *col.more_rules) if r is not None]
    return out


def dataset_from(name: str, columns: dict[str, dict]) -> Dataset:
    """A contract from plain data.

    ``columns`` maps each column to its ``type``, the column it ``inherits``
    from, and its ``rules``: a list of the fields of ``Rule``, where
    ``settings`` is a mapping. An unknown field or rule kind is refused.
    """
    built = []
    for column, spec in columns.items():
        spec = dict(spec)
        rules = [_rule_from(r) for r in spec.pop("rules", [])]
        if not spec.get("inherits") and rules:
            spec["rule"] = rules.pop(0)
        built.append(Column_(column, more_rules=tuple(rules), **spec))
    return Dataset(name, f"{name}_raw", tuple(built), "csv")


def _rule_from(fields: dict) -> Rule:
    fields = {"message": "is incorrect", **fields}
    if fields["kind"] not in RULE_KINDS:
        raise ValueError(f"unknown rule kind {fields['kind']}")
    fields["values"] = tuple(fields.get("values", ()))
    fields["settings"] = tuple(sorted(fields.get("settings", {}).items()))
    return Rule(**fields)


# --------------------------------------------------------------------------
# User-registered checks. A check is a function (value Column, cfg dict) ->
# Column that yields an error message for a failing value and null for a
# passing one. Checks are plain Column expressions, so they run inside Spark's
# generated code; a check that needs arbitrary Python can wrap a pandas_udf.


@dataclass
class CheckRegistry:
    checks: dict[str, Callable[[Column, dict], Column]] = field(default_factory=dict)

    def register(self, name: str, fn: Callable[[Column, dict], Column]) -> None:
        self.checks[name] = fn

    def get(self, name: str) -> Callable[[Column, dict], Column]:
        return self.checks[name]


CHECKS = CheckRegistry()


def register_check(name: str):
    """Decorator registering a named column check in the shared registry."""

    def deco(fn: Callable[[Column, dict], Column]):
        CHECKS.register(name, fn)
        return fn

    return deco

"""Row validation against the dataset contracts.

Each checked column has one or more rules; a value fails one when its predicate
is false or null, so a null fails any rule declared on its column. The checks
are built-in Column expressions evaluated in generated code; a row's errors
are an array of (pos, field, value, message) structs in contract order, and
the long form has one row per failing (row, field).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.contract import CHECKS, CONTRACTS, Dataset, Rule, checked_columns
from dropwise.functions.cache import session_cached
from dropwise.functions.parse import parse_float, parse_integer, parse_date, parse_month
from dropwise.sources.tables import Tables


def id_pattern(prefix: str, digits: int) -> str:
    """Whole-string match of the prefix and ``digits`` Unicode decimal digits."""
    return "^" + prefix + r"\p{Nd}{" + str(digits) + r"}\z"


def rule_passes(rule: Rule, value: Column) -> Column:
    """Predicate that is true exactly when ``value`` satisfies ``rule``."""
    if rule.kind == "id":
        ok = value.rlike(id_pattern(rule.prefix, rule.digits))
    elif rule.kind == "enum":
        ok = value.isin(*rule.values)
    elif rule.kind == "range":
        ok = parse_integer(value).between(rule.low, rule.high)
    elif rule.kind == "date":
        ok = parse_date(value).isNotNull()
    elif rule.kind == "month":
        ok = parse_month(value).isNotNull()
    elif rule.kind == "amount":
        # The value is named once, as Spark may parse it again wherever it is named.
        ok = (F.nanvl(parse_float(value), F.lit(-1.0)) if rule.type == "float" else parse_integer(value)) >= 0
    elif rule.kind == "custom":
        ok = CHECKS.get(rule.check)(value, dict(rule.settings)).isNull()
    else:
        raise ValueError(f"unknown rule kind {rule.kind}")
    return F.coalesce(ok, F.lit(False))


def rule_message(rule: Rule, value: Column) -> Column:
    """What a failing value is told: the rule's message, or the custom check's own."""
    if rule.kind == "custom":
        return CHECKS.get(rule.check)(value, dict(rule.settings))
    return F.lit(rule.message)


@session_cached
def column_passes(rule: Rule, name: str) -> Column:
    """``rule_passes`` on a named column, built once per session."""
    return rule_passes(rule, F.col(name))


@session_cached
def row_is_invalid(dataset: str) -> Column:
    """True when a raw row of ``dataset`` breaks at least one rule."""
    oks = [column_passes(rule, name) for _, name, rule in checked_columns(dataset)]
    return ~reduce(lambda a, b: a & b, oks)


def error_array(dataset: str, rules: list[tuple[int, str, Rule]] | None = None) -> Column:
    """Array of (pos, field, value, message) for the row's failing columns."""
    return _error_array(dataset, tuple(checked_columns(dataset) if rules is None else rules))


@session_cached
def _error_array(dataset: str, rules: tuple[tuple[int, str, Rule], ...]) -> Column:
    items = [
        F.when(
            ~column_passes(rule, name),
            F.struct(
                F.lit(pos).alias("pos"),
                F.lit(name).alias("field"),
                F.col(name).alias("value"),
                rule_message(rule, F.col(name)).alias("message"),
            ),
        )
        for pos, name, rule in rules
    ]
    return F.array_compact(F.array(*items))


def contract_errors(raw: DataFrame, contract: Dataset) -> DataFrame:
    """Long-form errors of rows under a contract of your own (see ``dataset_from``)."""
    return dataset_errors(raw, contract.name, checked_columns(contract))


def dataset_errors(raw: DataFrame, dataset: str, rules: list[tuple[int, str, Rule]] | None = None) -> DataFrame:
    """Long-form errors of one raw table: one row per failing (row, field)."""
    return raw.select(
        "source_file",
        "line_no",
        F.lit(dataset).alias("dataset"),
        F.inline(error_array(dataset, rules)),
    )


def all_errors(tables: Tables) -> DataFrame:
    """Long-form errors of all five raw tables, with the field's contract position."""
    parts = [dataset_errors(tables.raw(ds), ds) for ds in CONTRACTS]
    return reduce(DataFrame.unionByName, parts)


def row_errors(tables: Tables) -> DataFrame:
    """One row per failing (source_file, line_no, field) over every landed row."""
    return all_errors(tables).select("source_file", "line_no", "field", "dataset", "value", "message")


def rule_check(tables: Tables, kinds: tuple[str, ...], fields: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Failing values of the rules of the given kinds, over the raw tables.

    ``fields`` optionally limits each dataset to some of its columns; the
    rule that applies is always the contract's, inheritance included.
    """
    parts = []
    for ds in CONTRACTS:
        rules = [
            (pos, name, rule)
            for pos, name, rule in checked_columns(ds)
            if rule.kind in kinds and (fields is None or name in fields.get(ds, ()))
        ]
        if fields is not None and ds not in fields:
            continue
        if not rules:
            continue
        parts.append(dataset_errors(tables.raw(ds), ds, rules))
    return reduce(DataFrame.unionByName, parts).select("source_file", "line_no", "field", "value", "message")


def range_check(tables: Tables) -> DataFrame:
    """Integers outside their inclusive range: age 18..80, severity 0..10."""
    return rule_check(tables, ("range",))


def enum_check(tables: Tables) -> DataFrame:
    """Values outside their column's allowed list."""
    return rule_check(tables, ("enum",))


def id_format_check(tables: Tables) -> DataFrame:
    """Malformed record IDs: customer, ticket and bill identifiers."""
    return rule_check(
        tables,
        ("id",),
        {
            "customer_profiles": ("customer_id",),
            "support_tickets": ("ticket_id",),
            "credit_cards_billing": ("bill_id",),
        },
    )


def date_check(tables: Tables) -> DataFrame:
    """Impossible or malformed dates, billing month included."""
    return rule_check(tables, ("date", "month"))


def non_negative_check(tables: Tables) -> DataFrame:
    """Money amounts that are negative, not numbers, or missing."""
    return rule_check(tables, ("amount",))


def inherited_check(tables: Tables) -> DataFrame:
    """The customer ID format applied to every column that inherits it."""
    fields = {}
    for ds, contract in CONTRACTS.items():
        names = tuple(c.name for c in contract.columns if c.inherits == "customer_profiles.customer_id")
        if names:
            fields[ds] = names
    return rule_check(tables, ("id",), fields)


def type_check(tables: Tables) -> DataFrame:
    """Per file and column, non-null values that do not have the column's type."""
    parsers = {"int": parse_integer, "float": parse_float, "date": parse_date, "month": parse_month}
    parts = []
    for ds, contract in CONTRACTS.items():
        typed = [(c.name, parsers[c.type]) for c in contract.columns if c.type in parsers]
        items = [
            F.when(F.col(name).isNotNull() & parse(F.col(name)).isNull(), F.lit(name))
            for name, parse in typed
        ]
        bad = tables.raw(ds).select(
            "source_file", "line_no", F.explode(F.array_compact(F.array(*items))).alias("field")
        )
        parts.append(
            bad.groupBy("source_file", "field")
            .agg(F.count(F.lit(1)).alias("bad_values"), F.min("line_no").alias("first_line"))
            .withColumn("dataset", F.lit(ds))
        )
    return reduce(DataFrame.unionByName, parts).select("source_file", "field", "dataset", "bad_values", "first_line")


def invalid_rows(tables: Tables) -> DataFrame:
    """Raw rows breaking at least one rule, with how many and which fields."""
    parts = []
    for ds in CONTRACTS:
        errs = error_array(ds)
        parts.append(
            tables.raw(ds)
            .select("source_file", "line_no", F.lit(ds).alias("dataset"), errs.alias("e"))
            .where(F.size("e") > 0)
            .select(
                "source_file",
                "line_no",
                "dataset",
                F.size("e").cast("bigint").alias("errors"),
                F.col("e.field").alias("fields"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def custom_check(
    tables: Tables,
    checks: dict[str, dict[str, str]] | None = None,
    settings: dict[str, dict] | None = None,
) -> DataFrame:
    """Apply registered named checks to columns of the raw tables.

    ``checks`` maps a dataset to {column: check name}; each check returns a
    message for a failing value and null otherwise. ``settings`` maps a check's
    name to the settings it is given. Output: one row per
    failing (source_file, line_no, field) with the raw value and message.
    """
    checks = DEFAULT_CUSTOM_CHECKS if checks is None else checks
    parts = []
    for ds, columns in checks.items():
        items = [
            F.struct(
                F.lit(name).alias("field"),
                F.lit(check).alias("check"),
                F.col(name).alias("value"),
                CHECKS.get(check)(F.col(name), (settings or {}).get(check, {})).alias("message"),
            )
            for name, check in columns.items()
        ]
        failing = F.filter(F.array(*items), lambda x: x["message"].isNotNull())
        parts.append(
            tables.raw(ds).select("source_file", "line_no", F.lit(ds).alias("dataset"), F.inline(failing))
        )
    return reduce(DataFrame.unionByName, parts)


# Checks shipped with the library, usable by name from any contract.


def _not_blank(value: Column, cfg: dict) -> Column:
    """Present and not only blanks; the default template of a truthy value."""
    return F.when(value.isNull() | (F.trim(value) == ""), F.lit("is incorrect"))


def _trimmed(value: Column, cfg: dict) -> Column:
    """No leading or trailing blanks."""
    return F.when(value != F.trim(value), F.lit("has surrounding blanks"))


def _no_control_chars(value: Column, cfg: dict) -> Column:
    """No control characters such as line feeds or tabs."""
    return F.when(value.rlike(r"\p{Cntrl}"), F.lit("has control characters"))


def _has_letters(value: Column, cfg: dict) -> Column:
    """At least one letter in any script; null passes."""
    return F.when(~value.rlike(r"\p{L}"), F.lit("has no letters"))


def _max_length(value: Column, cfg: dict) -> Column:
    """At most ``limit`` characters; null passes."""
    return F.when(F.length(value) > cfg["limit"], F.lit(f"is longer than {cfg['limit']} characters"))


def _at_least(value: Column, cfg: dict) -> Column:
    """A number of ``min`` or more; null and NaN fail."""
    enough = (value >= cfg["min"]) & ~F.isnan(value.cast("double"))
    return F.when(~F.coalesce(enough, F.lit(False)), F.lit(f"is below {cfg['min']}"))


CHECKS.register("at_least", _at_least)
CHECKS.register("max_length", _max_length)
CHECKS.register("has_letters", _has_letters)
CHECKS.register("not_blank", _not_blank)
CHECKS.register("trimmed", _trimmed)
CHECKS.register("no_control_chars", _no_control_chars)

# The free-text columns the contract leaves unchecked, with the checks a data
# team would start from.
DEFAULT_CUSTOM_CHECKS = {
    "customer_profiles": {"name": "has_letters", "city": "trimmed"},
    "loans": {"loan_reason": "no_control_chars"},
}

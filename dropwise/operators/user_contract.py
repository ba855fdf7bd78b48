"""Validate any table against a contract that the user gives as data.

A contract maps datasets to columns to rules, as read from a YAML or JSON file:

* ``foreign: dataset.column``: the rules of that column, and of those it names in turn;
* ``range: [low, high]``, both ends included;
* ``enum: [value, ...]``;
* ``regex`` on the whole text, with ``format`` as the name that messages give it;
* ``func``: a registered check, which gets the column's other settings.

All rules of a column are checked, in this order. Null and NaN fail every one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.contract import CHECKS, MSG_CHOICE, format_message, range_message

KINDS = ("foreign", "range", "enum", "regex", "func")


def column_rules(contract: dict, dataset: str, column: str, seen: tuple[str, ...] = ()) -> list[tuple[str, dict]]:
    """(kind, settings) of all rules of a column; refuses foreign references in a circle."""
    name = f"{dataset}.{column}"
    if name in seen:
        raise ValueError(f"foreign references form a cycle: {' > '.join([*seen, name])}")
    spec = contract[dataset][column]
    rules = column_rules(contract, *spec["foreign"].split("."), (*seen, name)) if "foreign" in spec else []
    return rules + [(kind, spec) for kind in KINDS[1:] if kind in spec]


def _failure(kind: str, spec: dict, value: Column) -> Column:
    """The message a value gets from one rule; null if it passes."""
    if kind == "range":
        ok, message = value.between(*spec["range"]), F.lit(range_message(*spec["range"]))
    elif kind == "enum":
        ok, message = value.isin(*spec["enum"]), F.lit(MSG_CHOICE)
    elif kind == "regex":
        whole = rf"\A(?:{spec['regex']})\z"
        ok, message = value.cast("string").rlike(whole), F.lit(format_message(spec.get("format", spec["regex"])))
    else:
        found = CHECKS.get(spec["func"])(value, {k: v for k, v in spec.items() if k not in KINDS})
        ok, message = found.isNull(), F.coalesce(found, F.lit("is incorrect"))
    missing = value.isNull() | F.coalesce(value.try_cast("double"), F.lit(0.0)).eqNullSafe(F.lit(float("nan")))
    return F.when(missing | ~F.coalesce(ok, F.lit(False)), message)


def validate(tables: dict[str, DataFrame], contract: dict) -> DataFrame:
    """One row per record and column that fails: dataset, record_id, field, message.

    A record is named by its table's first column, a whole number. The message
    is that of the last rule that fails.
    """
    rules = {ds: {c: column_rules(contract, ds, c) for c in columns} for ds, columns in contract.items()}
    parts = []
    for ds, columns in rules.items():
        df = tables[ds]
        fields = []
        for column, checks in columns.items():
            messages = [_failure(kind, spec, F.col(column)) for kind, spec in checks]
            if messages:
                fields.append(F.struct(F.lit(column).alias("field"), F.coalesce(*reversed(messages)).alias("message")))
        failing = F.filter(F.array(*fields), lambda f: f["message"].isNotNull())
        parts.append(df.select(F.lit(ds).alias("dataset"), F.col(df.columns[0]).cast("bigint").alias("record_id"), F.inline(failing)))
    return reduce(DataFrame.unionByName, parts)

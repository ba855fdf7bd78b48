"""Properties checked against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropwise.functions.parse import parse_date, parse_float, parse_integer, parse_month

CHARS = "0123456789+-.eEnNaAiIfFtTyY /٣"
pieces = st.one_of(
    st.text(alphabet=CHARS, max_size=12),
    st.from_regex(r"\A[+-]?[0-9]{1,20}\Z"),
    st.from_regex(r"\A[+-]?[0-9]{0,4}\.?[0-9]{0,4}([eE][+-]?[0-9]{1,3})?\Z"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{1,3}(-[0-9]{1,3})?\Z"),
    st.sampled_from(["NaN", "nan", "-Infinity", "infinity", "inf", "2024-02-29", "2023-02-29", "0000-01-01"]),
)


def py_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def py_float(s):
    if s is None:
        return None
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s) or re.fullmatch(
        r"(?i)[+-]?(nan|infinity)", s
    ):
        return float(s)
    return None


def py_date(s, pattern=r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"):
    m = re.fullmatch(pattern, s) if s is not None else None
    if not m:
        return None
    parts = [int(x) for x in m.groups()] + ([1] if len(m.groups()) == 2 else [])
    try:
        return dt.date(*parts)
    except ValueError:
        return None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=6, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=150))
def test_parsing_matches_plain_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.orderBy("i").select(
        parse_integer("v"), parse_float("v"), parse_date("v"), parse_month("v")
    ).collect()
    for v, (i, f, d, m) in zip(values, rows):
        assert i == py_int(v), v
        assert _same(f, py_float(v)), v
        assert d == py_date(v), v
        assert m == py_date(v, r"([0-9]{4})-([0-9]{1,2})"), v


def test_drop_masking_laws(spark, sf001):
    from dropwise.functions.cipher import unshift_text
    from dropwise.operators import gate, masking
    from dropwise.sources.tables import Tables

    t = Tables.from_parquet(spark, sf001)
    masked = masking.mask_loan_reasons(t, seed=42)
    again = masking.mask_loan_reasons(t, seed=42)
    rows = gate.accepted_rows(t, "loans").join(masked, ["source_file", "line_no"])
    key = masking.drop_key(42, F.col("feed"), F.col("ingest_date"), F.col("ingest_hour"))
    checked = rows.select(
        (unshift_text(F.col("masked_reason"), key).eqNullSafe(F.col("loan_reason"))).alias("back"),
        key.alias("k"), "feed", "ingest_date", "ingest_hour",
    )
    assert checked.where(~F.col("back")).count() == 0
    assert checked.groupBy("feed", "ingest_date", "ingest_hour").agg(F.countDistinct("k").alias("n")) \
        .where("n > 1").count() == 0
    assert sorted(masked.collect()) == sorted(again.collect())
    assert masked.count() == gate.accepted_rows(t, "loans").count()

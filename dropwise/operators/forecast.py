"""Which active customers will stop sending money?

A naive Bayes model over two facts of a customer at a cutoff date: the days
since the last transfer, and the days with a transfer in the 90 days before.
It learns from earlier cutoffs, 90 days apart, whose outcomes are known by the
cutoff asked for. The model is a table of counts, so equal input gives equal
probabilities, and its size is the number of bands, however many customers there are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.operators.gate import accepted_rows
from dropwise.operators.typed import typed
from dropwise.sources.tables import Tables

DEFAULT_CUTOFF = dt.date(2025, 2, 18)
HORIZON_DAYS = 90
PAST_CUTOFFS = 4
FACTS = ("idle", "busy")


def _band(number: Column) -> Column:
    """Number of doublings above zero: 1, 2-3, 4-7 and so on share a band."""
    return F.floor(F.log2(number + 1)).cast("int")


def customer_facts(transfers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each sender's bands at the cutoff (``back`` = 0) and at the earlier ones.

    ``churned`` tells whether the 90 days after that cutoff were without a
    transfer; it is null for the latest. Cutoffs before a customer's first
    transfer give no row.
    """
    cutoffs = [cutoff - dt.timedelta(days=HORIZON_DAYS * back) for back in range(PAST_CUTOFFS + 1)]
    day = F.col("transaction_date")
    days = transfers.where(day < F.lit(cutoff)).select("sender", day).distinct()
    known = []
    for at in cutoffs:
        start = at - dt.timedelta(days=HORIZON_DAYS)
        known += [F.max(F.when(day < F.lit(at), day)), F.count_if((day >= F.lit(start)) & (day < F.lit(at)))]
    names = [f"{fact}{back}" for back in range(len(cutoffs)) for fact in ("last", "days")]
    per_sender = days.groupBy("sender").agg(*[k.alias(n) for k, n in zip(known, names)])
    rows = [
        F.struct(
            F.lit(back).alias("back"),
            _band(F.datediff(F.lit(at), F.col(f"last{back}"))).alias("idle"),
            _band(F.col(f"days{back}")).alias("busy"),
            (F.col(f"days{back - 1}") == 0 if back else F.lit(None).cast("boolean")).alias("churned"),
        )
        for back, at in enumerate(cutoffs)
    ]
    return per_sender.select(F.col("sender").alias("customer_id"), F.inline(F.array(*rows))).where(F.col("idle").isNotNull())


def _log_odds(past: DataFrame) -> Column:
    """The model as an expression over the facts' bands.

    Counts start at one, so a band never seen says nothing and no estimate is certain.
    """
    sides = [F.count_if("churned").alias("gone"), F.count_if(~F.col("churned")).alias("stayed")]
    counts = past.groupingSets([[F.col(f)] for f in FACTS] + [[]], *FACTS).agg(*sides)
    # One row for each band: a few dozen, since a band doubles the number of days.
    rows = counts.collect()
    total = next((r for r in rows if all(r[f] is None for f in FACTS)), None)
    gone, stayed = (total["gone"] + 1, total["stayed"] + 1) if total else (1, 1)
    odds = [F.log(F.lit(gone / stayed))]
    for fact in FACTS:
        ratio = F.lit(1.0)
        for r in sorted((r for r in rows if r[fact] is not None), key=lambda r: r[fact]):
            seen = ((r["gone"] + 1) / gone) / ((r["stayed"] + 1) / stayed)
            ratio = F.when(F.col(fact) == r[fact], F.lit(seen)).otherwise(ratio)
        odds.append(F.log(ratio))
    return reduce(Column.__add__, odds)


def churn_forecast(tables: Tables, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Chance that each sender of before the cutoff sends nothing from then on."""
    transfers = typed(accepted_rows(tables, "transactions"), "transactions", with_drop=False)
    facts = customer_facts(transfers, cutoff)
    chance = 1 / (1 + F.exp(-_log_odds(facts.where(F.col("back") > 0))))
    return facts.where(F.col("back") == 0).select("customer_id", chance.alias("churn_probability"))

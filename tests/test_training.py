"""Training rows, what drives churn, and data for analysts."""

from __future__ import annotations

import base64
import datetime as dt
import glob
import hmac
import math
import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dropwise.operators import training
from dropwise.plans.extract import customer_token, write_extract
from tests.builders import TRANSFER_HEAD, listing, make_tables, transfer


def test_drivers_are_at_the_minimum_of_the_loss(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        idle, sent = rng.randint(1, 90), rng.randint(1, 40)
        gone = int(rng.random() < 1 / (1 + math.exp(2 - idle / 30 + sent / 20)))
        rows.append((idle, sent, rng.randint(0, 3), 0, rng.randint(0, 2), rng.randint(0, 9), gone))
    schema = ", ".join(f"{t} long" for t in (*training.TRAITS, "churned"))
    found = {r.trait: r.odds_ratio for r in training.churn_drivers(spark.createDataFrame(rows, schema)).collect()}

    data = np.array(rows, float)
    x, y = data[:, :-1], data[:, -1]
    sd = x.std(axis=0, ddof=1)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1)])
    penalty = np.array([0.0] + [0.01] * 6)
    w = np.zeros(7)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + penalty * w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), slope)
    assert all(math.isclose(found[t], math.exp(v), rel_tol=1e-3) for t, v in zip(training.TRAITS, w[1:]))
    assert found["late_bills"] == 1
    same = spark.createDataFrame([r[:-1] + (1,) for r in rows[:5]], schema)
    assert training.churn_drivers(same).count() == training.churn_drivers(same.limit(0)).count() == 0


def test_added_cutoffs_leave_earlier_rows(spark, scratch_dir):
    path = "/landing/feed1/2025-05-12/03/transactions.json"

    def sent(*days):
        return make_tables(spark, landing=[listing(path, TRANSFER_HEAD)], transfers=[transfer(path, i, date=d) for i, d in enumerate(days, 1)])

    june, july = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    table = training.TrainingTable(scratch_dir)
    table.add(sent("2024-05-31", "2024-03-03", "2024-03-02"), [june])
    table.add(sent("2024-06-01"), [june, july])
    rows = [(r.cutoff, r.days_inactive, r.transfers, r.churned) for r in table.read(spark).orderBy("cutoff").collect()]
    assert rows == [(june, 1, 2, 1), (july, 30, 1, 1)]


def test_tokens_are_keyed_digests(spark):
    ids = ["CUST000001", "CUST٠٠٠٠٠١", "", None]
    table = spark.createDataFrame([(i,) for i in ids], "id string")
    # Secrets made up for the test.
    for secret in ("short", "long" * 30):
        found = [r.t for r in table.select(customer_token(F.col("id"), secret).alias("t")).collect()]
        digests = [None if i is None else hmac.digest(secret.encode(), i.encode(), "sha256")[:16] for i in ids]
        assert found == [None if d is None else base64.b64encode(d).decode().rstrip("=") for d in digests]


def test_extract_stores_each_token_once_per_row_group(spark, scratch_dir):
    file, customers = "/landing/f/2025-05-12/03/transactions.json", 60_000
    number = (F.col("id") * 7919 % customers).cast("string")
    ids = F.concat(F.lit("CUST"), F.lpad(number, 6, "0"))
    rows = spark.range(1, 6 * customers + 1, 1, 1).select(
        ids.alias("sender"), ids.alias("receiver"), F.lit("5").alias("transaction_amount"), F.lit("2025-05-01").alias("transaction_date"),
        F.lit(file).alias("source_file"), F.col("id").alias("line_no"))
    t = make_tables(spark, landing=[listing(file, TRANSFER_HEAD)]).replace(transfers_raw=rows)
    assert write_extract(t, scratch_dir, "made up for the test").select("token").distinct().count() == customers
    for part in glob.glob(f"{scratch_dir}/transactions/*.parquet"):
        written = pq.read_metadata(part)
        for column in (written.row_group(g).column(c) for g in range(written.num_row_groups) for c in range(written.num_columns)):
            if column.path_in_schema in ("sender", "receiver"):
                # 22 characters a customer, and two bytes or so a row.
                assert column.total_compressed_size < 26 * customers + 3 * column.num_values

"""Batch ingestion runs: partitions, idempotence, resume and re-processing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dropwise.contract import DATASETS
from dropwise.functions.cipher import unshift_text
from dropwise.operators import gate
from dropwise.operators.churn import last_transfer
from dropwise.operators.masking import drop_key
from dropwise.plans import ingest
from dropwise.session import stored
from dropwise.sources.tables import Tables
from tests.builders import (
    LOAN_HEADER, PROFILE_HEADER, TRANSFER_HEAD, listing, loan, make_tables, profile, transfer,
)

A = "/landing/feed1/2025-05-17/09"
B = "/landing/feed1/2025-05-18/14"


def _area(spark, ledger=()):
    return make_tables(
        spark,
        landing=[
            listing(f"{A}/customer_profiles.csv", PROFILE_HEADER + "\n"),
            listing(f"{A}/transactions.json", TRANSFER_HEAD),
            listing(f"{A}/loans.txt", LOAN_HEADER + "\n"),
            listing(f"{B}/customer_profiles.csv", PROFILE_HEADER + "\n"),
            listing(f"{B}/transactions.json", TRANSFER_HEAD),
        ],
        profiles=[profile(f"{A}/customer_profiles.csv", 1), profile(f"{A}/customer_profiles.csv", 2),
                  profile(f"{B}/customer_profiles.csv", 1), profile(f"{B}/customer_profiles.csv", 2, age="17")],
        transfers=[transfer(f"{A}/transactions.json", 1), transfer(f"{B}/transactions.json", 1),
                   transfer(f"{B}/transactions.json", 2)],
        loans=[loan(f"{A}/loans.txt", 1, reason="Buying a Car, fast!"), loan(f"{A}/loans.txt", 2, reason=None)],
        ledger=list(ledger),
    )


def _count(spark, path):
    return spark.read.parquet(path).count() if os.path.exists(path) else 0


def test_reports_read_rejected_rows_once(spark, scratch_dir, monkeypatch):
    t, raw, read = _area(spark), Tables.raw, []
    outcomes = stored(ingest.file_outcomes(gate.gated_files(t)), "outcomes")
    monkeypatch.setattr(Tables, "raw", lambda self, dataset: read.append(dataset) or raw(self, dataset))
    wh = ingest.Warehouse(scratch_dir)
    ingest.write_reports(t, outcomes, wh, "run")
    assert sorted(read) == sorted(DATASETS)
    assert _count(spark, wh.error_rows) == 1 and _count(spark, wh.quarantine) == 2


def test_backfill_writes_partitions_and_reports(spark, scratch_dir):
    t = _area(spark)
    wh = ingest.Warehouse(scratch_dir)
    out = {r.path.split("/landing/feed1/")[1]: r for r in ingest.ingest_backfill(t, wh).collect()}
    assert out["2025-05-18/14/customer_profiles.csv"].outcome == "rejected"
    assert out["2025-05-18/14/customer_profiles.csv"].rows_invalid == 1
    assert out["2025-05-17/09/customer_profiles.csv"].rows_written == 2
    profiles = spark.read.parquet(wh.table("customer_profiles"))
    assert profiles.count() == 2
    assert {(r.feed, str(r.ingest_date), r.ingest_hour) for r in profiles.collect()} == {("feed1", "2025-05-17", 9)}
    assert [d for d in os.listdir(wh.table("transactions")) if not d.startswith("_")] == ["feed=feed1"]
    assert spark.read.parquet(wh.alerts).count() == 1
    assert spark.read.parquet(wh.error_reports).count() == 1
    assert spark.read.parquet(wh.quarantine).count() == 2
    ledger = spark.read.parquet(wh.ledger)
    assert ledger.count() == 5


def test_second_run_writes_nothing(spark, scratch_dir):
    t = _area(spark)
    wh = ingest.Warehouse(scratch_dir)
    ingest.ingest_backfill(t, wh).collect()
    before = {ds: _count(spark, wh.table(ds)) for ds in ("customer_profiles", "transactions", "loans")}
    again = ingest.ingest_backfill(t, wh).collect()
    assert again == []
    assert {ds: _count(spark, wh.table(ds)) for ds in before} == before
    assert spark.read.parquet(wh.ledger).count() == 5


def _stop_before_the_ledger(*args):
    raise KeyboardInterrupt


@pytest.mark.parametrize("inside", [False, True])
def test_a_stopped_run_is_finished_before_new_files_are_taken(spark, scratch_dir, monkeypatch, inside):
    t = _area(spark)
    wh = ingest.Warehouse(scratch_dir)
    with monkeypatch.context() as m:
        m.setattr(ingest, "append_ledger", _stop_before_the_ledger)
        with pytest.raises(KeyboardInterrupt):
            ingest.ingest_backfill(t, wh)
    assert not os.path.exists(wh.ledger)
    if inside:
        # Spark creates the folder before any record is committed to it.
        (run,) = [d for d in os.listdir(wh.started) if d.startswith("run=")]
        os.makedirs(os.path.join(wh.ledger, run, "_temporary", "0"))
    # Another file lands before the next run.
    landed = t.landing_files.unionByName(spark.createDataFrame([listing(f"{B}/loans.xml", "<x/>")], t.landing_files.schema))
    rows = ingest.ingest_backfill(t.replace(landing_files=landed), wh).collect()
    assert len(rows) == len({r.path for r in rows}) == 6
    assert _count(spark, wh.table("transactions")) == 3
    assert _count(spark, wh.table("customer_profiles")) == 2
    assert sorted(r.subject for r in spark.read.parquet(wh.alerts).collect()) == sorted(set(r.subject for r in spark.read.parquet(wh.alerts).collect()))
    assert spark.read.parquet(wh.alerts).count() == 2
    assert spark.read.parquet(wh.quarantine).count() == 2
    assert spark.read.parquet(wh.ledger).count() == 6


def _rows(spark, wh, ds):
    return sorted((r.source_file, r.line_no) for r in spark.read.parquet(wh.table(ds)).collect())


def test_reprocessing_a_file_that_is_rejected_now_removes_its_rows_only(spark, scratch_dir):
    nine, padded = "/landing/feed1/2025-05-17/9", A  # two folders of one hour
    files = [listing(f"{f}/customer_profiles.csv", PROFILE_HEADER + "\n") for f in (nine, padded, B)]
    good = [profile(f"{f}/customer_profiles.csv", 1) for f in (nine, padded, B)]
    wh = ingest.Warehouse(scratch_dir)
    ingest.ingest_backfill(make_tables(spark, landing=files, profiles=good), wh).collect()
    before = _rows(spark, wh, "customer_profiles")
    assert len(before) == 3
    for folder, kept in ((nine, before[0:1] + before[2:]), (B, before[0:1])):
        bad = [profile(f"{folder}/customer_profiles.csv", 1, age="7")] + [r for r in good if folder + "/" not in str(r)]
        t = make_tables(spark, landing=files, profiles=bad)
        for _ in range(2):
            (row,) = ingest.reprocess_drop(t, wh, folder).collect()
            assert row.outcome == "rejected"
            left = _rows(spark, wh, "customer_profiles")
            assert (f"{folder}/customer_profiles.csv", 1) not in left
        assert len(left) == len(kept)
    ingest.reprocess_drop(make_tables(spark, landing=files, profiles=good), wh, B).collect()
    assert _rows(spark, wh, "customer_profiles") == [(f"{A}/customer_profiles.csv", 1), (f"{B}/customer_profiles.csv", 1)]


def test_ledger_skips_saved_and_rejected_and_resumes_valid(spark, scratch_dir):
    import datetime as dt

    at = dt.datetime(2025, 5, 18, 15, tzinfo=dt.timezone.utc)
    t = _area(spark, ledger=[(A, "customer_profiles", True, True, at), (A, "transactions", False, False, at),
                             (A, "loans", True, False, at)])
    rows = {r.path.split("/landing/feed1/")[1] for r in ingest.ingest_backfill(t, ingest.Warehouse(scratch_dir),
                                                                                 t.folder_status).collect()}
    assert rows == {"2025-05-17/09/loans.txt", "2025-05-18/14/customer_profiles.csv", "2025-05-18/14/transactions.json"}


def test_reprocess_replaces_only_its_drop(spark, scratch_dir):
    t = _area(spark)
    wh = ingest.Warehouse(scratch_dir)
    ingest.ingest_backfill(t, wh).collect()
    before = sorted(spark.read.parquet(wh.table("transactions")).select("source_file", "line_no").collect())
    for _ in range(2):
        out = ingest.reprocess_drop(t, wh, B).collect()
        assert {r.path.rsplit("/", 1)[1] for r in out} == {"customer_profiles.csv", "transactions.json"}
    after = sorted(spark.read.parquet(wh.table("transactions")).select("source_file", "line_no").collect())
    assert after == before
    assert ingest.smallest_drop_folder(t.landing_files) == A


def test_masked_loans_unmask_with_the_drop_key(spark, scratch_dir):
    t = _area(spark)
    wh = ingest.Warehouse(scratch_dir)
    ingest.ingest_backfill(t, wh, mask_seed=42).collect()
    written = spark.read.parquet(wh.table("loans"))
    key = drop_key(42, F.col("feed"), F.col("ingest_date"), F.col("ingest_hour"))
    rows = written.select("line_no", "loan_reason", unshift_text(F.col("loan_reason"), key).alias("plain")).orderBy(
        "line_no").collect()
    assert rows[0].loan_reason != "Buying a Car, fast!" and rows[0].plain == "Buying a Car, fast!"
    assert rows[1].loan_reason is None and rows[1].plain is None


def test_publish_refuses_empty_input(spark, scratch_dir):
    t = make_tables(spark, landing=[listing(f"{A}/loans.xml", "<x/>")])
    wh = ingest.Warehouse(scratch_dir)
    assert ingest.publish_partitions(t, wh).collect() == []
    assert not os.path.exists(wh.table("loans"))


def test_analytics_use_the_verdicts_that_runs_kept(spark, scratch_dir, monkeypatch):
    t = _area(spark)
    wh = ingest.Warehouse(scratch_dir)
    assert last_transfer(ingest.with_kept_verdicts(t, wh)).count() == 0  # nothing is ingested yet
    expected = sorted(last_transfer(t).collect())
    ingest.ingest_backfill(t, wh).collect()
    ingest.reprocess_drop(t, wh, A).collect()
    kept = ingest.with_kept_verdicts(t, wh)
    monkeypatch.setattr(gate, "gated_files", None)  # judging again would fail
    assert sorted(last_transfer(kept).collect()) == expected
    assert {r.path for r in kept.verdicts.collect()} == {r.path for r in t.landing_files.collect()}
    assert kept.verdicts.count() == 5

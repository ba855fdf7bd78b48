"""Streams over the file listing end with the batch results, across restarts and arrival orders."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from dropwise.operators import churn, gate
from dropwise.plans import ingest
from dropwise.streaming import landing_stream as ls
from dropwise.sources.tables import TABLE_NAMES, Tables
from tests.builders import (
    LOAN_HEADER, PROFILE_HEADER, TRANSFER_HEAD, listing, loan, make_tables, profile, transfer,
)

OLD = "/landing/feed1/2025-05-10/03"
NEW = "/landing/feed1/2025-05-18/14"


def _area(spark):
    files = [
        listing(f"{NEW}/transactions.json", TRANSFER_HEAD),
        listing(f"{NEW}/customer_profiles.csv", PROFILE_HEADER + "\n"),
        listing(f"{OLD}/transactions.json", TRANSFER_HEAD),
        listing(f"{OLD}/customer_profiles.csv", PROFILE_HEADER + "\n"),
        listing(f"{OLD}/loans.xml", "<x/>"),
    ]
    t = make_tables(
        spark,
        landing=files,
        profiles=[profile(f"{NEW}/customer_profiles.csv", 1), profile(f"{OLD}/customer_profiles.csv", 1, age="7")],
        transfers=[transfer(f"{NEW}/transactions.json", 1, sender="CUST000001", date="2025-05-17"),
                   transfer(f"{OLD}/transactions.json", 1, sender="CUST000001", date="2025-04-01"),
                   transfer(f"{OLD}/transactions.json", 2, sender="CUST000005", date="2025-04-02")],
    )
    return t, files


def _land(folder, files, n):
    """Write one listing part, as a lister appends newly seen files."""
    table = pa.table({
        "path": [f[0] for f in files], "size_bytes": [f[1] for f in files],
        "modified_at": pa.array([f[2] for f in files], pa.timestamp("us", tz="UTC")),
        "head_text": [f[3] for f in files],
    })
    pq.write_table(table, os.path.join(folder, f"part-{n:03d}.parquet"))


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def test_last_transfer_stream_equals_batch_in_any_order(spark, scratch_dir):
    t, files = _area(spark)
    listing_dir = os.path.join(scratch_dir, "listing")
    os.makedirs(listing_dir)
    dirs = ls.StreamDirs(os.path.join(scratch_dir, "job"))
    # The newest drop lands first; the old one (older dates) lands late.
    _land(listing_dir, files[:2], 0)
    ls.stream_last_transfer(t, listing_dir, dirs, max_files_per_trigger=1)
    mid = {r.customer_id: r.last_transfer_date for r in ls.read_last_transfer(spark, dirs).collect()}
    _land(listing_dir, files[2:], 1)
    ls.stream_last_transfer(t, listing_dir, dirs, max_files_per_trigger=1)
    final = ls.read_last_transfer(spark, dirs).collect()
    assert _sorted(final) == _sorted(churn.last_transfer(t).collect())
    assert {r.customer_id: r.last_transfer_date for r in final}["CUST000001"] == mid["CUST000001"]


def test_folded_state_is_read_with_the_newest_batches_only(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ls, "FOLDED_BATCHES", 3)
    t, files = _area(spark)
    listing_dir = os.path.join(scratch_dir, "listing")
    os.makedirs(listing_dir)
    dirs = ls.StreamDirs(os.path.join(scratch_dir, "job"))
    # Batches 0 to 3; the two transfer files are in 1 and 3.
    for n, f in enumerate((files[1], files[0], files[3], files[2])):
        _land(listing_dir, [f], n)
    ls.stream_last_transfer(t, listing_dir, dirs, max_files_per_trigger=1)
    want = _sorted(churn.last_transfer(t).collect())
    state = ls.read_last_transfer(spark, dirs)
    assert _sorted(state.collect()) == want
    assert {os.path.basename(os.path.dirname(p)) for p in state.inputFiles()} == {"upto=2", "batch=3"}
    # A fold that stopped before its end is not read.
    os.makedirs(os.path.join(dirs.output("last_transfer_folds"), "upto=5", "_temporary"))
    assert _sorted(ls.read_last_transfer(spark, dirs).collect()) == want


def test_alert_stream_raises_each_alert_once_across_restarts(spark, scratch_dir):
    t, files = _area(spark)
    listing_dir = os.path.join(scratch_dir, "listing")
    os.makedirs(listing_dir)
    dirs = ls.StreamDirs(os.path.join(scratch_dir, "job"))
    for n, part in enumerate([files[:1], files[1:3], files[3:]]):
        _land(listing_dir, part, n)
        ls.stream_rejection_alerts(t, listing_dir, dirs)
    ls.stream_rejection_alerts(t, listing_dir, dirs)
    got = ls.read_alerts(spark, dirs).collect()
    assert _sorted(got) == _sorted(gate.rejection_alerts(t).collect())
    assert len({r.subject for r in got}) == len(got) == 2


def test_ingest_stream_equals_backfill(spark, scratch_dir):
    t, files = _area(spark)
    listing_dir = os.path.join(scratch_dir, "listing")
    os.makedirs(listing_dir)
    dirs = ls.StreamDirs(os.path.join(scratch_dir, "job"))
    wh = ingest.Warehouse(os.path.join(scratch_dir, "stream-wh"))
    _land(listing_dir, files[:3], 0)
    ls.stream_ingest(t, listing_dir, dirs, wh, max_files_per_trigger=2)
    _land(listing_dir, files[3:], 1)
    ls.stream_ingest(t, listing_dir, dirs, wh, max_files_per_trigger=2)
    streamed = ls.read_outcomes(spark, wh).collect()
    batch = ingest.ingest_backfill(t, ingest.Warehouse(os.path.join(scratch_dir, "batch-wh"))).collect()
    assert _sorted(streamed) == _sorted(batch)
    assert spark.read.parquet(wh.table("customer_profiles")).count() == 1


def test_unsettled_file_waits(spark, scratch_dir):
    import datetime as dt

    t, files = _area(spark)
    future = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=1)
    still_writing = (files[0][0], files[0][1], future, files[0][3])
    listing_dir = os.path.join(scratch_dir, "listing")
    os.makedirs(listing_dir)
    dirs = ls.StreamDirs(os.path.join(scratch_dir, "job"))
    wh = ingest.Warehouse(os.path.join(scratch_dir, "wh"))
    _land(listing_dir, [still_writing] + files[1:2], 0)
    ls.stream_ingest(t, listing_dir, dirs, wh)
    done = {r.path for r in ls.read_outcomes(spark, wh).collect()}
    assert done == {files[1][0]}
    waiting = spark.read.parquet(dirs.output("waiting")).collect()
    assert [r.path for r in waiting] == [files[0][0]]


def _stream(spark, t, folder, parts, tables_of=None):
    """Land listing parts one by one, running the stream after each; the outcomes' paths and states."""
    listing_dir = os.path.join(folder, "listing")
    os.makedirs(listing_dir)
    dirs, wh = ls.StreamDirs(os.path.join(folder, "job")), ingest.Warehouse(os.path.join(folder, "wh"))
    for n, part in enumerate(parts):
        if tables_of:
            tables_of(n)
        _land(listing_dir, part, n)
        ls.stream_ingest(t, "file://" + listing_dir, dirs, wh)
    return wh, {r.path: r.outcome for r in ls.read_outcomes(spark, wh).collect()}


def test_a_rejected_file_does_not_hide_the_next_one_of_its_drop(spark, scratch_dir):
    good = listing(f"{OLD}/loans.txt", LOAN_HEADER + "\n")
    t = make_tables(spark, landing=[good], loans=[loan(f"{OLD}/loans.txt", 1)])
    wh, found = _stream(spark, t, scratch_dir, [[listing(f"{OLD}/loans.xml", "<x/>")], [good]])
    assert found == {f"{OLD}/loans.xml": "rejected", f"{OLD}/loans.txt": "written"}
    assert spark.read.parquet(wh.table("loans")).count() == 1


def test_two_files_of_one_drop_in_two_batches_both_stay(spark, scratch_dir):
    files = [listing(f"{OLD}/loans.{e}", LOAN_HEADER + "\n") for e in ("txt", "csv")]
    t = make_tables(spark, landing=files, loans=[loan(f[0], 1) for f in files])
    wh, found = _stream(spark, t, scratch_dir, [files[:1], files[1:]])
    assert set(found.values()) == {"written"}
    assert {r.source_file for r in spark.read.parquet(wh.table("loans")).collect()} == {f[0] for f in files}


def test_rows_that_land_after_the_stream_started_are_seen(spark, scratch_dir):
    files = [listing(f"{f}/loans.txt", LOAN_HEADER + "\n") for f in (OLD, NEW)]
    folder = os.path.join(scratch_dir, "tables")
    t = make_tables(spark, landing=files, loans=[loan(f[0], 1) for f in files])
    for name in TABLE_NAMES:
        if name != "loans_raw":
            t[name].write.parquet(f"{folder}/{name}.parquet")

    def add(n):
        rows = t["loans_raw"].where(t["loans_raw"]["source_file"] == files[n][0])
        rows.write.mode("append").parquet(f"{folder}/loans_raw.parquet")

    wh, found = _stream(spark, Tables.from_parquet(spark, folder), os.path.join(scratch_dir, "s"), [files[:1], files[1:]], add)
    assert set(found.values()) == {"written"}


def test_a_held_file_is_taken_at_the_next_start_without_new_files(spark, scratch_dir):
    now = dt.datetime.now(dt.timezone.utc)
    path, size, _, head = listing(f"{OLD}/loans.txt", LOAN_HEADER + "\n")
    t = make_tables(spark, landing=[], loans=[loan(path, 1)])
    listing_dir = os.path.join(scratch_dir, "listing")
    os.makedirs(listing_dir)
    dirs, wh = ls.StreamDirs(os.path.join(scratch_dir, "job")), ingest.Warehouse(os.path.join(scratch_dir, "wh"))
    _land(listing_dir, [(path, size, now, head)], 0)
    ls.stream_ingest(t, listing_dir, dirs, wh, settle_seconds=3600)
    assert ls.read_outcomes(spark, wh).count() == 0
    for _ in range(2):
        ls.stream_ingest(t, listing_dir, dirs, wh, settle_seconds=0)
        assert [(r.path, r.outcome) for r in ls.read_outcomes(spark, wh).collect()] == [(path, "written")]


def test_a_running_stream_takes_a_held_file_though_no_other_lands(spark, scratch_dir):
    path, size, _, head = listing(f"{OLD}/loans.txt", LOAN_HEADER + "\n")
    t = make_tables(spark, landing=[], loans=[loan(path, 1)])
    listing_dir = os.path.join(scratch_dir, "listing")
    os.makedirs(listing_dir)
    dirs, wh = ls.StreamDirs(os.path.join(scratch_dir, "job")), ingest.Warehouse(os.path.join(scratch_dir, "wh"))
    # Still being written when the first batch runs, wherever the clock stands then.
    settles = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=20)
    _land(listing_dir, [(path, size, settles, head)], 0)
    query = ls.stream_ingest(t, listing_dir, dirs, wh, settle_seconds=0, available_now=False, every="1 second")
    try:
        held = False
        until = time.monotonic() + 180
        while time.monotonic() < until and query.isActive and ls.read_outcomes(spark, wh).isEmpty():
            held = held or os.path.exists(dirs.output("waiting"))
            time.sleep(1)
    finally:
        query.stop()
    assert held
    assert [(r.path, r.outcome) for r in ls.read_outcomes(spark, wh).collect()] == [(path, "written")]

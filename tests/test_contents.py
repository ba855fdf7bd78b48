"""Whole files ingested from their bytes: the stream, current customers and corrections.

All file contents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dropwise.operators import user_contract
from dropwise.plans import ingest, replay
from dropwise.plans.current_profiles import CurrentProfiles
from dropwise.streaming import landing_stream as ls
from tests.builders import PROFILE_HEADER

SENT = dt.datetime(2025, 5, 19, 12, tzinfo=dt.timezone.utc)
FOLDER = "/landing/feed 1/2025-05-19/10"
GOOD = "CUST000001,A,Male,30,{city},2020-01-01,Savings,Gold\n"


def _contents(spark, files, hours=0):
    rows = [(p, SENT + dt.timedelta(hours=hours), bytearray(text if isinstance(text, bytes) else text.encode())) for p, text in files.items()]
    return spark.createDataFrame(rows, ls.CONTENT_SCHEMA)


def _profiles(*cities):
    return PROFILE_HEADER + "\n" + "".join(GOOD.format(city=c) for c in cities)


def test_each_file_gets_the_first_matching_reason(spark, scratch_dir):
    name = "customer_profiles.csv"
    files = {
        f"{FOLDER}/{name}": _profiles("Giza", "Giza"),
        f"{FOLDER}/notes.csv": "x",
        f"{FOLDER}/loans.xml": "",
        f"{FOLDER}/loans.txt": "",
        f"{FOLDER}/support_tickets.csv": b"\xff",
        f"/landing/f/2025-05-19/11/{name}": PROFILE_HEADER + ",age\n" + GOOD.format(city="Giza").strip() + ",7\n",
        f"/landing/f/2025-05-19/12/{name}": PROFILE_HEADER + "\n",
        f"/landing/f/2025-05-19/13/{name}": _profiles("Giza").replace("Male", "M"),
        "/landing/f/2025-05-19/13/transactions.json": '[{"sender": "a"}, {"receiver": "b", "transaction_amount": 1}]',
    }
    _, outcomes = ingest.ingest_contents(_contents(spark, files), ingest.Warehouse(scratch_dir))
    found = {r.path: (r.reason, r.rows_read, r.rows_invalid, r.rows_written) for r in outcomes.collect()}
    assert list(found[p] for p in files if not p.endswith("notes.csv")) == [
        (None, 2, 0, 2), ("unsupported", 0, 0, 0), ("empty", 0, 0, 0), ("unreadable", 0, 0, 0), ("header", 1, 0, 0),
        ("no rows", 0, 0, 0), ("invalid rows", 1, 1, 0), ("header", 2, 2, 0),
    ]
    assert len(found) == 8


def test_stream_keeps_current_customers_across_restarts(spark, scratch_dir):
    landing, warehouse = os.path.join(scratch_dir, "landing"), ingest.Warehouse(os.path.join(scratch_dir, "warehouse"))
    dirs, current = ls.StreamDirs(os.path.join(scratch_dir, "job")), CurrentProfiles(os.path.join(scratch_dir, "current"))
    later, earlier = (f"/landing/f/2025-05-{d}/10/customer_profiles.csv" for d in (19, 12))
    for files in ({later: _profiles("Giza", "Luxor")}, {earlier: _profiles("Cairo")}):
        _contents(spark, files).write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            ls.watch_landing(spark, landing, dirs, warehouse, current)
        row = current.read(spark).collect()
        assert [(r.city, r.source_file, r.line_no) for r in row] == [("Luxor", later, 2)]
    assert sorted(r.path for r in ls.read_outcomes(spark, warehouse).collect()) == [earlier, later]
    assert spark.read.parquet(warehouse.table("customer_profiles")).count() == 3

    # A corrected version of the same file replaces its lines; a stopped version is not read.
    tables, outcomes = ingest.ingest_contents(_contents(spark, {later: _profiles("Giza", "Aswan")}), warehouse)
    os.makedirs(os.path.join(current.root, "version-99"))
    for _ in range(2):
        current.upsert(tables, outcomes)
    assert [r.city for r in current.read(spark).collect()] == ["Aswan"]


@pytest.mark.parametrize("stopped_in", [None, "write_accepted", "append_ledger"])
def test_corrections_release_their_files_from_quarantine(spark, scratch_dir, monkeypatch, stopped_in):
    warehouse = ingest.Warehouse(scratch_dir)
    path = {k: f"/landing/f/2025-05-19/{h}/customer_profiles.csv" for h, k in enumerate(("mended", "worse", "torn", "waiting", "sound"), 10)}
    bad = _profiles("Giza", "Giza").replace("Gold", "gold")
    ingest.ingest_contents(_contents(spark, {p: _profiles("Giza") if k == "sound" else bad for k, p in path.items()}), warehouse)
    sent = _contents(spark, {path["mended"]: _profiles("Giza"), path["worse"]: bad + GOOD.format(city="Giza"),
                             path["torn"]: b"\xff", path["sound"]: _profiles("Luxor")}, hours=1)

    def held():
        return {r.source_file: r["count"] for r in replay.quarantined(spark, warehouse).groupBy("source_file").count().collect()}

    def written():
        return sorted((r.source_file, r.city) for r in spark.read.parquet(warehouse.table("customer_profiles")).collect())

    if stopped_in:
        def stop(*_):
            raise KeyboardInterrupt

        with monkeypatch.context() as m:
            m.setattr(ingest, stopped_in, stop)
            with pytest.raises(KeyboardInterrupt):
                replay.replay_quarantine(sent, warehouse)
        # An ordinary run leaves stopped replays alone: it has other contents.
        assert ingest.unfinished_runs(spark, warehouse) == []
    found = {r.path: tuple(r)[2:] for r in replay.replay_quarantine(sent, warehouse).collect()}
    assert found == {
        path["mended"]: ("written", None, 2, 1), path["worse"]: ("rejected", "invalid rows", 2, 0),
        path["torn"]: ("rejected", "unreadable", 2, 0), path["waiting"]: ("waiting", None, 2, 0),
    }
    after = held(), written()
    assert after == ({path["worse"]: 3, path["torn"]: 2, path["waiting"]: 2}, [(path["mended"], "Giza"), (path["sound"], "Giza")])
    again = {r.path: r.state for r in replay.replay_quarantine(sent, warehouse).collect()}
    assert again == {path["worse"]: "rejected", path["torn"]: "rejected", path["waiting"]: "waiting"}
    assert (held(), written()) == after


def test_contents_of_corrections_are_not_shuffled(spark, scratch_dir):
    """However long the list of files is that earlier runs took."""
    def table(name, df):
        df.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.parquet(f"{scratch_dir}/{name}")

    sent = _contents(spark, {"tried": "a", "new": "b", "sound": "c"})
    sent = table("sent", sent.unionByName(_contents(spark, {"untimed": "d"}).withColumn("sent_at", F.lit(None).cast("timestamp"))))
    held = table("held", spark.createDataFrame([("tried",), ("new",), ("untimed",), ("waiting",)], "path string"))
    earlier = spark.range(50_000).select(F.sha2(F.col("id").cast("string"), 256).alias("path"), F.lit(SENT).alias("modified_at"))
    taken = [("tried", SENT), ("new", SENT - dt.timedelta(hours=1))]
    started = table("started", earlier.unionByName(spark.createDataFrame(taken, earlier.schema)))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "100000")
    try:
        new = replay.untried(sent, held, started)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.path for r in new.collect()) == ["new", "untimed"]
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_contract_given_as_data(spark):
    contract = {
        "goods": {"price": {"range": [0, 9], "func": "at_least", "min": 2}, "kind": {"enum": ["AB", "ABC"], "regex": "[A-Z]{2}"}},
        "parts": {"cost": {"foreign": "goods.price"}, "note": {"foreign": "parts.cost", "range": [5, 7]}},
    }
    nan = float("nan")
    goods = spark.createDataFrame([(1, 2.0, "AB"), (2, 1.0, "ABC"), (3, 10.0, "X"), (4, nan, None)], "id int, price double, kind string")
    parts = spark.createDataFrame([(7, 9, 5), (8, None, 8)], "id bigint, cost int, note int")
    rows = user_contract.validate({"goods": goods, "parts": parts}, contract).collect()
    short, form = "is below 2", "has an invalid format ([A-Z]{2})"
    assert {(r.record_id, r.field): r.message for r in rows} == {
        (2, "price"): short, (2, "kind"): form, (3, "price"): "is an invalid range(0, 10)", (3, "kind"): form,
        (4, "price"): short, (4, "kind"): form, (8, "cost"): short, (8, "note"): "is an invalid range(5, 8)",
    }


def test_foreign_references_in_a_circle_are_refused(spark):
    contract = {"a": {"x": {"foreign": "b.y"}}, "b": {"y": {"foreign": "a.x"}}}
    with pytest.raises(ValueError, match="cycle"):
        user_contract.validate({"a": spark.range(1), "b": spark.range(1)}, contract)

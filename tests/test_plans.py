"""Physical plans: what each job asks of the cluster, checked on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dropwise import jobs
from dropwise.functions import paths
from dropwise.operators import churn, gate
from dropwise.operators.checks import row_is_invalid
from dropwise.plans.ingest import PARTITION_COLUMNS, rows_of_drops, smallest_drop_folder
from dropwise.session import new_work_dir
from dropwise.sources import tables
from dropwise.sources.files import lay_out_by_drop, read_records
from dropwise.sources.tables import Tables
from tests.builders import LOAN_HEADER, PROFILE_HEADER, TRANSFER_HEAD, listing, loan, make_tables, profile, transfer


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["file_gate", "row_errors", "error_report", "enrich_bills", "top_churn_cities", "customer_360",
     "arpu_by_group", "recover_shift_keys", "transfer_trend"],
)
def test_no_python_in_row_path(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_accepted_rows_are_not_shuffled(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    plan = _plan(gate.accepted_rows(t, "transactions"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_gate_parses_each_value_once_and_by_no_format(spark, sf001):
    raw = Tables.from_parquet(spark, sf001).raw("credit_cards_billing")
    plan = _plan(raw.where(row_is_invalid("credit_cards_billing")))
    node = next(line for line in plan.splitlines() if "Filter" in line)
    assert node.count("try_cast(amount_due") == node.count("try_cast(payment_date") == 1
    assert "gettimestamp" not in node and "to_date" not in node


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.last_transfer(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sender" in line]
    assert scans
    # The pass that takes accepted rows reads the sender, the date and the file only.
    assert any("receiver" not in s and "transaction_amount" not in s for s in scans)


def test_aggregations_are_partial_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.last_transfer(spark, sf001))
    assert "partial_max" in plan
    plan = _plan(jobs.latest_profiles(spark, sf001))
    assert "partial_max_by" in plan


def test_first_errors_limited_per_task(spark, sf001):
    df = jobs.rejection_alerts(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _formatted(df) -> str:
    """The formatted plan, which has the filters in full."""
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_run_over_one_drop_pushes_its_paths_into_the_scan(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    files = t.landing_files.where(paths.folder("path") == smallest_drop_folder(t.landing_files))
    plan = _formatted(t.for_files(files).raw("transactions"))
    assert "GreaterThanOrEqual(source_file" in plan and "LessThanOrEqual(source_file" in plan


@pytest.mark.parametrize("named", [200, 0])
def test_files_of_two_feeds_read_only_their_drops(spark, monkeypatch, named):
    files = [f"/landing/feed {f}/2025-05-{d}/{h}/loans.txt" for f in "ab" for d in (11, 12, 13) for h in ("09", "10")] + ["/loans.txt", "loans.csv"]
    plain = make_tables(spark, landing=[listing(f, LOAN_HEADER) for f in files], loans=[loan(f, n) for f in files for n in (1, 2)])
    by_drop = lay_out_by_drop(plain, new_work_dir(spark, "by-drop"))
    assert by_drop.raw("loans").columns == plain.raw("loans").columns
    assert sorted(by_drop.raw("loans").collect()) == sorted(plain.raw("loans").collect())

    monkeypatch.setattr(tables, "NAMED_DROPS", named)
    cut = by_drop.for_files(by_drop.landing_files.where(F.col("path").isin(files[0], files[-3]))).raw("loans")
    scan = next(line for line in _formatted(cut).splitlines() if "PartitionFilters" in line and "drop_feed" in line)
    assert "feed a" in scan and "feed b" in scan if named else "dynamicpruning" in scan
    read = {r.source_file for r in cut.collect()}
    assert {files[0], files[-3]} <= read <= {*files[:2], *files[-4:-2]}
    lost = by_drop.for_files(by_drop.landing_files.where(F.col("path").isin(files[-2:]))).raw("loans")
    assert {r.source_file for r in lost.collect()} == set(files[-2:])


def test_rows_of_replaced_drops_are_read_from_their_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    spark.sql(
        "SELECT id, if(id % 5 = 0, null, concat('f', id % 2)) AS feed, if(id % 7 = 0, null, date'2025-05-12' + int(id % 3)) AS ingest_date, "
        "int(id % 4) AS ingest_hour FROM range(100)"
    ).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    table = spark.read.parquet(path)
    files = table.where("id IN (1, 5, 7, 35)").select("id", *PARTITION_COLUMNS).where("id >= 0")
    found = rows_of_drops(table, files)
    assert "dynamicpruning" in _formatted(found)
    drops = {tuple(r)[1:] for r in files.collect()}
    assert sorted(r.id for r in found.collect()) == sorted(r.id for r in table.collect() if (r.feed, r.ingest_date, r.ingest_hour) in drops)


def test_profiles_of_one_customer_are_split_between_tasks(spark):
    files = [f"/landing/f/2025-05-12/{h:02d}/customer_profiles.csv" for h in range(16)]
    rows = [profile(f, n, cid="CUST000001" if n > 20 else f"CUST{n:06d}") for f in files for n in range(1, 600)]
    sent = "/landing/f/2025-05-12/03/transactions.json"
    t = make_tables(spark, landing=[listing(f, PROFILE_HEADER) for f in files] + [listing(sent, TRANSFER_HEAD)],
                    profiles=rows, transfers=[transfer(sent, n, sender=f"CUST{n:06d}") for n in range(1, 21)])
    # Thresholds as small as the tables, and no broadcast.
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        df = churn.customer_activity(t)
        assert len(df.collect()) == len(rows)
        assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_key_recovery_does_not_sort_rows_to_find_the_best_key(spark, sf001):
    plan = _plan(jobs.recover_shift_keys(spark, sf001))
    assert "SortAggregate" not in plan


def test_the_gate_judges_no_file_names_on_raw_rows(spark):
    path = "/landing/f/2025-05-12/10/transactions.json"
    t = make_tables(spark, landing=[listing(path, TRANSFER_HEAD)], transfers=[transfer(path, 1)])
    found = gate.gated_files(t)
    assert "HashAggregate" not in _formatted(found)  # the counts are read from where they were stored
    assert [(r.path, r.rows, r.passed) for r in found.collect()] == [(path, 1, True)]


def test_rows_are_compared_with_few_ranges_of_paths(spark):
    files = [f"/landing/f/2025-05-{d}/{h:02d}/transactions.json" for d in (12, 13) for h in range(24)]
    t = make_tables(spark, landing=[listing(p, TRANSFER_HEAD) for p in files], transfers=[transfer(p, 1) for p in ["/a", *files, "/z"]])
    cut = t.for_files(t.landing_files).raw("transactions")
    assert sorted(r.source_file for r in cut.collect()) == files
    condition = cut._jdf.queryExecution().optimizedPlan().toString()
    assert condition.count(">=") <= tables.PATH_RANGES


def test_files_of_one_part_are_read_by_several_tasks(spark):
    rows = [(f"/landing/f/2025-05-12/{h:02d}/customer_profiles.csv", None, bytearray(b"customer_id\nmade up\n")) for h in range(24)]
    contents = spark.createDataFrame(rows, "path string, sent_at timestamp, content binary").coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        records = read_records(contents).select("source_file", "line_no", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(records) == 48 and len({r.task for r in records}) > 1

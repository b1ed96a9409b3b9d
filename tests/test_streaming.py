"""Streaming jobs equal their batch counterparts, whatever the batching, and
restarts or replays add nothing."""

import os
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanrisk.operators.scoring import score_applications_rule
from loanrisk.sources.performance import parse_lines
from loanrisk.streaming import applications as A
from loanrisk.streaming import loan_status as L
from loanrisk.streaming import performance as P


def _split(src, dest_dir, name, parts, dup_first=True):
    """Write ``src`` as several Parquet files (rows in file order), the
    first part delivered twice."""
    os.makedirs(dest_dir, exist_ok=True)
    t = pq.read_table(src)
    step = max(1, t.num_rows // parts + 1)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest_dir, f"{name}_{i:03d}.parquet"))
    if dup_first:
        pq.write_table(t.slice(0, step), os.path.join(dest_dir, f"{name}_{parts:03d}.parquet"))


def test_scoring_stream_equals_batch_and_survives_restart(spark, small_dir, tmp_out):
    src = os.path.join(small_dir, "loan_applications.parquet")
    inbox = os.path.join(tmp_out, "inbox")
    _split(src, inbox, "loan_applications", 3)
    target, ck = os.path.join(tmp_out, "scores"), os.path.join(tmp_out, "ck")
    A.run_scoring_stream(spark, inbox, target, ck, max_files_per_trigger=1)
    A.run_scoring_stream(spark, inbox, target, ck, max_files_per_trigger=1)      # restart
    got = A.read_scores(spark, target)
    batch = score_applications_rule(spark.read.parquet(src)).select(
        "app_id", F.to_date("submitted_at").alias("submitted_day"), "pd", "lgd", "grade", "quick_ecl")
    assert got.count() == got.select("app_id").distinct().count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_daily_volume_stream(spark, small_dir, tmp_out):
    src = os.path.join(small_dir, "loan_applications.parquet")
    inbox = os.path.join(tmp_out, "inbox")
    _split(src, inbox, "loan_applications", 4)
    root = os.path.join(tmp_out, "vol")
    A.run_daily_stream(spark, inbox, root, root + "_ck", max_files_per_trigger=2)
    got = A.read_daily(spark, root + "/daily")
    apps = score_applications_rule(spark.read.parquet(src))
    expect = apps.groupBy(F.to_date("submitted_at").alias("submitted_day"), "channel").agg(
        F.count(F.lit(1)).alias("applications"), F.avg("pd").alias("mean_pd"),
        F.sum("amount").alias("total_amount"))
    g = {(r[0], r[1]): r for r in got.collect()}
    e = {(r[0], r[1]): r for r in expect.collect()}
    assert set(g) == set(e)
    for k in e:
        assert g[k]["applications"] == e[k]["applications"]
        assert g[k]["mean_pd"] == pytest.approx(e[k]["mean_pd"])
        assert g[k]["total_amount"] == pytest.approx(e[k]["total_amount"])


def test_performance_stream_equals_batch(spark, small_dir, tmp_out):
    src = os.path.join(small_dir, "perf_lines.parquet")
    inbox = os.path.join(tmp_out, "lines")
    _split(src, inbox, "perf_lines", 3)
    root = os.path.join(tmp_out, "ps")
    P.run_ingest_stream(spark, inbox, root + "/panel", root + "/rejects", root + "/ck",
                        max_files_per_trigger=1)
    P.run_ingest_stream(spark, inbox, root + "/panel", root + "/rejects", root + "/ck")
    got = P.read_panel_store(spark, root + "/panel")
    batch = parse_lines(spark.read.parquet(src)).select(*got.columns)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
    lines = spark.read.parquet(src)
    over = (lines.filter(F.size(F.split("line", r"\|", -1)) > 110).select("source_file", "line")
            .distinct().groupBy("source_file").count())
    rej = {r[0]: r[1] for r in P.rejected_counts(spark, root + "/rejects").collect()}
    assert rej == {r[0]: r[1] for r in over.collect()}


@pytest.mark.parametrize("job, table", [
    (A.application_scoring_stream, "loan_applications"),
    (A.application_daily_volume_stream, "loan_applications"),
    (P.performance_file_stream, "perf_lines"),
    (L.loan_status_stream, "loan_months")])
def test_streams_read_a_folder_of_part_files_like_one_file(spark, small_dir, tmp_out, job, table):
    spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_out}/{table}.parquet")
    one, many = job(spark, small_dir), job(spark, tmp_out)
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in one.dtypes]
    one, many = one.select(*rounded), many.select(*rounded)
    assert one.count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def _same_as_sql(spark, table, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW loan_months AS SELECT * FROM '{data_dir}/loan_months.parquet'")
    got = L.read_status(spark, table)
    key = str  # rows hold nulls, which do not compare
    return sorted(map(tuple, got.collect()), key=key) == sorted(con.execute(L.LOAN_STATUS_SQL).fetchall(), key=key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loan_status_from_batches_in_any_order(spark, data_root, tmp_out, folder):
    src = f"{data_root}/{folder}"
    inbox, table, ck = f"{tmp_out}/inbox", f"{tmp_out}/status", f"{tmp_out}/ck"
    _split(f"{src}/loan_months.parquet", inbox, "loan_months", 3)
    L.run_status_stream(spark, inbox, table, ck, max_files_per_trigger=1, buckets=4)
    assert _same_as_sql(spark, table, src)
    L.run_status_stream(spark, inbox, table, ck, buckets=4)  # restart without news
    L.run_status_stream(spark, inbox, table, f"{ck}-new", buckets=4)  # everything once more
    assert _same_as_sql(spark, table, src)


def test_late_rows_change_history_but_not_the_latest_month(spark, tmp_out):
    def deliver(*rows):
        L.update_status(spark, spark.createDataFrame(rows, "loan_id string, monthly_reporting_period date, "
                        "current_loan_delinquency_status int, current_actual_upb double, zero_balance_code string"), tmp_out, buckets=2)

    deliver(("a", date(2008, 5, 1), None, None, None), ("b", date(2008, 5, 1), 0, 9.0, None))
    deliver(("a", date(2008, 2, 1), 4, 100.0, None))
    os.makedirs(f"{tmp_out}/version=2/bucket=0")  # what a lost job leaves: no _SUCCESS file
    deliver(("a", date(2008, 1, 1), 3, 100.0, None))
    a, b = L.read_status(spark, tmp_out).orderBy("loan_id").collect()
    assert tuple(a) == ("a", date(2008, 5, 1), None, None, None, 3, 4, 1, date(2008, 1, 1))
    assert tuple(b) == ("b", date(2008, 5, 1), 0, 9.0, None, 1, 0, 0, None)

"""Raw line parsing, layout checks and the restartable vintage ingest."""

import datetime as dt
import glob
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanrisk.plans import ingest
from loanrisk.sources import performance as perf


def _line(**over):
    f = [""] * 110
    f[1], f[2], f[3], f[12], f[19], f[23], f[26], f[27], f[29], f[30] = (
        "123456789012", "012006", "R", "360", "80", "700", "P", "SF", "P", "CA")
    f[39] = "00"
    for k, v in over.items():
        f[int(k[1:])] = v
    return "|".join(f)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line string")


def test_parse_edge_cases(spark):
    src = "performance/2006Q1/2006Q1.txt"
    full = _line(f39="XX", f58="C", f13="132005", f9="159000.00")
    rows = [(src, full), (src, full),                         # repeated line counts once
            (src, _line(f2="022006")[:60]),                   # short: padded with NULL
            (src, _line(f2="032006") + "|x|y"),               # over-long: dropped
            (src, _line(f2="042006", f3=" R", f39="03"))]
    panel = perf.parse_lines(_lines(spark, rows))
    got = {r["monthly_reporting_period"]: r for r in panel.collect()}
    assert len(got) == 3
    r = got[dt.date(2006, 1, 1)]
    assert r["current_loan_delinquency_status"] is None and r["net_sale_proceeds"] is None
    assert r["origination_date"] is None and r["original_upb"] == 159000.0
    assert r["vintage_quarter"] == "2006Q1" and r["loan_id"] == "123456789012"
    assert got[dt.date(2006, 2, 1)]["borrower_assistance_plan"] is None
    assert got[dt.date(2006, 4, 1)]["channel"] == " R"        # kept as written
    assert got[dt.date(2006, 4, 1)]["current_loan_delinquency_status"] == 3
    counts = perf.over_long_counts(_lines(spark, rows)).first()
    assert counts["dropped_over_long"] == 1


def test_parser_is_small_enough_to_be_compiled(spark):
    """The JVM interprets methods of more than 8,000 bytes, however often they run."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = perf.parse_lines(_lines(spark, [("performance/2006Q1/a.txt", _line())]).repartition(2), line_hash=True)
        generated = spark._jvm.PythonSQLUtils.explainString(plan._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", generated)]
    assert sizes and max(sizes) < 8000


def test_odd_lines_and_dates(spark):
    """Made-up lines: empty, unknown, blank, or with one field more or less than the layout."""
    src = "performance/2006Q1/a.txt"
    lines = ["", None, _line(f13="012006\n", f14="0120O6"), _line(f13=" 012006", f14="122005"), _line() + "|", "é|" * 109, "é|" * 110]
    panel = perf.parse_lines(_lines(spark, [(src, x) for x in lines]))
    found = panel.select("loan_id", "origination_date", "first_payment_date").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (None, None, None), ("123456789012", None, None), ("123456789012", None, dt.date(2005, 12, 1)), ("é", None, None)], key=str)
    counts = perf.over_long_counts(_lines(spark, [(src, x) for x in lines])).first()
    assert (counts["lines"], counts["dropped_over_long"], counts["padded_short"]) == (7, 2, 1)


def test_layout_violations(spark):
    rows = [("performance/2006Q1/a.txt", _line()), ("performance/2006Q1/a.txt", _line(f3="r")),
            ("performance/2006Q1/a.txt", _line(f1="ABC12", f23="", f12="36O")),
            ("performance/2006Q1/a.txt", _line()[:20])]
    v = {r["rule"]: r for r in perf.layout_violations(_lines(spark, rows)).collect()}
    assert v["channel_code"]["violations"] == 2 and v["channel_code"]["checked"] == 4
    assert v["loan_id_digits"]["violations"] == 1
    assert v["fico_range"]["violations"] == 0                 # empty FICO is allowed
    assert v["loan_term_value"]["violations"] == 2
    assert v["ltv_range"]["violations"] == 1


def test_resume_ingest_is_idempotent(spark, tmp_out):
    rows = [(f"performance/{q}/{q}.txt", _line(f2=m)) for q in ("2005Q1", "2006Q1")
            for m in ("012006", "022006")]
    lines = _lines(spark, rows)
    target = tmp_out + "/panel"
    first = {r[0]: (r[1], r[2]) for r in ingest.resume_ingest_vintages(
        spark, "", target, lines, vintages=["2005Q1"]).collect()}
    assert first == {"2005Q1": ("written", 2)}
    second = {r[0]: (r[1], r[2]) for r in ingest.resume_ingest_vintages(spark, "", target, lines).collect()}
    assert second == {"2005Q1": ("skipped", 0), "2006Q1": ("written", 2)}
    third = {r[0]: r[1] for r in ingest.resume_ingest_vintages(spark, "", target, lines).collect()}
    assert set(third.values()) == {"skipped"}
    stored = spark.read.parquet(target)
    assert stored.count() == 4
    assert {r[0] for r in stored.select("vintage_quarter").distinct().collect()} == {"2005Q1", "2006Q1"}


def test_combine_vintages_rejects_unknown_columns(spark, small_dir):
    with pytest.raises(ValueError):
        ingest.combine_vintages(spark, small_dir, ["loan_id", "no_such_column"])


def test_vintage_of_over_long_lines_only_is_reported(spark, tmp_out):
    lines = _lines(spark, [("performance/2005Q1/2005Q1.txt", _line()),
                           ("performance/2007Q4/2007Q4.txt", _line() + "|x|y")])
    first = {tuple(r) for r in ingest.resume_ingest_vintages(spark, "", tmp_out + "/p", lines).collect()}
    assert first == {("2005Q1", "written", 1), ("2007Q4", "written", 0)}
    second = {tuple(r) for r in ingest.resume_ingest_vintages(spark, "", tmp_out + "/p", lines).collect()}
    assert second == {("2005Q1", "skipped", 0), ("2007Q4", "skipped", 0)}


def test_stored_vintages_keep_the_rows_of_a_loan_together(spark, tmp_out):
    rows = [(f"performance/{q}/{q}.txt", _line(f1=f"{10**11 + loan}", f2=f"{month:02d}2006"))
            for q in ("2005Q1", "2006Q1") for month in range(1, 13) for loan in range(9)]
    ingest.ingest_performance(spark, "", tmp_out + "/panel", _lines(spark, rows + rows[:50]).repartition(4))
    for q in ("2005Q1", "2006Q1"):
        files = glob.glob(f"{tmp_out}/panel/vintage_quarter={q}/*.parquet")
        assert len(files) == 1
        loans = pq.ParquetFile(files[0]).read(["loan_id"])["loan_id"].to_pylist()
        assert len(loans) == 9 * 12 and loans == sorted(loans)


def test_ingest_of_text_files(spark, tmp_out):
    for vintage, lines in {"2005Q1": [_line(), _line()], "2006Q1": [_line(f2="022006"), _line(f2="032006")]}.items():
        os.makedirs(f"{tmp_out}/performance/{vintage}")
        with open(f"{tmp_out}/performance/{vintage}/{vintage}.txt", "w") as f:
            f.write("\n".join(lines) + "\n")
    panel = ingest.ingest_text_files(spark, [f"{tmp_out}/performance/*/*.txt"], tmp_out + "/panel")
    assert {tuple(r) for r in panel.groupBy("vintage_quarter").count().collect()} == {("2005Q1", 1), ("2006Q1", 2)}
    assert panel.where("property_state = 'CA' AND original_ltv = 80").count() == 3

"""CSV and text files: named scenarios, single result files, and the whole load from raw text."""

import os

import pytest

from loanrisk.plans.ingest import load_raw_files
from loanrisk.plans.stress import load_scenario_files
from loanrisk.sources.csv_files import read_csv, write_csv
from loanrisk.sources.tables import TABLE_SCHEMAS


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_result_files_keep_text_and_numbers_and_are_replaced(spark, tmp_out):
    rows = [(' a, "b" ', 0.1 + 0.2, None), (None, -1e-300, 7), ("\\", None, -2**60)]
    df = spark.createDataFrame(rows, "name string, value double, n long")
    for part in (df.limit(1), df):
        write_csv(part, tmp_out + "/out.csv")
    assert os.path.isfile(tmp_out + "/out.csv")
    assert sorted(map(tuple, read_csv(spark, tmp_out + "/out.csv", df.schema).collect()), key=str) == sorted(rows, key=str)
    write_csv(df.limit(0), tmp_out + "/none.csv")
    with open(tmp_out + "/none.csv") as f:
        assert f.read() == "name,value,n\n"


def test_scenarios_from_named_files(spark, tmp_out):
    full = _write(tmp_out + "/in/a.csv", "house_price_index,note,quarter,unemployment_rate,real_gdp_growth\n"
                                         "200.5,x,2025Q1,4.25,\n199,y, 2025Q2 ,much,-1.5\n")
    short = _write(tmp_out + "/in/b.csv", "quarter,unemployment_rate\r\n2025Q1,9\r\n")
    with pytest.warns(UserWarning, match="severe"):
        found = load_scenario_files(spark, [("mild", full), ("severe", tmp_out + "/in/none.csv"), ("o'b/x", short)], tmp_out + "/out")
    assert found.schema.simpleString() == TABLE_SCHEMAS["stress_scenarios"].simpleString()
    none = (None,) * 4
    assert {tuple(r) for r in found.collect()} == {
        ("mild", "2025Q1", 4.25, 200.5, None, *none), ("mild", " 2025Q2 ", None, 199.0, -1.5, *none), ("o'b/x", "2025Q1", 9.0, None, None, *none)}
    with open(tmp_out + "/out/loaded.csv") as f:
        assert f.read().splitlines() == ["scenario,quarters,first_quarter,last_quarter", "mild,2, 2025Q2 ,2025Q1", "o'b/x,1,2025Q1,2025Q1"]
    with pytest.warns(UserWarning):
        assert load_scenario_files(spark, [("gone", tmp_out + "/in/none.csv")]).count() == 0


def _line(loan, month, status="00", extra=0):
    fields = [""] * (110 + extra)
    fields[1], fields[2], fields[3], fields[13], fields[39] = loan, month, "R", "012006", status
    return "|".join(fields)


def test_counts_follow_from_text_to_loans(spark, tmp_out):
    """Loan 11111111 lies in two vintages and defaults in one; 2007Q1 holds only an over-long line."""
    one, two = "11111111", "22222222"
    files = {"2006Q1/a.txt": [_line(one, "022006"), _line(one, "022006"), _line(one, "032006", "04")],
             "2006Q1/b.txt": [_line(two, "022006"), _line(two, "032006", extra=3), _line("", "022006")],
             "2006Q2/a.txt": [_line(one, "052006"), _line(two, "052006", "05")],
             "2007Q1/a.txt": [_line(two, "022007", extra=1)]}
    for name, lines in files.items():
        _write(f"{tmp_out}/performance/{name}", "\n".join(lines) + "\n")
    macro = [("unemployment_rate", None, None)]
    spark.createDataFrame(macro, TABLE_SCHEMAS["macro_observations"]).where("series_id IS NULL").write.parquet(tmp_out + "/macro_observations.parquet")
    found = load_raw_files(spark, [f"{tmp_out}/performance/*/*"], tmp_out, tmp_out + "/out")
    assert {tuple(r) for r in found.collect()} == {
        # files, lines, over-long, panel rows, loans, defaults
        ("2006Q1", 2, 6, 1, 4, 2, 1), ("2006Q2", 1, 2, 0, 2, 2, 1), ("2007Q1", 1, 1, 1, 0, 0, 0), ("TOTAL", 4, 9, 2, 6, 2, 2)}
    assert spark.read.parquet(tmp_out + "/out/loans").where("loan_id IS NOT NULL").count() == 2
    layout = {r.rule: (r.checked, r.violations) for r in spark.read.parquet(tmp_out + "/out/layout").collect()}
    assert layout["loan_id_digits"] == (9, 1) and layout["channel_code"] == (9, 0)
    dropped = {r.source_file.rsplit("/", 2)[-1]: r.dropped_over_long for r in spark.read.parquet(tmp_out + "/out/files").where("vintage_quarter = '2006Q1'").collect()}
    assert dropped == {"a.txt": 0, "b.txt": 1}


def test_counts_of_a_load_come_from_its_stored_tables(spark, tmp_out):
    """A default without a loan id is a panel row, but no loan; counting reads the panel once, within the load."""
    _write(f"{tmp_out}/performance/2006Q1/a.txt", "\n".join([_line("", "022006", "05"), _line("11111111", "022006")]) + "\n")
    os.makedirs(f"{tmp_out}/empty")
    macro = [("unemployment_rate", None, None)]
    spark.createDataFrame(macro, TABLE_SCHEMAS["macro_observations"]).where("series_id IS NULL").write.parquet(tmp_out + "/macro_observations.parquet")
    found = load_raw_files(spark, [f"{tmp_out}/performance"], tmp_out, tmp_out + "/out")
    assert {tuple(r) for r in found.collect()} == {("2006Q1", 1, 2, 0, 2, 1, 0), ("TOTAL", 1, 2, 0, 2, 1, 0)}
    assert {f.split("/out/")[1].split("/")[0] for f in found.inputFiles()} == {"vintages", "loans"}
    assert [tuple(r) for r in load_raw_files(spark, [f"{tmp_out}/empty"], tmp_out).collect()] == [("TOTAL", 0, 0, 0, 0, 0, 0)]

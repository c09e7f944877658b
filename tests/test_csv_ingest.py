import datetime as dt
import os
import tempfile
from decimal import Decimal

from finlake.operators.quality import normalize_nulls
from finlake.plans import load
from finlake.sources.csv_ingest import conform_schema, csv_ingest
from finlake.sources.sinks import export_json


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "budget.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_budget_csv_binds_by_header_and_types(spark):
    # Made-up budget rows; the extra VarianceUSD column is dropped, quoting and notes vary.
    path = write_csv(
        "FiscalYear,Dept,Quarter,BudgetUSD,ForecastUSD,ActualUSD,VarianceUSD,Notes\n"
        '2025,Lab,1,3000.00,900,1515.005,-1485,"said ""hi"", twice"\n'
        "2025,Ops,2,abc,0,50,50,NaT\n"
        "2025,,3,1,1,1,0,\n")
    raw = csv_ingest(spark, path, "budget_forecast")
    assert raw.columns == ["fiscal_year", "dept", "quarter", "budget_usd", "forecast_usd", "actual_usd", "notes"]
    typed = conform_schema(normalize_nulls(raw), "budget_forecast", loaded_at=dt.datetime(2025, 1, 1))
    rows = typed.collect()
    assert rows[0].actual_usd == Decimal("1515.01") and rows[0].notes == 'said "hi", twice'
    assert rows[1].budget_usd is None and rows[1].parse_errors == ["parse:budget_usd"] and rows[1].notes is None
    assert rows[2].dept is None and rows[2].parse_errors == []
    assert rows[0].created_at == dt.datetime(2025, 1, 1)


def test_defaults_fill_absent_columns_only(spark):
    path = write_csv("gl_id,txn_date,account_number,account_name,debit,dept,cost_center\n"
                     "G1,2025-01-31,4000,Revenue,,Ops,CC1\nG2,2025-02-30,4000,Revenue,5,Ops,CC1\n")
    typed = conform_schema(normalize_nulls(csv_ingest(spark, path, "general_ledger")), "general_ledger")
    first, second = typed.collect()
    assert first.debit is None and first.credit == Decimal("0.00") and first.currency == "USD"
    assert second.txn_date is None and second.parse_errors == ["parse:txn_date"]


def test_missing_file_and_positional_binding(spark):
    assert csv_ingest(spark, "/tmp/no-such-finance-file.csv", "budget_forecast", skip_missing=True) is None
    path = write_csv("a,b,c\n2025,Lab,1\n")
    assert csv_ingest(spark, path, "budget_forecast", bind="position").columns == ["fiscal_year", "dept", "quarter"]


def test_export_json_as_strings(spark):
    df = spark.createDataFrame([(1, None, Decimal("2.50"))], "a int, b string, c decimal(15,2)")
    assert export_json(df, as_strings=True).first().json == '{"a":"1","b":null,"c":"2.50"}'


def test_unparseable_values_are_quarantined(spark):
    import tempfile as tf

    from finlake.plans.load import load_table
    from finlake.sources.tables import read_current
    path = write_csv("FiscalYear,Dept,Quarter,BudgetUSD,ForecastUSD,ActualUSD,Notes\n"
                     "2025,Lab,1,3000.00,900,1515,\n2025,Ops,2,abc,0,50,\n")
    typed = conform_schema(normalize_nulls(csv_ingest(spark, path, "budget_forecast")), "budget_forecast")
    out = tf.mkdtemp(prefix="run-", dir="/tmp")
    result = load_table(typed, "budget_forecast", f"{out}/b", f"{out}/q")
    assert (result.loaded_rows, result.rejected_rows) == (1, 1)
    (bad,) = read_current(spark, f"{out}/q").collect()
    assert bad.violations == ["parse:budget_usd"]
    assert "parse_errors" not in read_current(spark, f"{out}/b").columns


def test_large_csv_files_load_in_several_tasks(spark, tmp_path, monkeypatch):
    # Made-up budget rows.
    path = write_csv("FiscalYear,Dept,Quarter,BudgetUSD,ForecastUSD,ActualUSD,Notes\n"
                     + "".join(f"2025,Dept{n},1,3,2,1,none\n" for n in range(2000)))
    parts = []

    def watched(*args, **options):
        parts.append(csv_ingest(*args, **options).rdd.getNumPartitions())
        return csv_ingest(*args, **options)

    monkeypatch.setattr(load, "csv_ingest", watched)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        reports = [load.load_csv_tables(spark, {"budget_forecast": path}, str(tmp_path / str(whole)), multi_line=whole).collect()
                   for whole in (True, False)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert reports[0] == reports[1] and reports[0][0].loaded_rows == 2000
    assert parts[0] == 1 < parts[1]

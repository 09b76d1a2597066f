"""End-to-end CLI tests, from an empty directory to the dashboard, using synthetic feed files."""

from decimal import Decimal

import pytest

from policymart.cli import main
from policymart.schemas import FACT_TABLE, FEEDS, MONTH
from policymart.sources.database import Database
from tests.rows import count_row_occurrences, write_feed_file


def test_initial_daily_run_with_custom_parameters(spark, awkward_dir, tmp_path, capsys):
    for feed in FEEDS:
        write_feed_file(
            tmp_path / "feeds", feed, "_1", {MONTH: "202403", "currency": "USD"}
        )
    common_args = "--as-of 2009-01-11 --usd-rate 4"
    daily_cmd = f"daily --feeds {tmp_path}/feeds --cut-month 202403 --calendar 202401-202412 {common_args}"
    main(f"{daily_cmd} --masters {awkward_dir} --output {tmp_path}".split(), spark)
    mart_df = Database.at(spark, f"{tmp_path}/mart").read("customer_mart")
    assert count_row_occurrences(mart_df, "recency", "monetary", "department") == {
        (10, Decimal(400), "COSTA"): 1
    }
    assert "1. Bajo" in capsys.readouterr().out

    dashboard_cmd = f"dashboard --warehouse {tmp_path}/warehouse --closed-months 202402-202403 {common_args}"
    main(f"{dashboard_cmd} --output {tmp_path}/dashboard".split(), spark)
    growth_df = Database.at(spark, f"{tmp_path}/dashboard").read(
        "report_monthly_growth"
    )
    assert set(count_row_occurrences(growth_df, MONTH, "premium_change")) == {
        ("202402", None),
        ("202403", 400),
    }


def test_import_then_ingest_builds_fact_table(spark, empty_dir, warehouse, tmp_path):
    for feed in FEEDS:
        write_feed_file(tmp_path / "feeds", feed, "_1", {})
    main(
        f"import-history --inputs {empty_dir} --warehouse {tmp_path}/warehouse".split(),
        spark,
    )
    ingest_cmd = f"ingest --feeds {tmp_path}/feeds --cut-month 201011 --checkpoint {tmp_path}/progress"
    main(f"{ingest_cmd} --warehouse {tmp_path}/warehouse".split(), spark)
    assert count_row_occurrences(warehouse.read(FACT_TABLE), MONTH) == {("201011",): 1}


def test_query_saves_result(spark, small_dir, tmp_path):
    main(
        f"query most_frequent_districts --inputs {small_dir} --save {tmp_path}/top".split(),
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


def test_malformed_cut_month_fails_fast(capsys):
    with pytest.raises(SystemExit):
        main("load --feeds a --warehouse b --masters c --cut-month 2010".split())
    assert "--cut-month" in capsys.readouterr().err

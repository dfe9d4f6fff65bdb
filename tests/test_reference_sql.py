"""Every query that has reference SQL returns exactly what the SQL returns (DuckDB, same tables)."""

import pytest

from casework.plans import cases, customers, history, ingest, reference_sql, reports, streams, versions
from tests.compare import diff, duckdb_rows, spark_rows

MODULES = [cases, customers, history, versions, streams, ingest, reports]
SQL = reference_sql.reference_sql()


def query_function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, tables, name):
    tables_dir = f"{data_root}/{tables}"
    got = spark_rows(query_function(name)(spark, tables_dir))
    want = duckdb_rows(SQL[name], tables_dir)
    problem = diff(got, want)
    assert problem is None, problem


TIME_QUERIES = ["monthly_compensation_totals", "hourly_file_intake_stream", "late_case_files", "published_row_keys",
                "flight_complaint_counts", "customer_case_episodes", "award_status_transitions"]


@pytest.mark.parametrize("name", TIME_QUERIES)
def test_results_do_not_depend_on_session_time_zone(spark, sf_mid, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark_rows(query_function(name)(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert diff(got, duckdb_rows(SQL[name], sf_mid)) is None


@pytest.mark.parametrize("name", ["query5", "query6"])
def test_configured_extracts_run_the_last_setting(spark, data_root, name):
    tables_dir = f"{data_root}/odd"
    latest = f"SELECT setting_value FROM extract_settings WHERE setting_name = '{name}' ORDER BY setting_seq DESC LIMIT 1"
    ((sql,),) = duckdb_rows(latest, tables_dir)[1]
    assert diff(spark_rows(history.configured_extract_query(spark, tables_dir, name)), duckdb_rows(sql, tables_dir)) is None

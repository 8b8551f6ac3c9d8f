"""Tests for physical plan properties that affect scalability but are not visible in job results."""

import re
from datetime import datetime

import pytest

from tests.support.tables import (
    document,
    create_documents_df,
    create_df,
    make_landed_row,
)
from tillstar.jobs import profiling, star
from tillstar.jobs.catalog import JOBS
from tillstar.operators.facts import merge_facts
from tillstar.plans.load import run_load
from tillstar.sources.stored import read_table
from tillstar.sources.warehouse import Warehouse


@pytest.fixture
def plans_of(spark, awkward_dir, session_settings, monkeypatch, capsys):
    """Return a function that runs a job and captures the physical plan of every write and collect."""
    session_settings({"spark.sql.maxMetadataStringLength": "2000"})
    df_class = type(spark.range(0))

    def wrap_with_explain(action):
        def wrapper(df):
            df.explain()
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(wrap_with_explain(df_class.write.fget))
    )
    monkeypatch.setattr(df_class, "collect", wrap_with_explain(df_class.collect))

    def capture_plans(job_name):
        JOBS[job_name](spark, awkward_dir).collect()
        return capsys.readouterr().out

    return capture_plans


def find_table_scans(table, plans):
    return [
        line
        for line in plans.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_daily_run",
        "load_loss_breakdown",
        "calendar_audit",
        "product_price_history",
        "co_purchase_groups",
        "forecast_category_daily_sales",
        "predict_missing_department",
        "resolve_product_surrogate_ids",
        "build_customer_dimension",
        "customer_cohort_retention",
        "reland_edited_documents",
    ],
)
def test_plans_have_no_python_udfs_cross_joins_or_unpartitioned_windows(plans_of, name):
    plans = plans_of(name)
    assert "Exchange" in plans
    assert not re.search(
        "EvalPython|InPandas|InArrow|ExistingRDD|CartesianProduct|NestedLoopJoin", plans
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC) )", plans
    )


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("order_lookup", "raw_sales", "EqualTo(order_id,"),
        ("placeholder_time_profile", "raw_sales", "EqualTo(event_time,"),
        ("hourly_row_counts_one_day", "raw_sales", "LessThan(event_time,"),
        ("hourly_product_facts", "raw_sales", "GreaterThan(event_time,"),
        ("calendar_audit", "raw_sales", "GreaterThan(event_time,"),
        ("product_price_history", "raw_sales", "GreaterThan(event_time,"),
        ("land_new_documents", "sale_documents", "GreaterThan(mongo_id,"),
        (
            "reconcile_source_with_landing",
            "sale_documents",
            "LessThanOrEqual(mongo_id,",
        ),
    ],
)
def test_large_table_is_scanned_once_with_predicate_pushdown(
    plans_of, name, table, pushed
):
    [scan] = find_table_scans(table, plans_of(name))
    assert pushed in scan.partition("PushedFilters")[2]


def test_scan_prunes_unused_columns(plans_of):
    [scan] = find_table_scans("raw_sales", plans_of("products_with_several_brands"))
    assert scan.endswith("ReadSchema: struct<product_id:bigint,brand:string>")


@pytest.mark.parametrize(
    "name",
    ["quarantine_bad_documents", "reconcile_source_with_landing", "land_all_documents"],
)
def test_documents_are_parsed_once(plans_of, name):
    assert plans_of(name).count("from_json(StructField(items") == 1


def test_upsert_computes_and_shuffles_source_once(spark, awkward_dir, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    merged_df = merge_facts(
        read_table(spark, awkward_dir, "fact_sales"),
        star.hourly_product_facts(spark, awkward_dir),
    )
    merged_df.collect()
    final_plan = (
        merged_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum(
            "FileScan" in line and "order_id" in line
            for line in final_plan.splitlines()
        )
        == 1
    )


def test_refresh_pushes_time_range_filters_to_history_and_fact_scans(plans_of):
    plans = plans_of("refresh_facts_for_late_rows")
    run_filters, history_filters = (
        scan.partition("PushedFilters")[2]
        for scan in find_table_scans("raw_sales", plans)
    )
    assert (
        "GreaterThan(id,1200)" in run_filters
        and "LessThanOrEqual(event_time," in history_filters
    )
    assert re.search(r"/fact_sales/.*PushedFilters.*LessThanOrEqual\(date_key,", plans)


def test_incremental_load_pushes_filters_to_all_landing_and_fact_scans(
    spark, tmp_path, plans_of, capsys
):
    documents = [
        document(day, event_time=f"2021-05-0{day} 10:00:00 UTC") for day in (1, 2, 3)
    ]
    for source in (documents[:2], documents):
        capsys.readouterr()
        run_load(create_documents_df(spark, source), str(tmp_path))
    scans = re.findall(
        r"FileScan.*/(raw_sales|fact_sales)/.*PushedFilters(.*)",
        capsys.readouterr().out,
    )
    lower_bound_pattern = re.compile(
        r"GreaterThan(?:OrEqual)?\((mongo_id|id|date_key),"
    )
    filters = sorted(
        (table, lower_bound_pattern.findall(pushed)) for table, pushed in scans
    )
    landing_filters = [
        ("raw_sales", [key]) for key in ("date_key", "id", "id", "mongo_id")
    ]
    assert filters == [("fact_sales", ["date_key"]), *landing_filters]


def test_single_day_query_scans_only_that_day(spark, tmp_path, session_settings):
    session_settings(
        {
            "spark.sql.files.maxRecordsPerFile": "2",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows = [
        make_landed_row(row_id, event_time=datetime(2021, 5, 1 + row_id % 3, 10))
        for row_id in range(6)
    ]
    Warehouse(spark, str(tmp_path)).landing.append(create_df(spark, rows).coalesce(1))
    counts_df = profiling.hourly_row_counts_one_day(
        spark, str(tmp_path), day="2021-05-02"
    )
    assert [(row.event_hour, row.row_count) for row in counts_df.collect()] == [(10, 2)]
    scan = counts_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2

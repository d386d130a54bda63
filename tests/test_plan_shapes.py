"""Physical plans have the intended shape: one parse, broadcast route lookup, no Python,
map-side partial aggregation, and per-task limits before top-n shuffles."""

from __future__ import annotations

import re

from conftest import data_dir
from fleetpulse.plans import reports
from fleetpulse.plans.feed import Feed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_is_one_parse_and_one_broadcast_join(spark):
    plan = plan_of(reports.classify_events(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert plan.count("from_json(ArrayType(StructType(StructField(event_id,VariantType") == 1
    assert "hashpartitioning" not in plan.split("BroadcastExchange")[0]
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_instants_are_taken_from_the_payload_once(spark):
    plan = plan_of(Feed(spark, data_dir("sf0.001")).lenient_only("event_ts"))
    assert len(re.findall(r"\.timestamp as string\)", plan)) == 1


def test_long_steps_are_compiled(spark):
    Feed(spark, data_dir("sf0.001"))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_window_metrics_shuffle_once_after_partial_aggregation(spark):
    plan = plan_of(reports.bus_window_metrics(spark, data_dir("sf0.001")))
    main = plan.split("BroadcastExchange")[0]
    assert main.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in main and "partial_count" in main


def test_top_n_limits_each_task_before_the_shuffle(spark):
    plan = plan_of(reports.recent_status_top_n(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_reports_take_ordered_per_task(spark):
    assert "TakeOrderedAndProject" in plan_of(reports.chatty_tracker_minutes(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan_of(reports.driver_risk_top_k(spark, data_dir("sf0.001")))


def test_parquet_scan_reads_only_needed_columns(spark):
    plan = plan_of(reports.partition_offset_summary(spark, data_dir("sf0.001")))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "value" not in scan.split("ReadSchema")[1]

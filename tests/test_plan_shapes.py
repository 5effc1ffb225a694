"""Tests for physical plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.jobs.ingest import read_sheets
from strainline.operators.checkins import match_days_salted
from strainline.operators.daily import aggregate_daily_metrics
from strainline.plans import history, models, records, risk
from strainline.plans.days import align_daily_series
from strainline.plans.inputs import load_scored_rows
from strainline.schemas import DAILY_SCHEMA, DAY_KEY
from strainline.session import unless_configured
from strainline.sources.sheets import extract_checkins
from strainline.sources.versioned import KeyedTable
from strainline.sources.warehouse import load, table_path


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with unless_configured(spark, settings):
        yield explain


def test_daily_metrics_use_one_filtered_scan_and_one_pre_aggregated_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(aggregate_daily_metrics(load(spark, sample, "wearable_records")))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_avg" in plan
    assert re.search(r"PushedFilters: \[.*record_type", plan)
    assert "received_at" not in plan and "unit" not in plan


def test_all_features_share_one_window(spark, sample, plan_of):
    assert plan_of(load_scored_rows(spark, sample)).count("Window [") == 1


def test_preview_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(records.record_preview(spark, sample))
    )


@pytest.mark.parametrize(
    "query",
    [
        history.summary_statistics,
        history.correlation_matrix,
        history.calendar_spine,
        history.missing_days,
        history.metric_outliers,
        history.calendar_window_features,
        history.lagged_load_correlation,
        history.adaptive_baselines,
        history.personal_plausible_ranges,
    ],
)
def test_daily_history_is_scanned_and_shuffled_once(spark, sample, plan_of, query):
    plan = plan_of(query(spark, sample))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        records.overnight_hrv,
        records.sleep_nights,
        risk.rule_set_scoring,
        risk.risk_threshold_sweep,
        risk.latest_risk_status,
        risk.high_risk_episodes,
        models.classification_report,
        models.high_risk_threshold_curve,
        models.feature_drift,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|InArrow", plan)


def test_skewed_subject_is_spread_across_all_partitions(spark, hostile, small_tasks):
    skewed_df = load_scored_rows(spark, hostile).filter("subject_id = 5")
    partition_counts = (
        skewed_df.groupBy(F.spark_partition_id()).agg(F.count("sleep_3d_avg")).collect()
    )
    sizes = [size for _, size in partition_counts]
    assert len(sizes) == 4 and max(sizes) < sum(sizes) / 2


def test_salted_join_spreads_skewed_checkins_across_all_partitions(
    spark, hostile, small_tasks
):
    with unless_configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        skewed_date = (
            load(spark, hostile, "daily_history")
            .filter("subject_id = 5")
            .first()
            .local_date
        )
        checkins_df = load(spark, hostile, "checkins").withColumn(
            "local_date", F.lit(skewed_date)
        )
        matched_df = match_days_salted(
            load(spark, hostile, "daily_history"), checkins_df
        )
        partition_counts = (
            matched_df.filter("subject_id = 5")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    sizes = [size for _, size in partition_counts]
    assert len(sizes) == 4 and max(sizes) < sum(sizes) / 2


def test_approx_quantiles_avoid_coalesce_and_alignment_avoids_join(
    spark, sample, plan_of
):
    assert "Coalesce" not in plan_of(records.approx_reading_quantiles(spark, sample))
    assert "Join" not in plan_of(align_daily_series(spark, sample))


def test_subject_filter_is_applied_before_merging_versions(
    spark, hostile, output, plan_of
):
    table = KeyedTable(spark, output, DAILY_SCHEMA, DAY_KEY)
    daily_df = load(spark, hostile, "daily_history")
    for version in range(2):
        table.upsert(version, daily_df)
    plan = plan_of(table.read_for(spark.range(3).toDF("subject_id"), before=2))
    assert plan.index("Window [") < plan.index("Join")
    assert "EqualTo(subject_id,1)" in plan_of(table.read().filter("subject_id = 1"))


def test_codegen_methods_stay_under_jit_size_limit(spark, sample, capsys):
    with unless_configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        aggregate_daily_metrics(load(spark, sample, "wearable_records")).explain(
            "codegen"
        )
        extract_checkins(
            read_sheets(spark, table_path(sample, "checkin_files"))
        ).explain("codegen")
        risk.rule_set_scoring(spark, sample).explain("codegen")
        models.high_risk_calibration(spark, sample).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )

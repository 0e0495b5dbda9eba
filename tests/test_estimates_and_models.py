"""Tests that estimates stay within their error bounds and that models are accurate on held-out weeks."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kinroll.queries import insights
from kinroll.queries.common_sql import clean_cell_text
from kinroll.reports import estimates, models
from kinroll.sources.parquet import read_stored
from tests.building import child, make_table_df, collect_sorted, visit
from tests.comparing import assert_matches_sql, run_sql

CUTOFF_DATE = date(2026, 2, 1)
SUNDAY_ATTENDANCE_CTE = """sundays AS (
    SELECT child_id, parent_id, service_name, coalesce(age_group, 'Unknown') AS age_group, attendance_date AS day
    FROM attendance JOIN children USING (child_id) WHERE was_present AND dayofweek(attendance_date) = 0)"""


def exact(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_distinct_children_estimate_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT coalesce(month, 'all') AS m, coalesce(service_name, 'all') AS s, count(*), count(DISTINCT child_id)
        FROM (SELECT *, strftime(attendance_date, '%Y-%m') AS month FROM attendance WHERE was_present)
        GROUP BY CUBE (month, service_name) HAVING count(*) > 0 ORDER BY ALL"""
    for estimated, expected in zip(
        collect_sorted(insights.approx_children_reached(spark, data_dir)),
        exact(data_dir, sql),
        strict=True,
    ):
        assert estimated[:3] == expected[:3]
        assert abs(estimated[3] - expected[3]) <= 0.05 * expected[3]


def test_estimate_of_one_million_children_is_within_two_percent(spark):
    attendance_df = spark.range(1_000_000).selectExpr(
        "id AS child_id",
        "DATE '2026-01-04' AS attendance_date",
        "'First Service' AS service_name",
        "true AS was_present",
    )
    assert all(
        abs(row.children_estimate - 1_000_000) < 20_000
        for row in estimates.estimate_distinct_children(attendance_df).collect()
    )


def test_stay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    time_pattern = r"'([01]\d|2[0-3]):[0-5]\d:[0-5]\d'"
    sql = f"""
        SELECT service_name, coalesce(age_group, 'Unknown') AS class,
            list_sort(list(date_diff('second', try_cast(check_in_time AS TIME), try_cast(check_out_time AS TIME))))
        FROM attendance JOIN children USING (child_id)
        WHERE was_present AND regexp_full_match(check_in_time, {time_pattern}) AND regexp_full_match(check_out_time, {time_pattern})
            AND check_out_time >= check_in_time
        GROUP BY ALL ORDER BY ALL"""
    for row, (*key, durations) in zip(
        collect_sorted(insights.approx_stay_quantiles(spark, data_dir)),
        exact(data_dir, sql),
        strict=True,
    ):
        size = len(durations)
        assert row[:3] == (*key, size)
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert (
                estimate
                in durations[
                    max(math.floor((quantile - 0.005) * size) - 1, 0) : math.ceil(
                        (quantile + 0.005) * size
                    )
                ]
            )


def test_frequent_phones_match_exact_counts_at_frequency_threshold(spark, data_dir):
    sql = f"""
        SELECT phone, count(*) AS submissions_estimate, (sum(count(*)) OVER ())::BIGINT AS total_submissions
        FROM (SELECT {clean_cell_text("your_phone")} AS phone FROM form_responses) WHERE phone IS NOT NULL
        GROUP BY phone QUALIFY submissions_estimate * 1000 >= total_submissions"""
    assert_matches_sql(insights.approx_frequent_phones(spark, data_dir), data_dir, sql)


def test_finds_phone_at_frequency_threshold_among_many_rare_phones(spark):
    phones_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "IF(id % 1000 = 0, 'desk', CAST(id AS STRING)) AS your_phone"
    )
    assert collect_sorted(estimates.find_frequent_phones(phones_df)) == [
        ("desk", 200, 200_000)
    ]


def test_sketch_handles_blank_phones_and_empty_partitions(uncoalesced):
    phones_df = uncoalesced.range(0, 300, 1, 3).selectExpr(
        "IF(id < 100, 'desk', ' ') AS your_phone"
    )
    assert collect_sorted(estimates.find_frequent_phones(phones_df)) == [
        ("desk", 100, 100)
    ]
    assert (
        collect_sorted(
            estimates.find_frequent_phones(phones_df.where("your_phone = ' '"))
        )
        == []
    )


def test_forecast_actuals_and_baselines_match_sql(spark, data_dir):
    forecast = insights.attendance_forecast(spark, data_dir).toArrow()
    sql = f"""
        WITH {SUNDAY_ATTENDANCE_CTE}
        SELECT service_name, age_group, forecast_date, count(*) FILTER (day = forecast_date) AS actual,
            count(*) FILTER (day BETWEEN '2025-12-14' AND '{CUTOFF_DATE}') / 8 AS baseline
        FROM (SELECT *, DATE '{CUTOFF_DATE}' + unnest([7, 14, 21, 28]) AS forecast_date FROM sundays)
        GROUP BY ALL HAVING min(day) <= '{CUTOFF_DATE}'"""
    assert_matches_sql(forecast.drop_columns("predicted"), data_dir, sql)
    assert all(0 <= size < math.inf for size in forecast["predicted"].to_pylist())


def test_forecast_error_is_at_most_fifteen_percent_above_baseline(spark, sample_dir):
    forecast = insights.attendance_forecast(spark, sample_dir).toPandas()
    assert (forecast.predicted - forecast.actual).abs().sum() <= 1.15 * (
        forecast.baseline - forecast.actual
    ).abs().sum()


def test_forecast_follows_upward_trend(spark):
    visits = [
        visit(0, n, CUTOFF_DATE - timedelta(weeks=weeks_ago))
        for weeks_ago in range(20)
        for n in range(40 - 2 * weeks_ago)
    ]
    children_df = make_table_df(spark, "children", (child(n, 1) for n in range(40)))
    rows = collect_sorted(
        models.forecast_class_sizes(
            make_table_df(spark, "attendance", visits), children_df, CUTOFF_DATE
        ),
        "forecast_date",
        "baseline",
        "predicted",
    )
    assert rows[0][1] < rows[0][2] < rows[1][2] < rows[2][2] < rows[3][2]


def test_return_prediction_history_and_labels_match_sql(spark, data_dir):
    predictions = insights.child_return_prediction(spark, data_dir).toArrow()
    sql = f"""
        WITH {SUNDAY_ATTENDANCE_CTE}
        SELECT child_id, count(DISTINCT day) FILTER (day <= '{CUTOFF_DATE}') AS sundays_attended,
            max(day) FILTER (day <= '{CUTOFF_DATE}') AS last_date,
                bool_or(day > '{CUTOFF_DATE}' AND day <= '2026-03-01') AS returned
        FROM sundays GROUP BY child_id HAVING sundays_attended > 0"""
    assert_matches_sql(predictions.drop_columns("probability"), data_dir, sql)
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )


def test_return_prediction_meets_auc_threshold(spark, sample_dir):
    predictions = insights.child_return_prediction(spark, sample_dir).toPandas()
    num_positive = predictions.returned.sum()
    num_negative = (~predictions.returned).sum()
    auc = (
        predictions.probability.rank()[predictions.returned].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert auc >= 0.8


def test_predicts_return_probability_without_training_history(spark):
    predictions_df = models.predict_returns(
        make_table_df(spark, "attendance", [visit(1, 1, CUTOFF_DATE)]),
        make_table_df(spark, "children", [child(1, 1)]),
        CUTOFF_DATE,
    )
    assert 0.5 < predictions_df.first().probability < 1


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(models.forecast_class_sizes, "actual"), (models.predict_returns, "returned")],
)
def test_models_do_not_leak_data_after_cutoff(spark, sample_dir, model, outcome):
    _, children_df, attendance_df = read_stored(spark, sample_dir)
    history_df = attendance_df.where(col("attendance_date") <= CUTOFF_DATE).repartition(
        3
    )
    history_predictions_df = model(
        history_df, children_df.withColumn("is_active", lit(False)), CUTOFF_DATE
    )
    assert collect_sorted(history_predictions_df.drop(outcome)) == collect_sorted(
        model(attendance_df, children_df, CUTOFF_DATE).drop(outcome)
    )


def test_each_family_is_assigned_to_nearest_centroid(spark, data_dir):
    families = insights.family_segments(spark, data_dir).toArrow()
    sql = f"""
        WITH {SUNDAY_ATTENDANCE_CTE}
        SELECT parent_id, count(DISTINCT day) / 26 AS frequency, (DATE '2026-03-01' - max(day)) / 182 AS staleness
        FROM sundays WHERE day BETWEEN '2025-09-07' AND '2026-03-01' GROUP BY parent_id"""
    assert_matches_sql(families.drop_columns("segment"), data_dir, sql)

    points_by_segment = defaultdict(list)
    for row in families.to_pylist():
        points_by_segment[row["segment"]].append((row["frequency"], row["staleness"]))
    centroids = {
        segment: np.mean(points, axis=0)
        for segment, points in points_by_segment.items()
    }
    for segment, points in points_by_segment.items():
        assert all(
            math.dist(point, centroids[segment]) <= math.dist(point, centroid) + 1e-9
            for point in points
            for centroid in centroids.values()
        )


def test_four_segments_explain_most_of_the_variance(spark, sample_dir):
    families = insights.family_segments(spark, sample_dir).toPandas()
    points = families[["frequency", "staleness"]]
    within_cluster_sse = (
        ((points - points.groupby(families.segment).transform("mean")) ** 2).sum().sum()
    )
    assert set(families.segment) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.2 * ((points - points.mean()) ** 2).sum().sum()

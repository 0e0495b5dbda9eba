"""Reports for planning classes, following up on families and finding duplicate records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinroll.queries.common import FORECAST_CUT_OFF, RUN_DATE
from kinroll.reports import duplicates, estimates, history, models, planning
from kinroll.sources.parquet import read_stored, read_table, read_tables


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count children present, special needs, allergies and first-time visitors per class and service."""
    return planning.compute_class_sizes(
        *read_tables(spark, data_dir, "attendance", "children")
    )


def class_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of children present at the same time in each class."""
    return planning.compute_peak_occupancy(
        *read_tables(spark, data_dir, "attendance", "children")
    )


def multi_service_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the children attending each combination of services on each date."""
    return planning.count_service_combinations(
        read_table(spark, data_dir, "attendance")
    )


def child_attendance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each child's first and last visit, weeks attended, longest streak and most frequent service."""
    return history.summarize_child_history(
        *read_tables(spark, data_dir, "children", "attendance")
    )


def family_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize child counts and attendance for each parent."""
    return history.summarize_families(read_stored(spark, data_dir))


def lapsed_children(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """List children who have stopped attending, for follow-up."""
    return history.find_lapsed_children(read_stored(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, with children grouped into cohorts by the month of their first visit."""
    return history.compute_cohort_retention(read_table(spark, data_dir, "attendance"))


def birthday_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate child records created after a birthday, and identify the canonical record."""
    return duplicates.find_consecutive_age_duplicates(
        *read_tables(spark, data_dir, "children", "attendance")
    )


def similar_child_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of children with the same parent and age whose names have an edit distance of one."""
    return duplicates.find_similar_names(read_table(spark, data_dir, "children"))


def linked_parent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parents into connected components by shared phone numbers or emails."""
    return duplicates.cluster_parents_by_contact(read_table(spark, data_dir, "parents"))


def approx_children_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct children who attended, by month and service and in total."""
    return estimates.estimate_distinct_children(
        read_table(spark, data_dir, "attendance")
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length-of-stay quantiles for each service and age group."""
    return estimates.compute_stay_quantiles(
        *read_tables(spark, data_dir, "attendance", "children")
    )


def approx_frequent_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent phone numbers, such as front-desk or placeholder numbers, that would merge unrelated families."""
    return estimates.find_frequent_phones(read_table(spark, data_dir, "form_responses"))


def attendance_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = FORECAST_CUT_OFF
) -> DataFrame:
    """Forecast class sizes for four Sundays and return them alongside the actuals."""
    return models.forecast_class_sizes(
        *read_tables(spark, data_dir, "attendance", "children"), cut_off
    )


def child_return_prediction(
    spark: SparkSession, data_dir: str, cut_off: date = FORECAST_CUT_OFF
) -> DataFrame:
    """Predict each child's probability of attending in the next four weeks."""
    return models.predict_returns(
        *read_tables(spark, data_dir, "attendance", "children"), cut_off
    )


def family_segments(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Split families into four segments by attendance frequency and recency."""
    return models.segment_families(
        *read_tables(spark, data_dir, "attendance", "children"), as_of
    )

"""Metrics from mergeable sketches and histograms. Each task shuffles only a bounded-size summary of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    trunc,
    when,
)

from kinroll.functions.text import clean_cell_text
from kinroll.operators.reshape import alias_columns
from kinroll.reports.common import filter_present, get_valid_stays

PERCENTILES = (50, 90, 99)


def _shard_id() -> Column:
    """Return a shard ID for two-stage aggregation, so that no single task merges a sketch from every partition."""
    return (spark_partition_id() % 256).alias("shard")


def estimate_distinct_children(
    attendance: DataFrame, sketch_bits: int = 15
) -> DataFrame:
    """Estimate distinct children by month and service, with subtotals and the grand total labelled ``all``.

    The totals are unions of the monthly HyperLogLog sketches, so attendance is read once. At 15 bits the
    standard error is about 0.6%.
    """
    monthly_sketches = (
        filter_present(attendance)
        .select(
            "child_id",
            _shard_id(),
            *alias_columns(
                month=trunc("attendance_date", "month"), service=col("service_name")
            ),
        )
        .groupBy("month", "service", "shard")
        .agg(
            *alias_columns(
                rows=count("*"), sketch=hll_sketch_agg("child_id", sketch_bits)
            )
        )
    )
    agg_exprs = alias_columns(
        check_ins=F.sum("rows"),
        children_estimate=hll_sketch_estimate(hll_union_agg("sketch")),
    )
    labels = alias_columns(
        month_label=date_format("month", "yyyy-MM"), service_name=col("service")
    )
    with_totals = monthly_sketches.cube("month", "service").agg(*agg_exprs)
    return with_totals.select(*labels, "check_ins", "children_estimate").fillna("all")


def compute_stay_quantiles(attendance: DataFrame, children: DataFrame) -> DataFrame:
    """Compute stay duration percentiles per service and age group.

    A duration in seconds has only 86,400 possible values, so a histogram is bounded in size and gives exact results.
    """
    group_keys = ["service_name", "age_group"]
    histogram = (
        get_valid_stays(attendance, children)
        .groupBy(*group_keys, (col("left") - col("arrived")).alias("seconds"))
        .count()
    )
    class_window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "stays": F.sum("count").over(class_window),
            "rank": F.sum("count").over(class_window.orderBy("seconds")),
        }
    )
    percentiles = (
        F.min(
            when(col("rank") * 100 >= col("stays") * percentile, col("seconds"))
        ).alias(f"p{percentile}_seconds")
        for percentile in PERCENTILES
    )
    return cumulative_counts.groupBy(*group_keys, "stays").agg(*percentiles)


def find_frequent_phones(
    submissions: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find phone numbers used in at least one in ``support_denominator`` submissions.

    The weekly load would merge everyone who enters such a number (a welcome desk's or a placeholder, say) into
    one parent. The frequent-items sketch never underestimates, so there are no false negatives. With ten counters
    per possible result, it overestimates by at most a third of the threshold.
    """
    max_items_tracked = lit(10 * support_denominator)
    agg_exprs = alias_columns(
        sketch=call_function(
            "approx_top_k_accumulate", col("phone"), max_items_tracked
        ),
        rows=count("phone"),
    )
    shard_sketches = (
        submissions.select(clean_cell_text("your_phone").alias("phone"), _shard_id())
        .groupBy("shard")
        .agg(*agg_exprs)
    )

    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * support_denominator)
    )
    # Spark cannot combine zero sketches. A constant grouping key makes empty partitions skip the aggregation.
    overall = shard_sketches.groupBy(lit("all")).agg(
        *alias_columns(leaders=top_k, total_submissions=F.sum("rows"))
    )
    phone_counts = overall.select(
        inline("leaders").alias("phone", "submissions_estimate"), "total_submissions"
    )
    return phone_counts.dropna().filter(
        col("submissions_estimate") * support_denominator >= col("total_submissions")
    )

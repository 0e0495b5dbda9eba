"""Forecasting, classification and clustering models trained on Sunday attendance.

Features derive from small integers, so rows are first aggregated into distinct feature values weighted by
count. The training set therefore stays bounded in size regardless of the number of children or families.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_sub,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    hypot,
    inline,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    sequence,
    size,
    some,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from kinroll.functions.dates import is_sunday
from kinroll.functions.numbers import total
from kinroll.operators.reshape import alias_columns
from kinroll.reports.common import (
    age_group_or_unknown,
    filter_present,
    join_child_details,
)
from kinroll.session import materialize

HALF_YEAR_WEEKS = 26


def _get_sunday_check_ins(attendance: DataFrame, last_sunday: date) -> DataFrame:
    """Return Sunday check-ins with a ``weeks_ago`` column that is 0 on ``last_sunday`` and negative after it."""
    if last_sunday.isoweekday() != 7:
        raise ValueError(f"{last_sunday} is not a Sunday")
    attendance_date = col("attendance_date")
    weeks_ago = (datediff(lit(last_sunday), attendance_date) / 7).cast("int")
    return (
        filter_present(attendance)
        .filter(is_sunday(attendance_date))
        .withColumn("weeks_ago", weeks_ago)
    )


def _build_weighted_examples(df: DataFrame, features: list[Column]) -> DataFrame:
    """Return distinct rows with a ``count`` weight and a ``features`` vector, sorted to make training deterministic."""
    examples = (
        df.groupBy(*df.columns).count().repartition(1).sortWithinPartitions(*df.columns)
    )
    return materialize(
        examples.withColumn("features", array_to_vector(array(*features)))
    )


def forecast_class_sizes(
    attendance: DataFrame,
    children: DataFrame,
    cutoff_date: date,
    weeks_ahead: int = 4,
    baseline_weeks: int = 8,
    decay: float = 0.85,
    damping: float = 0.5,
) -> DataFrame:
    """Forecast class sizes for the Sundays after ``cutoff_date``, alongside a moving-average baseline and actuals.

    Fits a weighted linear trend to each class's full history, with weights shrinking by a factor of ``decay``
    per week into the past. The slope is scaled by ``damping`` because short-term trends in small classes fade.
    """
    group_keys = ["service_name", "age_group"]
    weeks_ago = col("weeks_ago")
    check_ins = join_child_details(
        _get_sunday_check_ins(attendance, cutoff_date).filter(
            weeks_ago >= -weeks_ahead
        ),
        children,
        age_group_or_unknown(),
    )
    history_aggs = alias_columns(
        oldest=F.max(weeks_ago),
        sizes=map_from_entries(collect_list(struct(weeks_ago, "count"))),
    )
    class_history = (
        check_ins.groupBy(*group_keys, weeks_ago)
        .count()
        .groupBy(*group_keys)
        .agg(*history_aggs)
        .filter(col("oldest") >= 0)
    )
    weekly_sizes = class_history.withColumn(
        "weeks_ago", explode(sequence(lit(-weeks_ahead), "oldest"))
    )
    weekly_sizes = weekly_sizes.select(
        *group_keys,
        weeks_ago,
        coalesce(col("sizes")[weeks_ago], lit(0)).alias("actual"),
    )

    class_size = col("actual")
    weight = when(weeks_ago >= 0, F.pow(lit(decay), weeks_ago))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    fitted = weekly_sizes.groupBy(*group_keys).agg(
        *alias_columns(
            baseline=total(when(weeks_ago.between(0, baseline_weeks - 1), class_size))
            / baseline_weeks,
            level=weighted_mean(class_size),
            centre=weighted_mean(weeks_ago),
            slope=try_divide(
                weighted_mean(weeks_ago * class_size)
                - weighted_mean(weeks_ago) * weighted_mean(class_size),
                weighted_mean(weeks_ago**2) - weighted_mean(weeks_ago) ** 2,
            ),
            ahead=collect_list(when(weeks_ago < 0, struct(weeks_ago, class_size))),
        )
    )
    predicted = col("level") + damping * coalesce("slope", lit(0.0)) * (
        weeks_ago - col("centre")
    )
    return fitted.select("*", inline("ahead")).select(
        *group_keys,
        date_sub(lit(cutoff_date), weeks_ago * 7).alias("forecast_date"),
        "actual",
        "baseline",
        greatest(predicted, lit(0.0)).alias("predicted"),
    )


def _attendance_history_columns(weeks_ago: int) -> list[Column]:
    """Build point-in-time attendance metrics as of ``weeks_ago`` weeks before the cutoff, from the sorted ``weeks`` array."""
    observed_weeks = transform(
        F.filter("weeks", lambda week: week >= weeks_ago), lambda week: week - weeks_ago
    )
    return alias_columns(
        absent=least(array_min(observed_weeks), lit(HALF_YEAR_WEEKS)),
        known_for=least(array_max(observed_weeks) + 1, lit(HALF_YEAR_WEEKS)),
        in_two_months=size(F.filter(observed_weeks, lambda week: week < 8)),
        in_half_year=size(
            F.filter(observed_weeks, lambda week: week < HALF_YEAR_WEEKS)
        ),
    )


def _attendance_features() -> list[Column]:
    log_absence = log1p("absent")
    attendance_rate = col("in_half_year") / (col("known_for") + 2)
    return [
        log_absence,
        attendance_rate,
        log_absence * attendance_rate,
        log1p("in_two_months"),
        col("absent") / HALF_YEAR_WEEKS,
        log("known_for"),
    ]


def predict_returns(
    attendance: DataFrame, children: DataFrame, cutoff_date: date, weeks_ahead: int = 4
) -> DataFrame:
    """Predict each child's ``probability`` of attending within ``weeks_ahead`` weeks after ``cutoff_date``.

    The actual outcome is reported in ``returned``. A logistic regression is trained on features from ``weeks_ahead``
    weeks earlier, whose labels were known by the cutoff, so no later data leaks into the model or its features.
    """
    weeks_ago = col("weeks_ago")
    agg_exprs = alias_columns(
        weeks=sort_array(collect_set(when(weeks_ago >= 0, weeks_ago))),
        returned=some(weeks_ago < 0),
    )
    by_child = (
        _get_sunday_check_ins(attendance, cutoff_date)
        .filter(weeks_ago >= -weeks_ahead)
        .groupBy("child_id")
        .agg(*agg_exprs)
    )
    attendees = materialize(
        by_child.filter(size("weeks") > 0).join(children, "child_id", "left_semi")
    )

    weeks_since_last_visit = array_min("weeks")
    training_children = attendees.filter(array_max("weeks") >= weeks_ahead)
    labelled = training_children.select(
        *_attendance_history_columns(weeks_ahead),
        (weeks_since_last_visit < weeks_ahead).cast("double").alias("label"),
    )
    examples = _build_weighted_examples(labelled, _attendance_features())
    if examples.select("label").distinct().count() == 2:
        model = LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=25, tol=1e-4
        ).fit(examples)
        log_odds = (
            sum(
                float(w) * x for w, x in zip(model.coefficients, _attendance_features())
            )
            + model.intercept
        )
        probability = 1 / (1 + exp(-log_odds))
    else:
        # Training needs both labels. Fall back to treating each Sunday as an independent trial at the child's past rate.
        probability = (
            1 - (1 - col("in_half_year") / (col("known_for") + 1)) ** weeks_ahead
        )

    summary_columns = alias_columns(
        sundays_attended=size("weeks").cast("long"),
        last_date=date_sub(lit(cutoff_date), weeks_since_last_visit * 7),
    )
    return attendees.select("*", *_attendance_history_columns(0)).select(
        "child_id", *summary_columns, "returned", probability.alias("probability")
    )


def segment_families(
    attendance: DataFrame, children: DataFrame, last_sunday: date, num_segments: int = 4
) -> DataFrame:
    """Cluster families with k-means on attendance frequency and recency over the last half year.

    Segment 0 has the highest frequency. Sundays are encoded as a bitmask, so each child shuffles as one small row.
    """
    attendance_date = col("attendance_date")
    recent_attendance = attendance.filter(
        (attendance_date <= last_sunday)
        & (attendance_date > date_sub(lit(last_sunday), HALF_YEAR_WEEKS * 7))
    )
    child_aggs = alias_columns(
        sundays=bit_or(expr("shiftleft(1L, weeks_ago)")), absent=F.min("weeks_ago")
    )
    by_child = (
        _get_sunday_check_ins(recent_attendance, last_sunday)
        .groupBy("child_id")
        .agg(*child_aggs)
        .join(children, "child_id")
    )
    feature_aggs = alias_columns(
        frequency=bit_count(bit_or("sundays")) / HALF_YEAR_WEEKS,
        staleness=F.min("absent") / HALF_YEAR_WEEKS,
    )
    families = materialize(by_child.groupBy("parent_id").agg(*feature_aggs))

    frequency = col("frequency")
    staleness = col("staleness")
    examples = _build_weighted_examples(
        families.drop("parent_id"), [frequency, staleness]
    )
    if examples.isEmpty():
        return families.withColumn("segment", lit(0))
    model = KMeans(k=num_segments, weightCol="count", seed=1, maxIter=100, tol=0.0).fit(
        examples
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), reverse=True
    )
    distances = array(
        *(
            hypot(frequency - centroid_frequency, staleness - centroid_staleness)
            for centroid_frequency, centroid_staleness in centroids
        )
    )
    return families.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )

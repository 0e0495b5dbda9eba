"""Class size and occupancy reports for room and staffing planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from kinroll.functions.parsing import time_of_day
from kinroll.functions.text import has_text
from kinroll.operators.reshape import alias_columns
from kinroll.reports.common import (
    age_group_or_unknown,
    filter_present,
    get_valid_stays,
    join_child_details,
)

_CLASS_SESSION_KEY = ("attendance_date", "service_name", "age_group")


def compute_class_sizes(attendance: DataFrame, children: DataFrame) -> DataFrame:
    """Count attendees, children with special needs or allergies, and first-time visitors per class session."""
    check_ins = filter_present(attendance)
    first_dates = check_ins.groupBy("child_id").agg(
        F.min("attendance_date").alias("first_date")
    )
    care_flags = alias_columns(
        has_needs=has_text("special_needs"), has_allergies=has_text("allergies")
    )
    profiles = children.select("child_id", age_group_or_unknown(), *care_flags).join(
        first_dates, "child_id"
    )
    agg_exprs = alias_columns(
        children_present=count("*"),
        with_needs=count_if("has_needs"),
        with_allergies=count_if("has_allergies"),
        first_timers=count_if(col("attendance_date") == col("first_date")),
    )
    return (
        join_child_details(check_ins, profiles, *profiles.columns[1:])
        .groupBy(*_CLASS_SESSION_KEY)
        .agg(*agg_exprs)
    )


def compute_peak_occupancy(attendance: DataFrame, children: DataFrame) -> DataFrame:
    """Compute the peak occupancy of each class session and the time it is first reached.

    Arrivals and departures are netted per second before the running sum, so a simultaneous departure and
    arrival do not count as an overlap, and a window partition holds at most 86,400 rows regardless of class size.
    """
    events = array(
        struct(*alias_columns(second=col("arrived"), step=lit(1))),
        struct(*alias_columns(second=col("left"), step=lit(-1))),
    )
    by_second = (
        get_valid_stays(attendance, children)
        .filter(col("left") > col("arrived"))
        .select(*_CLASS_SESSION_KEY, inline(events))
        .groupBy(*_CLASS_SESSION_KEY, "second")
        .agg(*alias_columns(net=F.sum("step"), arrivals=count_if(col("step") > 0)))
    )
    occupancy = F.sum("net").over(
        Window.partitionBy(*_CLASS_SESSION_KEY).orderBy("second")
    )
    first_peak_second = min_by("second", struct(-col("in_room"), "second"))
    agg_exprs = alias_columns(
        stays=F.sum("arrivals"),
        peak_children=F.max("in_room"),
        peak_time=time_of_day(first_peak_second),
    )
    return (
        by_second.withColumn("in_room", occupancy)
        .groupBy(*_CLASS_SESSION_KEY)
        .agg(*agg_exprs)
    )


def count_service_combinations(attendance: DataFrame) -> DataFrame:
    """Count the children who attended each combination of services on each date."""
    services = sort_array(collect_set("service_name")).alias("names")
    daily_services = (
        filter_present(attendance).groupBy("child_id", "attendance_date").agg(services)
    )
    combination_columns = alias_columns(
        services=array_join("names", "+"), service_count=size("names")
    )
    return daily_services.groupBy("attendance_date", *combination_columns).agg(
        count("*").alias("children_present")
    )

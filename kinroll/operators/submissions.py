"""Validation and cleaning of weekly form submissions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    try_to_timestamp,
    when,
)

from kinroll.functions.dates import run_date
from kinroll.functions.parsing import (
    parse_age,
    parse_common_date,
    parse_submission_date,
)
from kinroll.functions.text import (
    NULL_TOKENS,
    clean_cell_text,
    is_empty,
    allowed_or_default,
    strip,
)
from kinroll.model import CHILDREN, GENDERS, PARENTS, SERVICES, SLOTS
from kinroll.operators.constraints import any_of, with_rejection_reasons
from kinroll.operators.reshape import alias_columns, unpivot_slots
from kinroll.operators.tuning import add_pushdown_barrier
from kinroll.sources.layouts import FORM_FIELDS

_SLOT_COLUMN_TEMPLATES = {
    "child_name": "child{n}_name",
    "age": "child{n}_age",
    "gender": "child{n}_gender",
}
_SLOT_COLUMNS = [
    template.format(n=slot)
    for slot in SLOTS
    for template in _SLOT_COLUMN_TEMPLATES.values()
]
_CHILD_NAME_COLUMNS = [f"child{slot}_name" for slot in SLOTS]
_VALIDATED_COLUMNS = [
    "submitted",
    "your_name",
    "your_phone",
    "which_service",
    *_CHILD_NAME_COLUMNS,
]
_COMMON_AGE_STRINGS = [str(age) for age in range(20)]


@dataclass(frozen=True)
class FormOptions:
    """Form parsing options, including the tokens treated as null and the default for an invalid gender.

    ``common_timestamps`` also accepts formats from other locales and export tools. ``timestamp_formats``
    lists Spark datetime patterns to try after the built-in formats.
    """

    null_tokens: Sequence[str] = NULL_TOKENS
    default_gender: str = "Male"
    common_timestamps: bool = False
    timestamp_formats: Sequence[str] = ()


def _parse_attendance_date(
    timestamp: Column, run_time: datetime | Column, options: FormOptions
) -> Column:
    parsed_date = (
        parse_common_date if options.common_timestamps else parse_submission_date
    )(timestamp)
    fallbacks = (
        try_to_timestamp(timestamp, lit(pattern)).cast("date")
        for pattern in options.timestamp_formats
    )
    return when(is_empty(timestamp), run_date(run_time)).otherwise(
        coalesce(parsed_date, *fallbacks)
    )


def add_attendance_date(
    df: DataFrame, timestamp_col: str, run_time: datetime, options: FormOptions
) -> DataFrame:
    """Parse the trimmed ``timestamp_col`` as a load would, adding ``attendance_date`` and its parse ``status``."""
    status = (
        when(is_empty(col(timestamp_col)), "blank")
        .when(isnull("attendance_date"), "invalid")
        .otherwise("parsed")
    )
    return df.withColumn(
        "attendance_date", _parse_attendance_date(col(timestamp_col), run_time, options)
    ).withColumn("status", status)


def validate_submissions(
    raw_df: DataFrame,
    keep_cols: Sequence[str | Column],
    run_time: datetime | Column,
    options: FormOptions = FormOptions(),
) -> DataFrame:
    """Return each submission's ``keep_cols``, cleaned answers and rejection ``reasons``, if any.

    A missing timestamp defaults to the run date. Phone numbers are only trimmed, to preserve leading
    zeros. The service is validated only if the submission names a child.
    """
    selected_df = raw_df.select(*keep_cols, *(field.name for field in FORM_FIELDS))
    trimmed_df = add_pushdown_barrier(
        selected_df.withColumns(
            {
                name: clean_cell_text(name, options.null_tokens)
                for name in _VALIDATED_COLUMNS
            }
        )
    )

    service = col("service_name")
    child_names = [col(name) for name in _CHILD_NAME_COLUMNS]
    answer_cols = alias_columns(
        attendance_date=_parse_attendance_date(col("submitted"), run_time, options),
        parent_name=col("your_name"),
        parent_phone=col("your_phone"),
        parent_gender=allowed_or_default(
            strip("your_gender"), GENDERS, options.default_gender
        ),
        service_name=col("which_service"),
        child_count=sum(name.isNotNull().cast("int") for name in child_names),
    )
    length_violations = [
        length("parent_name") > PARENTS.max_lengths["full_name"],
        length("parent_phone") > PARENTS.max_lengths["phone_number"],
        *(length(name) > CHILDREN.max_lengths["full_name"] for name in child_names),
    ]
    rules = {
        "missing_name": col("parent_name").isNull(),
        "missing_phone": col("parent_phone").isNull(),
        "bad_timestamp": col("attendance_date").isNull(),
        "bad_service": (col("child_count") > 0)
        & (service.isNull() | ~service.isin(*SERVICES)),
        "too_long": any_of(length_violations),
    }
    cleaned_df = trimmed_df.select(
        *trimmed_df.columns[: len(keep_cols)], *answer_cols, *_SLOT_COLUMNS
    )
    return add_pushdown_barrier(with_rejection_reasons(cleaned_df, rules))


def drop_slot_columns(submissions: DataFrame) -> DataFrame:
    """Drop the child slot columns from validated submissions, leaving the parent and visit columns."""
    return submissions.drop(*_SLOT_COLUMNS)


def extract_child_slots(
    submissions: DataFrame,
    keep_cols: Sequence[str],
    options: FormOptions = FormOptions(),
) -> DataFrame:
    """Return one row per child named in validated submissions. A missing or unparseable age defaults to 0."""
    return clean_slots(explode_raw_slots(submissions, keep_cols), options)


def explode_raw_slots(submissions: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per child named in validated submissions, with the raw age and gender values."""
    return unpivot_slots(submissions, keep_cols, _SLOT_COLUMN_TEMPLATES).filter(
        col("child_name").isNotNull()
    )


def clean_slots(slots: DataFrame, options: FormOptions = FormOptions()) -> DataFrame:
    """Parse the age and gender from :func:`explode_raw_slots`. Common integer ages are cast directly as a fast path."""
    is_common_age = col("age").isin(
        [age for age in _COMMON_AGE_STRINGS if age not in options.null_tokens]
    )
    parsed_age = coalesce(
        parse_age(clean_cell_text("age", options.null_tokens)), lit(0)
    )
    return slots.withColumns(
        {
            "age": when(is_common_age, col("age").cast("int")).otherwise(parsed_age),
            "gender": allowed_or_default(
                strip("gender"), GENDERS, options.default_gender
            ),
        }
    )

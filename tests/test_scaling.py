"""Tests for the physical plan properties that jobs rely on to scale to a very large register."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from kinroll.operators.joins import (
    MAX_BROADCAST_ROWS,
    MAX_HASH_JOIN_PARTITION_ROWS,
    broadcast_if_small,
    hint_hash_join_if_small,
    lookup_join,
)
from kinroll.operators.tuning import BatchDates
from kinroll.plans.weekly import EXPORT_ORDER, WeeklyLoad, load_submissions
from kinroll.queries import insights, maintenance, quality, reporting, weekly
from kinroll.session import materialize, get_shared_dir
from kinroll.sources.parquet import read_table
from kinroll.streaming.dashboard import _compute_scorecards_by_export
from tests.building import (
    NOW,
    make_table_df,
    collect_sorted,
    make_register,
    make_submission,
    visit,
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(*dfs: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the DataFrames' physical plans."""
    explain = dfs[0].sparkSession._jvm.PythonSQLUtils.explainString
    plans = "".join(explain(df._jdf.queryExecution(), "formatted") for df in dfs)
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plans)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def checkpointed(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that a weekly load checkpoints, in call order."""
    dfs = []
    for module in ("kinroll.operators.keys", "kinroll.plans.weekly"):
        monkeypatch.setattr(
            f"{module}.materialize", lambda df: dfs.append(df) or materialize(df)
        )
    return dfs


@pytest.fixture
def small_load(cluster_like, tmp_path) -> WeeklyLoad:
    # Synthetic test data for a single family.
    rows = [
        make_submission(1, "001", ("Tom", "5"), ("Amy", "3")),
        make_submission(2, "001", ("TOM", "5.0")),
    ]
    snapshot = make_register(cluster_like, tmp_path).current()
    return WeeklyLoad.against(
        snapshot, make_table_df(cluster_like, "form_responses", rows), NOW
    )


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled and 20 KB partition size and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_lookup_join_splits_skewed_key_against_aggregated_table(cluster_like):
    skewed_df = cluster_like.range(0, 90_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS load"
    )
    lookup_df = skewed_df.groupBy("key").count()

    def get_max_partition_rows(joined_df: DataFrame) -> int:
        tagged_df = materialize(joined_df.withColumn("task", spark_partition_id()))
        return (
            tagged_df.groupBy("task")
            .agg(count("*").alias("rows"))
            .agg(F.max("rows"))
            .first()[0]
        )

    assert get_max_partition_rows(skewed_df.join(lookup_df, "key", "left")) > 30_000
    assert get_max_partition_rows(lookup_join(skewed_df, lookup_df, ["key"])) < 6_000


@pytest.mark.parametrize(
    "query",
    [
        reporting.attendance_detail,
        reporting.dashboard_scorecards,
        reporting.weekly_trend,
        insights.cohort_retention,
        insights.class_peak_occupancy,
        insights.similar_child_names,
        insights.attendance_forecast,
        maintenance.parent_match_by_contact,
        quality.audit_orphan_ids,
        weekly.form_files_read,
        weekly.form_child_slots,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    cluster_like, sample_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Arrow",
        get_executed_plan(query(cluster_like, sample_dir)),
    )


def test_scorecards_push_down_date_filter_and_prune_attendance_columns(
    cluster_like, sample_dir
):
    plan = get_executed_plan(reporting.dashboard_scorecards(cluster_like, sample_dir))
    assert "GreaterThanOrEqual(attendance_date,2026-02-23)" in plan
    assert (
        "ReadSchema: struct<child_id:bigint,attendance_date:date,was_present:boolean>"
        in plan
    )


@pytest.mark.parametrize(
    "query", [reporting.service_comparison, reporting.weekly_trend]
)
def test_attendance_counts_do_not_shuffle_by_child_id(cluster_like, sample_dir, query):
    assert not re.search(
        "Exchange.*child_id", get_executed_plan(query(cluster_like, sample_dir))
    )


def test_scorecard_history_reads_only_export_weeks(cluster_like, tmp_path):
    stored_visits = [
        visit(n, 10 + n, day)
        for n, day in enumerate(
            [date(2026, 2, 22), date(2026, 2, 23), date(2026, 3, 1)]
        )
    ]
    snapshot = make_register(cluster_like, tmp_path, attendance=stored_visits).current()
    raw_df = make_table_df(
        cluster_like,
        "form_responses",
        [make_submission(1, "001", ("Tom", "5"), export_date=date(2026, 2, 25))],
    )
    history_df = _compute_scorecards_by_export(
        snapshot, WeeklyLoad.against(snapshot, raw_df, NOW, order=EXPORT_ORDER)
    )
    assert re.search(
        r"PushedFilters: .*In\(attendance_date", get_executed_plan(history_df)
    )
    assert collect_sorted(history_df, "weekly_attendance") == [(2,)]


def test_batch_date_filter_is_pushed_down_to_attendance_scan(cluster_like, sample_dir):
    batch_df = make_table_df(
        cluster_like,
        "attendance",
        [visit(1, 1, date(2026, 3, 1)), visit(2, 1, date(2025, 1, 5))],
    )
    stored_df = read_table(cluster_like, sample_dir, "attendance")
    filtered_df = stored_df.filter(
        BatchDates.of(batch_df, "attendance_date").condition()
    )
    assert "PushedFilters: [In(attendance_date" in get_executed_plan(filtered_df)
    assert filtered_df.select("attendance_date").distinct().count() == 2
    old_dates_df = cluster_like.range(3000).selectExpr(
        "date_from_unix_date(int(id)) AS attendance_date"
    )
    assert (
        stored_df.filter(
            BatchDates.of(old_dates_df, "attendance_date").condition()
        ).count()
        == 0
    )


def test_batch_dates_are_listed_without_scan_or_shuffle(spark):
    dates_df = BatchDates("day", [-1, 20_513]).rows(spark).distinct()
    assert not re.search("Scan|Exchange", get_executed_plan(dates_df))
    assert sorted(day for (day,) in dates_df.collect()) == [
        date(1969, 12, 31),
        date(2026, 3, 1),
    ]
    assert BatchDates("day", []).rows(spark).isEmpty()


def test_broadcast_applies_only_up_to_row_limit(cluster_like):
    def is_broadcast(num_rows: int) -> bool:
        return "Broadcast" in get_executed_plan(
            lookup_join(
                cluster_like.range(9),
                broadcast_if_small(cluster_like.range(num_rows)),
                ["id"],
            )
        )

    assert is_broadcast(MAX_BROADCAST_ROWS) and not is_broadcast(MAX_BROADCAST_ROWS + 1)


def test_hash_join_hint_applies_only_up_to_partition_row_limit(cluster_like):
    def uses_hash_join(num_rows: int) -> bool:
        return "HashJoin" in get_executed_plan(
            lookup_join(
                cluster_like.range(9),
                hint_hash_join_if_small(cluster_like.range(num_rows)),
                ["id"],
            )
        )

    assert uses_hash_join(32 * MAX_HASH_JOIN_PARTITION_ROWS) and not uses_hash_join(
        32 * MAX_HASH_JOIN_PARTITION_ROWS + 1
    )


def test_submitted_visits_are_sorted_only_for_id_assignment(
    cluster_like, tmp_path, checkpointed
):
    rows = [
        make_submission(2, "001", ("Tom", "5"), ("Amy", "3")),
        make_submission(1, "001", None, ("AMY", "3.5")),
    ]
    snapshot = make_register(cluster_like, tmp_path).current()
    load = WeeklyLoad.against(
        snapshot, make_table_df(cluster_like, "form_responses", rows), NOW
    )
    assert collect_sorted(
        load.attendance.rows, "attendance_id", "response_id", "slot"
    ) == [(1, 1, 2), (2, 2, 1)]
    assert [
        re.findall(r"\bSort\w*", get_executed_plan(df.select("*")))
        for df in checkpointed[-2:]
    ] == [[], ["Sort"]]
    assert collect_sorted(load.children.rows, "child_id", "full_name") == [
        (1, "AMY"),
        (2, "Tom"),
    ]


def test_child_id_lookup_for_visits_does_not_shuffle_names_or_phones(
    small_load, checkpointed
):
    assert small_load.children.highest_id == 2
    checkpointed.clear()
    assert small_load.attendance.highest_id == 2
    shuffled_columns = set().union(*get_shuffle_columns(*checkpointed))
    assert "child_id" in shuffled_columns and not shuffled_columns & {
        "parent_phone",
        "name_key",
        "full_name",
    }


def test_visit_id_assignment_does_not_reread_upstream_shuffle(small_load, checkpointed):
    assert small_load.attendance.highest_id == 2
    assert set(re.findall(r"Exchange (\w+)", get_executed_plan(checkpointed[-1]))) == {
        "rangepartitioning"
    }


def test_full_name_and_name_key_are_never_shuffled_together(small_load, checkpointed):
    assert collect_sorted(small_load.children.rows, "child_id", "full_name", "age") == [
        (1, "Tom", 5),
        (2, "Amy", 3),
    ]
    shuffles = get_shuffle_columns(*(df.select("*") for df in checkpointed[-2:]))
    full_name_shuffles = [columns for columns in shuffles if "full_name" in columns]
    assert len(full_name_shuffles) == 4 and not any(
        "name_key" in columns for columns in full_name_shuffles
    )


def test_write_shuffles_only_unclustered_rows(cluster_like, tmp_path, monkeypatch):
    register = make_register(cluster_like, tmp_path)
    was_shuffled = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str, **options) -> None:
        was_shuffled[path.rpartition("/")[2]] = bool(get_shuffle_columns(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    load_submissions(
        register,
        make_table_df(
            cluster_like, "form_responses", [make_submission(1, "001", ("Tom", "5"))]
        ),
        NOW,
    )
    assert was_shuffled == {
        "parents": False,
        "children": False,
        "attendance": False,
        "rejected_submissions": True,
    }

    snapshot = register.current()
    draft = snapshot.draft().remove(
        "parents", snapshot.read("parents").select("parent_id")
    )
    draft.append("parents", snapshot.read("parents"), clustered=True).publish()
    assert was_shuffled["parents"]


def test_submission_fields_are_not_trimmed_again_in_filters(spark, sample_dir):
    plan = get_executed_plan(weekly.form_child_slots(spark, sample_dir))
    assert not any("trim(" in line for line in plan.splitlines() if "Filter" in line)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_checkpoint_dir_is_under_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")
    assert shared_dir in spark.sparkContext.getCheckpointDir()

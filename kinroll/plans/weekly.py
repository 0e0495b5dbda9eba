"""Weekly incremental load: insert new parents, children and attendance from form submissions.

Processed sequentially, each submission would find or create its parent, then its children, then their visits.
Matched rows are never updated, so three set-based operations give the same result: the earliest row for
each new key is inserted, and all rows with that key share its id. Reloading an export is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, time
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    concat,
    count,
    element_at,
    every,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructField

from kinroll.functions.text import name_key
from kinroll.model import (
    ATTENDANCE,
    CHILDREN,
    INT,
    PARENTS,
    SERVICES,
    SLOTS,
    TABLES,
    VISIT_KEY,
    Table,
)
from kinroll.operators.constraints import filter_accepted, refused
from kinroll.operators.derive import prepare_inserts
from kinroll.operators.find_or_create import CHILD_KEY, with_name_key
from kinroll.operators.joins import (
    MAX_BROADCAST_ROWS,
    has_distinct_hashes,
    hint_hash_join_if_small,
    lookup_join,
)
from kinroll.operators.keys import (
    IdAssignment,
    assign_ids,
    first_per_key,
    match_or_assign_ids,
)
from kinroll.operators.reshape import (
    alias_columns,
    ones,
    union_by_name,
    aggregate_totals,
)
from kinroll.operators.submissions import (
    FormOptions,
    clean_slots,
    explode_raw_slots,
    validate_submissions,
)
from kinroll.operators.tuning import BatchDates
from kinroll.operators.turns import TURN, Turns, earliest_copies, extent
from kinroll.session import run_concurrently, materialize
from kinroll.sources.forms import read_submissions, submission_order
from kinroll.sources.headers import file_columns
from kinroll.sources.register import highest_ids
from kinroll.sources.store import Transaction, ProgressCallback, Snapshot, Store

REJECTED_SUBMISSIONS = "rejected_submissions"
EXPORT_ORDER = ("export_date", "response_id")

# Each phone number maps to exactly one parent, so this key identifies a child before parent ids are assigned.
_SUBMITTED_CHILD_KEY = ("parent_phone", "name_key", "age")


def _encode_service_names(visits: DataFrame) -> DataFrame:
    """Encode each service name as its 1-based index in ``SERVICES`` to save memory. Unknown names become 0."""
    return visits.withColumn(
        "service_name", array_position(lit(list(SERVICES)), col("service_name"))
    )


def _decode_service_names(visits: DataFrame) -> DataFrame:
    """Invert :func:`_encode_service_names`. Only valid for services listed in ``SERVICES``."""
    return visits.withColumn(
        "service_name", element_at(lit(list(SERVICES)), col("service_name").cast("int"))
    )


@dataclass
class WeeklyLoad:
    """Compute the rows to insert for a batch of raw submissions. Each step is evaluated lazily and cached.

    ``stored`` reads an existing table, and may prune attendance to the dates in the DataFrame passed to it.
    ``order`` lists the columns that define the submission order. ``run_time`` may be an expression
    over those columns.
    """

    raw: DataFrame
    stored: Callable[[Table, DataFrame], DataFrame]
    highest_ids: Mapping[str, int]
    run_time: datetime | Column
    order: Sequence[str] = ("response_id",)
    options: FormOptions = FormOptions()

    @classmethod
    def against(
        cls, snapshot: Snapshot, raw: DataFrame, run_time: datetime | Column, **kwargs
    ) -> WeeklyLoad:
        """Create a load against a snapshot of the register."""

        def read_existing(table: Table, batch: DataFrame) -> DataFrame:
            return (
                snapshot.read_around(table.name, batch)
                if table is ATTENDANCE
                else snapshot.read(table.name)
            )

        return cls(
            raw, read_existing, highest_ids(snapshot, *TABLES), run_time, **kwargs
        )

    @cached_property
    def _screened(self) -> DataFrame:
        passthrough_cols = [*self.order, struct("*").alias("raw")]
        validated = validate_submissions(
            self.raw, passthrough_cols, self.run_time, self.options
        )
        return materialize(
            validated.withColumn("raw", when(col("reasons") != "", col("raw")))
        )

    @property
    def _order_fields(self) -> list[StructField]:
        return [self._screened.schema[name] for name in self.order]

    @cached_property
    def _by_day(self) -> list[Row]:
        """Row count (``size``) and ordering column bounds (``extent``) per ``day``. Rejected rows group under ``None``."""
        day = when(col("reasons") == "", unix_date("attendance_date")).alias("day")
        return (
            self._screened.groupBy(day)
            .agg(*alias_columns(size=count("*"), extent=extent(self._order_fields)))
            .collect()
        )

    @property
    def size(self) -> int:
        """The number of submissions, including rejected ones."""
        return sum(row.size for row in self._by_day)

    @property
    def _dates(self) -> BatchDates:
        return BatchDates(
            "attendance_date", [row.day for row in self._by_day if row.day is not None]
        )

    @cached_property
    def _slot_turns(self) -> Turns:
        bounds = ([*row.extent, (min(SLOTS), max(SLOTS))] for row in self._by_day)
        return Turns.covering([*self._order_fields, StructField("slot", INT)], bounds)

    def _slots(self, *extra_cols: str) -> DataFrame:
        return self._slot_turns.pack(
            explode_raw_slots(
                filter_accepted(self._screened),
                [*self.order, "parent_phone", *extra_cols],
            )
        )

    def _cleaned(self, slots: DataFrame) -> DataFrame:
        return clean_slots(slots, self.options).withColumnRenamed(
            "child_name", "full_name"
        )

    def _candidates(
        self, table: Table, incoming: DataFrame, join_key: str
    ) -> DataFrame:
        """Return the existing rows, prefiltered to those matching ``incoming`` on ``join_key`` when worthwhile.

        If the batch is small enough to broadcast and much smaller than the table, a semi join filters the scan
        to avoid shuffling the table. The key is an id or a phone number, so the broadcast values are short.
        """
        existing = self.stored(table, self._dates.rows(self.raw.sparkSession))
        max_keys = self.size * len(SLOTS)
        if max_keys > min(MAX_BROADCAST_ROWS, self.highest_ids[table.id_column] // 10):
            return existing
        return existing.join(
            broadcast(incoming.select(join_key).distinct()), join_key, "left_semi"
        )

    @cached_property
    def parents(self) -> IdAssignment:
        """Match or assign a parent id for each submitted phone number. Only primary phone numbers are matched."""
        parent_exprs = [
            "parent_phone AS phone_number",
            "parent_name AS full_name",
            "parent_gender AS gender",
        ]
        order_encoder = Turns.covering(
            self._order_fields, (row.extent for row in self._by_day)
        )
        variants = earliest_copies(
            order_encoder.pack(
                filter_accepted(self._screened).selectExpr(*self.order, *parent_exprs)
            )
        )
        incoming = first_per_key(variants, ["phone_number"], [TURN])
        existing = self._candidates(PARENTS, incoming, "phone_number")
        max_existing_id = self.highest_ids["parent_id"]
        resolved, max_id = match_or_assign_ids(
            incoming, existing, ["phone_number"], "parent_id", [TURN], max_existing_id
        )
        return IdAssignment(order_encoder.unpack(resolved), max_id)

    @cached_property
    def children(self) -> IdAssignment:
        """Match or assign an id for each submitted child. Names are shuffled as entered and upper-cased for comparison."""
        parent_ids = self.parents.rows.select(
            col("phone_number").alias("parent_phone"), "parent_id"
        )
        variants = lookup_join(
            earliest_copies(self._cleaned(self._slots())), parent_ids, ["parent_phone"]
        )
        # Exact duplicates are already removed, so one shuffle serves both the deduplication by key and the join.
        partitioned = variants.repartition(
            "parent_id", name_key(col("full_name")), "age"
        )
        incoming = first_per_key(
            with_name_key(partitioned), [*CHILD_KEY, "parent_phone"], [TURN]
        )
        existing = with_name_key(self._candidates(CHILDREN, parent_ids, "parent_id"))
        max_existing_id = self.highest_ids["child_id"]
        resolved, max_id = match_or_assign_ids(
            incoming,
            existing,
            CHILD_KEY,
            "child_id",
            [TURN],
            max_existing_id,
            drop=["name_key"],
        )
        return IdAssignment(self._slot_turns.unpack(resolved), max_id)

    @cached_property
    def attendance(self) -> IdAssignment:
        """Assign an id to each new visit. Existing visits are not updated, even if marked absent."""
        child_ids = with_name_key(self.children.rows).select(
            *_SUBMITTED_CHILD_KEY, "child_id"
        )
        slots = _encode_service_names(
            with_name_key(self._cleaned(self._slots("service_name", "attendance_date")))
        )
        # The children were derived from these same slots, so every slot has a match.
        hashes_are_unique = has_distinct_hashes(child_ids, _SUBMITTED_CHILD_KEY)
        visits = lookup_join(
            slots,
            hint_hash_join_if_small(child_ids),
            _SUBMITTED_CHILD_KEY,
            by_hash=hashes_are_unique,
        ).select(*VISIT_KEY, TURN)
        existing = (
            self._candidates(ATTENDANCE, child_ids, "child_id")
            .filter(self._dates.condition())
            .select(*VISIT_KEY)
        )
        # Existing visits have a null TURN, so one aggregation finds a visit's first occurrence and whether it is new.
        first_seen = F.min(TURN).alias(TURN)
        is_new = every(isnotnull(TURN)).alias("is_new")
        all_visits = union_by_name([visits, _encode_service_names(existing)])
        new_visits = (
            all_visits.groupBy(*VISIT_KEY)
            .agg(first_seen, is_new)
            .filter("is_new")
            .drop("is_new")
        )
        # A range sort reads its input twice, first to sample it. Checkpoint to avoid recomputing the aggregation.
        with_ids, max_id = assign_ids(
            materialize(new_visits),
            "attendance_id",
            [TURN],
            self.highest_ids["attendance_id"],
        )
        return IdAssignment(
            self._slot_turns.unpack(_decode_service_names(with_ids)), max_id
        )

    def created(self, table: Table) -> DataFrame:
        """Return the new records for ``table``, each with the ordering columns of its source submission."""
        return getattr(self, table.name).rows.filter(
            col(table.id_column) > self.highest_ids[table.id_column]
        )

    def new_rows(self, table: Table) -> DataFrame:
        """Return the rows to insert into ``table``, with ids, defaults and derived columns."""
        return prepare_inserts(self.created(table), table, self.run_time)

    @property
    def rejected(self) -> DataFrame:
        """The rejected submissions, with all their raw columns and the rejection reasons."""
        return refused(self._screened).select("raw.*", "reasons")

    def add_to(
        self,
        txn: Transaction,
        tables: Sequence[Table] = TABLES,
        on_written: ProgressCallback | None = None,
    ) -> Transaction:
        """Append the new rows and the rejected submissions. Existing rows are not rewritten."""
        # Both threads read the validated submissions, so materialize them before either starts.
        spark = self._screened.sparkSession
        run_concurrently(
            spark,
            partial(self.add_rows_to, txn, tables, on_written),
            partial(self.quarantine_in, txn),
        )
        return txn

    def quarantine_in(self, txn: Transaction) -> Transaction:
        """Append the rejected submissions that are not already quarantined."""
        return txn.append_unseen(REJECTED_SUBMISSIONS, self.rejected, by=self.order[0])

    def add_rows_to(
        self,
        txn: Transaction,
        tables: Sequence[Table] = TABLES,
        on_written: ProgressCallback | None = None,
    ) -> Transaction:
        """Append the new rows and record the id high-water marks.

        Every table except the last is written, and reported to ``on_written``, before the next is computed. A failed
        write therefore aborts the run before any work is spent on the remaining tables.
        """
        for table in tables:
            # Id assignment leaves each partition with a contiguous id range, in submission order.
            txn.append(table.name, self.new_rows(table), clustered=True)
            txn.mark({table.id_column: getattr(self, table.name).highest_id})
            if table is not tables[-1]:
                txn.write(table.name, on_written)
        return txn

    def counters(self, by: Sequence[str] = ()) -> DataFrame:
        """Return the run's seven counters, in total or grouped ``by`` a subset of the ordering columns.

        A parent or child counts as new in the submission that creates it, and as existing in every other occurrence.
        """
        is_error = col("reasons") != ""
        submission_metrics = alias_columns(
            total_submissions=lit(1),
            errors=is_error,
            slots=when(~is_error, col("child_count")),
        )
        insert_counts = (
            ones(self.created(table), f"new_{table.name}", by) for table in TABLES
        )
        return aggregate_totals(
            [self._screened.select(*by, *submission_metrics), *insert_counts], by
        ).selectExpr(
            *by,
            "total_submissions",
            "new_parents",
            "total_submissions - errors - new_parents AS existing_parents",
            "new_children",
            "slots - new_children AS existing_children",
            "new_attendance AS attendance_recorded",
            "errors",
        )


def load_submissions(
    register: Store,
    raw: DataFrame,
    run_time: datetime | Column,
    order: Sequence[str] = ("response_id",),
    options: FormOptions = FormOptions(),
    on_written: ProgressCallback | None = None,
) -> WeeklyLoad:
    """Load raw submissions into the register as a single new version. Nothing is written for empty input."""
    snapshot = register.current()
    load = WeeklyLoad.against(snapshot, raw, run_time, order=order, options=options)
    if load.size:
        load.add_to(snapshot.draft(), on_written=on_written).publish(on_written)
    return load


def load_form_files(
    register: Store,
    files: DataFrame,
    run_time: datetime,
    options: FormOptions = FormOptions(),
) -> DataFrame:
    """Load landed CSV exports in one run and return per-file counters, with zeros for files without records."""
    load = load_submissions(
        register, read_submissions(files), run_time, submission_order(files), options
    )
    file_metadata = files.select(*file_columns(files))
    return aggregate_totals(
        [load.counters(file_metadata.columns), file_metadata], file_metadata.columns
    )


def backfill(
    register: Store,
    raw: DataFrame,
    time_of_day: time,
    options: FormOptions = FormOptions(),
) -> DataFrame:
    """Backfill multiple exports in one pass, as if each had been loaded at ``time_of_day`` on its ``export_date``.

    Returns the counters that each of those runs would have reported.
    """
    load = load_submissions(
        register, raw, get_export_run_time(time_of_day), EXPORT_ORDER, options
    )
    return load.counters(by=["export_date"])


def get_export_run_time(time_of_day: time) -> Column:
    """Build each submission's run time from its ``export_date`` and ``time_of_day``."""
    return concat(col("export_date").cast("string"), lit(f" {time_of_day.isoformat()}"))

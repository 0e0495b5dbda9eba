"""Skew-tolerant evaluation of a small finite-state machine over each key's ordered events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    expr,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from kinroll.operators.keys import assign_ids

BLOCK_ROWS = 256


def with_state_before(
    events: DataFrame,
    key_column: str,
    order_by: Sequence[str],
    max_events_per_key: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``state``, the machine's state just before each event. Each key starts in state 0.

    An event's ``moves`` array is its transition table, indexed by the current state. ``max_events_per_key``
    must be an upper bound on any key's event count. No group ever holds more than ``block_rows`` events:
    longer histories use a parallel prefix scan, which splits them into blocks, composes the transitions of
    each block into one, and recurses on the blocks to find the initial state of each.
    """
    if block_rows < 3:
        raise ValueError("block_rows must be at least 3")
    if max_events_per_key > block_rows:
        with_position = assign_ids(events, "_position", [key_column, *order_by]).rows
    else:
        with_position = events.withColumn("_position", struct(*order_by))
    return _prefix_scan_states(
        with_position, key_column, max_events_per_key, block_rows
    ).drop("_position")


def _prefix_scan_states(
    events: DataFrame, key_column: str, max_events_per_key: int, block_rows: int
) -> DataFrame:
    fits_in_one_block = max_events_per_key <= block_rows
    block_id = lit(0) if fits_in_one_block else expr(f"_position DIV {block_rows}")
    event_struct = struct(
        "_position",
        *(name for name in events.columns if name not in (key_column, "_position")),
    )
    blocks = events.groupBy(key_column, block_id.alias("_block")).agg(
        sort_array(collect_list(event_struct)).alias("_events")
    )
    transitions = col("_events.moves")

    if fits_in_one_block:
        blocks = blocks.withColumn("state", lit(0))
    else:
        all_states = sequence(lit(0), size(transitions[0]) - 1)
        composed = transform(
            all_states,
            lambda start: aggregate(
                transitions, start, lambda state, transition: transition[state]
            ),
        )
        block_transitions = blocks.select(
            key_column, col("_block").alias("_position"), composed.alias("moves")
        )
        initial_states = _prefix_scan_states(
            block_transitions,
            key_column,
            max_events_per_key // block_rows + 2,
            block_rows,
        )
        blocks = blocks.join(
            initial_states.select(
                key_column, col("_position").alias("_block"), "state"
            ),
            [key_column, "_block"],
        )

    running_states = aggregate(
        transitions,
        array("state"),
        lambda acc, transition: array_append(acc, transition[element_at(acc, -1)]),
    )
    states_before = F.slice(running_states, 1, size("_events")).alias("state")
    return blocks.select(
        key_column, inline(arrays_zip("_events", states_before))
    ).select(key_column, "_events.*", "state")

"""Batch find-or-create for parents and children, equivalent to processing the requests sequentially."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, when

from kinroll.functions.text import empty_to_null, is_empty, name_key
from kinroll.model import CHILDREN, PARENTS
from kinroll.operators.constraints import (
    filter_accepted,
    build_column_rules,
    with_foreign_key_check,
    with_rejection_reasons,
)
from kinroll.operators.derive import prepare_inserts
from kinroll.operators.graphs import resolve_claims_in_order
from kinroll.operators.joins import lookup_join
from kinroll.operators.keys import assign_ids, first_per_key, lowest_id_per_key
from kinroll.session import materialize

CONTACT_MATCH_COLUMNS = ("phone_number", "email")

# Age is part of the natural key, so the same name with a different age is a different child.
CHILD_KEY = ("parent_id", "name_key", "age")


class FindOrCreateResult(NamedTuple):
    """The ``requests`` with their resolved id and ``outcome``, and the ``created`` rows in the table's schema."""

    requests: DataFrame
    created: DataFrame
    highest_id: int

    @property
    def rejected(self) -> DataFrame:
        """The unmatched requests that failed validation, with their ``reasons``."""
        return self.requests.filter(col("outcome") == "rejected").drop("outcome")


def with_name_key(children: DataFrame) -> DataFrame:
    return children.withColumn("name_key", name_key(col("full_name")))


def match_by_contact(requests: DataFrame, parents: DataFrame) -> DataFrame:
    """Add the lowest ``parent_id`` matching each request's phone or email, and the match type as ``matched_by``.

    Uses two equi-joins, because a single join on "phone or email" would compare every pair of rows.
    """
    matched = _with_min_id_by_contact(requests, parents, col("parent_id"))
    id_by_phone = col("_by_phone_number")
    id_by_email = col("_by_email")
    parent_id = least(id_by_phone, id_by_email)
    matched_by = (
        when(id_by_phone == id_by_email, "both")
        .when(id_by_phone == parent_id, "phone")
        .when(id_by_email == parent_id, "email")
        .otherwise("none")
    )
    return matched.select(
        *requests.columns, parent_id.alias("parent_id"), matched_by.alias("matched_by")
    )


def _with_min_id_by_contact(
    requests: DataFrame, parents: DataFrame, id_expr: Column
) -> DataFrame:
    for contact in CONTACT_MATCH_COLUMNS:
        min_ids = (
            parents.filter(~is_empty(col(contact)))
            .groupBy(contact)
            .agg(F.min(id_expr).alias(f"_by_{contact}"))
        )
        requests = lookup_join(requests, min_ids, [contact])
    return requests


def find_or_create_parents(
    requests: DataFrame, parents: DataFrame, highest_id: int, run_time: datetime
) -> FindOrCreateResult:
    """Resolve requests (``full_name``, ``phone_number``, ``email``, ``gender``) in ``request_id`` order.

    A matched parent is not updated with the request's other contact, so matching is not transitive: a valid
    request creates a parent if and only if no stored or previously created parent has either of its contacts.
    """
    detail_columns = ["full_name", "gender", *CONTACT_MATCH_COLUMNS]
    no_contact = is_empty(col("phone_number")) & is_empty(col("email"))
    matched = match_by_contact(requests.fillna({"gender": "Male"}), parents).drop(
        "matched_by"
    )
    validated = materialize(
        with_rejection_reasons(
            matched,
            {**build_column_rules(PARENTS, detail_columns), "no_contact": no_contact},
        )
    )

    candidates = (
        filter_accepted(validated)
        .filter(col("parent_id").isNull())
        .select("request_id", *detail_columns)
    )
    claims = candidates.withColumns(
        {contact: empty_to_null(col(contact)) for contact in CONTACT_MATCH_COLUMNS}
    )
    granted_claims = resolve_claims_in_order(
        claims, "request_id", CONTACT_MATCH_COLUMNS
    )
    new_parents = assign_ids(
        candidates.join(granted_claims, "request_id", "left_semi"),
        "parent_id",
        ["request_id"],
        highest_id,
    )

    linked = _with_min_id_by_contact(
        validated, new_parents.rows, struct("parent_id", "request_id")
    )
    linked = linked.select(
        *validated.columns, least("_by_phone_number", "_by_email").alias("_creator")
    )
    created = prepare_inserts(new_parents.rows, PARENTS, run_time)
    return FindOrCreateResult(
        _with_outcome(linked, "parent_id", "request_id"),
        created,
        new_parents.highest_id,
    )


def find_or_create_children(
    requests: DataFrame,
    children: DataFrame,
    parents: DataFrame,
    highest_id: int,
    run_time: datetime,
) -> FindOrCreateResult:
    """Resolve requests (``parent_id``, ``full_name``, ``age``, ``gender``) in ``line_id`` order.

    Children are matched on parent, age and case-insensitive name. Values are not trimmed, and nulls never match.
    """
    detail_columns = ["parent_id", "full_name", "age", "gender"]
    stored_ids = lowest_id_per_key(with_name_key(children), CHILD_KEY, "child_id")
    matched = lookup_join(
        with_name_key(requests.select("line_id", *detail_columns)),
        stored_ids,
        CHILD_KEY,
    )
    rules = {
        **build_column_rules(CHILDREN, detail_columns),
        "no_age": col("age").isNull(),
    }
    validated = materialize(
        with_foreign_key_check(matched, rules, parents.select("parent_id"))
    )

    candidates = filter_accepted(validated).filter(col("child_id").isNull())
    new_children = assign_ids(
        first_per_key(candidates, CHILD_KEY, ["line_id"]),
        "child_id",
        ["line_id"],
        highest_id,
    )

    creators_by_key = new_children.rows.select(
        *CHILD_KEY, struct("child_id", "line_id").alias("_creator")
    )
    linked = lookup_join(validated, creators_by_key, CHILD_KEY).drop("name_key")
    created = prepare_inserts(new_children.rows, CHILDREN, run_time)
    return FindOrCreateResult(
        _with_outcome(linked, "child_id", "line_id"), created, new_children.highest_id
    )


def _with_outcome(requests: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Resolve each request's id and ``outcome`` from its stored match, falling back to its ``_creator``.

    ``_creator`` identifies the request that created a matching row. Earlier requests cannot match that row.
    """
    creator = col("_creator")
    resolved_id = coalesce(
        id_column, when(creator[order_column] <= col(order_column), creator[id_column])
    )
    outcome = when(resolved_id.isNull(), "rejected").when(
        creator[order_column] == col(order_column), "created"
    )
    return requests.withColumns(
        {id_column: resolved_id, "outcome": outcome.otherwise("found")}
    ).drop("_creator")

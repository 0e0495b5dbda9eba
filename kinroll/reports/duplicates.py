"""Detect likely duplicate child and family records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from kinroll.functions.text import name_key, strip
from kinroll.operators.graphs import connected_components
from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import alias_columns
from kinroll.reports.common import filter_present, join_child_details
from kinroll.session import materialize


def _add_normalized_name(children: DataFrame) -> DataFrame:
    normalized_name = name_key(strip("full_name")).alias("name")
    return children.filter(col("age").isNotNull()).select(
        "child_id", "parent_id", "age", "full_name", normalized_name
    )


def find_consecutive_age_duplicates(
    children: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Group records with the same parent and name and equal or consecutive ages, choosing the lowest ID to keep.

    Records are first aggregated to one row per age, so each window partition holds only a name's distinct ages.
    """
    normalized = _add_normalized_name(children)
    key_columns = ["parent_id", "name", "age"]
    age_counts = normalized.groupBy(*key_columns).agg(
        *alias_columns(copies=count("*"), lowest_id=F.min("child_id"))
    )
    # Gaps and islands: age minus row number is constant within a run of consecutive ages.
    run_id = col("age").cast("long") - row_number().over(
        Window.partitionBy("parent_id", "name").orderBy("age")
    )
    run_window = Window.partitionBy("parent_id", "name", "run")
    run_stats = alias_columns(
        kept_child_id=F.min("lowest_id").over(run_window),
        records=F.sum("copies").over(run_window),
        latest_age=F.max("age").over(run_window),
    )
    duplicate_groups = (
        age_counts.withColumn("run", run_id)
        .select(*key_columns, *run_stats)
        .filter(col("records") > 1)
    )
    output_columns = ["child_id", "parent_id", "kept_child_id", "records", "latest_age"]
    duplicates = materialize(
        lookup_join(normalized, duplicate_groups, key_columns, "inner").select(
            *output_columns
        )
    )

    distinct_visits = count_distinct("service_name", "attendance_date").alias(
        "merged_visits"
    )
    visit_counts = (
        join_child_details(filter_present(attendance), duplicates, "kept_child_id")
        .groupBy("kept_child_id")
        .agg(distinct_visits)
    )
    return (
        lookup_join(duplicates, visit_counts, ["kept_child_id"])
        .select(*output_columns, "merged_visits")
        .fillna(0, ["merged_visits"])
    )


def find_similar_names(children: DataFrame) -> DataFrame:
    """Find all pairs of children with the same parent and age whose normalized names have an edit distance of 1."""
    normalized = _add_normalized_name(children)
    blocking_keys = ["parent_id", "age"]
    candidate_blocks = (
        normalized.groupBy(*blocking_keys).count().filter(col("count") > 1)
    )
    candidates = materialize(
        lookup_join(
            normalized, candidate_blocks, blocking_keys, "left_semi"
        ).withColumn("tag", xxhash64("name"))
    )
    hash_pairs = _find_single_edit_pairs(
        candidates.select(*blocking_keys, "name", "tag").distinct(), blocking_keys
    )

    records = candidates.select(
        *blocking_keys, "tag", struct("child_id", "full_name", "name").alias("record")
    )
    other_records = records.withColumnsRenamed(
        {"tag": "other_tag", "record": "other_record"}
    )
    pairs = hash_pairs.join(records, [*blocking_keys, "tag"]).join(
        other_records, [*blocking_keys, "other_tag"]
    )
    min_record = least("record", "other_record")
    max_record = greatest("record", "other_record")
    return pairs.filter(levenshtein("record.name", "other_record.name", 1) == 1).select(
        *alias_columns(
            child_id=min_record["child_id"], other_child_id=max_record["child_id"]
        ),
        *blocking_keys,
        *alias_columns(
            full_name=min_record["full_name"], other_full_name=max_record["full_name"]
        ),
    )


def _find_single_edit_pairs(names: DataFrame, blocking_keys: list[str]) -> DataFrame:
    """Return the hashes (``tag``, ``other_tag``) of distinct names in the same block that are one edit apart.

    Single-character deletion variants avoid a pairwise comparison. Two names differ by one substitution if they
    match after deleting the same position, and by one insertion if deleting a character from the longer gives
    the shorter. An equi-join on the hashed variants therefore yields only true matches, barring hash collisions.
    """
    name, position = col("name"), col("position")
    deletion_variant = when(position == 0, name).otherwise(
        overlay(name, lit(""), position, 1)
    )
    variants = names.withColumn(
        "position", explode(sequence(lit(0), length(name)))
    ).select(
        *blocking_keys, "tag", "position", xxhash64(deletion_variant).alias("variant")
    )
    # Position 0 is the unmodified name, so each variant probes its own position (substitution) and 0 (insertion).
    probes = variants.filter(position > 0).withColumn(
        "position", explode(array(position, lit(0)))
    )
    # Spark's size estimate ignores the explode fan-out, so force a sort-merge join to prevent a broadcast.
    targets = variants.withColumnRenamed("tag", "other_tag").hint("merge")
    matches = probes.join(targets, ["variant", "position", *blocking_keys])
    return (
        matches.filter("position = 0 OR tag < other_tag")
        .select(*blocking_keys, "tag", "other_tag")
        .distinct()
    )


def cluster_parents_by_contact(parents: DataFrame) -> DataFrame:
    """Group parents into connected components based on shared phone numbers or emails.

    Parents who share a contact are linked only to the lowest ID among them, which keeps the edge count linear.
    """
    phone_fields = [
        ("phone", strip(name)) for name in ("phone_number", "secondary_phone_number")
    ]
    contact_fields = [*phone_fields, ("email", lower(strip("email")))]
    contacts = array(
        *(
            struct(*alias_columns(kind=lit(kind), value=value))
            for kind, value in contact_fields
        )
    )
    parent_contacts = parents.select("parent_id", inline(contacts)).filter(
        col("value") != ""
    )
    id_ranges = parent_contacts.groupBy("value", "kind").agg(
        *alias_columns(lowest=F.min("parent_id"), highest=F.max("parent_id"))
    )
    edges = lookup_join(
        parent_contacts,
        id_ranges.filter("lowest < highest"),
        ["value", "kind"],
        "inner",
    ).filter("parent_id > lowest")

    components = materialize(connected_components(edges.select("parent_id", "lowest")))
    component_stats = components.groupBy("component").agg(
        *alias_columns(group_id=F.min("node"), group_size=count("*"))
    )
    assignments = lookup_join(
        components, component_stats, ["component"]
    ).withColumnRenamed("node", "parent_id")
    return parents.join(assignments, "parent_id", "left").select(
        "parent_id",
        *alias_columns(
            group_id=coalesce("group_id", "parent_id"),
            group_size=coalesce("group_size", lit(1)),
        ),
    )

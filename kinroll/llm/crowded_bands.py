"""Split oversized MinHash LSH buckets of mostly dissimilar texts without losing any similar pair.

Texts that share a template or a long passage often collide in a band although few of them are similar, and
comparing all pairs would take quadratic time. Prefix filtering avoids this: with shingles ordered from rare to
common, two sets with similarity t share a shingle within the first 1 - t of each (Chaudhuri, Ganti and Kaushik,
ICDE 2006). No similar pair spans two connected components of texts linked by these prefix shingles, so each
component can have its own bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    row_number,
    when,
    xxhash64,
)

from kinroll.llm.batches import flat_map, slice_texts
from kinroll.llm.minhash import FLOAT_TOLERANCE, build_shingle_sets
from kinroll.operators.graphs import connected_components
from kinroll.operators.joins import lookup_join


def find_oversized_bands(candidates: DataFrame, max_texts: int) -> DataFrame:
    """Return each ``band`` with over ``max_texts`` candidates, excluding its largest core, which needs no comparisons."""
    group_sizes = (
        candidates.select("party", explode("bands").alias("band"))
        .groupBy("band", "party")
        .count()
    )
    num_outside_core = F.sum("count") - F.max(
        when(col("party.core"), col("count")).otherwise(0)
    )
    return (
        group_sizes.groupBy("band")
        .agg(num_outside_core.alias("loose"))
        .filter(col("loose") > max_texts)
        .select("band")
    )


def split_bands(
    candidates: DataFrame, oversized_bands: DataFrame, ngram_size: int, threshold: float
) -> DataFrame:
    """Return every ``node`` and ``band`` of ``candidates``, rehashing ``oversized_bands`` by connected component."""
    entries = candidates.select("node", explode("bands").alias("band"))
    oversized_entries, regular_entries = (
        lookup_join(entries, oversized_bands, ["band"], how)
        for how in ("left_semi", "left_anti")
    )
    texts = candidates.select("node", "text").join(
        oversized_entries.select("node").distinct(), "node"
    )
    clustered = oversized_entries.join(
        cluster_by_rare_shingles(texts, ngram_size, threshold), "node", "left"
    )
    return regular_entries.unionByName(
        clustered.select(
            "node", xxhash64("band", coalesce("component", "node")).alias("band")
        )
    )


def cluster_by_rare_shingles(
    texts: DataFrame, ngram_size: int, threshold: float
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a prefix shingle. Other nodes have no similar pairs."""

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_slice in slice_texts(batch["text"]):
            shingle_sets = build_shingle_sets(batch["text"][row_slice], ngram_size)
            nodes = batch["node"][row_slice].to_numpy()
            sizes = [len(shingle_set) for shingle_set in shingle_sets]
            yield np.repeat(nodes, sizes), np.repeat(sizes, sizes), np.concatenate(
                shingle_sets
            ).view(np.int64)

    shingles = flat_map(texts, explode_shingles, "node long, size long, shingle long")
    shared_shingles = lookup_join(
        shingles,
        shingles.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    # Rank by descending frequency so that dropping shingles unique to one text does not change the ranks.
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    prefix_shingles = shared_shingles.withColumn("share", rank / col("size")).filter(
        col("share") >= threshold - FLOAT_TOLERANCE
    )
    min_nodes = prefix_shingles.groupBy("shingle").agg(F.min("node").alias("lowest"))
    return connected_components(
        lookup_join(prefix_shingles, min_nodes, ["shingle"], "inner").select(
            "node", "lowest"
        )
    )

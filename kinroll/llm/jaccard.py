"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into one node with a count.
2. Nodes are shuffled by band hash. Nodes that share a band are candidates, and each is assigned a leader:
   the lowest node id in any of its bands.
3. Each candidate is verified against its leader. Jaccard distance is a metric, so by the triangle inequality
   all candidates within half the maximum distance of the leader are linked to each other. This clique, the
   core, needs no internal comparisons, regardless of its size.
4. Oversized buckets that are not explained by a single core are split without separating any linked pair,
   and leaders are reassigned.
5. Cores and the remaining candidates are partitioned into blocks of bounded size. Each candidate is replicated
   to the blocks it shares a band with, and one task verifies each block pair on the full n-gram sets.

Any two nodes are compared in at most one task, which emits only link counts and a spanning forest. As a result,
pairs are never materialized, no bucket is truncated, and task size is independent of group size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from kinroll.llm.batches import add_computed_columns, select_id_and_text, sanitize_text
from kinroll.llm.crowded_bands import find_oversized_bands, split_bands
from kinroll.llm.minhash import (
    FLOAT_TOLERANCE,
    choose_banding,
    build_shingle_sets,
    with_band_hashes,
)
from kinroll.operators.graphs import connected_components
from kinroll.operators.joins import broadcast_if_small, lookup_join
from kinroll.operators.keys import first_per_key
from kinroll.operators.reshape import alias_columns, union_by_name
from kinroll.session import materialize

# When sizing blocks, this many shingles count as one additional row.
_SHINGLES_PER_PLACE = 1000
_MATRIX_CELLS = 1 << 20

# Splitting a bucket shuffles about as much data as replicating each of its texts to this many blocks.
_OVERSIZED_BAND_BLOCKS = 8


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999999,
    max_hashes: int = 288,
    block_size: int = 768,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose ``n``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``class_id``, the lowest id in its connected component, and ``n_links``,
    the number of directly linked documents, including exact duplicates. Every link is verified. A pair exactly
    at the threshold is found with probability ``recall``, more similar pairs with higher probability, and exact
    duplicates always.

    If ``count_links`` is false, ``n_links`` is omitted and every node linked to its leader joins the core. Only
    candidates outside a core need pairwise comparison, and in an oversized bucket only those connected by rare
    shingles. ``block_size`` limits the number of texts per task and does not affect the result.

    Texts with no words are never linked. Rows with a null id are dropped. Rows with the same id are
    deduplicated, keeping the text with the lowest digest.
    """
    banding = choose_banding(threshold, recall, max_hashes)
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("digest", _text_digest())
    )
    signatures = materialize(
        first_per_key(
            with_band_hashes(texts, n, banding).drop("text"), ["doc_id"], ["digest"]
        )
    )
    nodes = first_per_key(
        signatures.filter("n_shingles > 0"),
        ["digest"],
        ["doc_id"],
        count("*").alias("copies"),
    )
    nodes = materialize(nodes.withColumnRenamed("doc_id", "node"))

    def assign_groups(node_bands: DataFrame) -> DataFrame:
        scored = _with_leader_similarity(
            _join_texts(materialize(_assign_band_leaders(node_bands, nodes)), texts), n
        )
        in_core = (
            col("similarity")
            >= ((1 + threshold) / 2 if count_links else threshold) - FLOAT_TOLERANCE
        )
        root = when(
            col("similarity") >= threshold - FLOAT_TOLERANCE, col("leader")
        ).otherwise(col("node"))
        return materialize(
            scored.withColumns(
                {"party": struct("leader", in_core.alias("core")), "root": root}
            )
        )

    candidates = assign_groups(nodes.select("node", explode("bands").alias("band")))
    oversized_bands = find_oversized_bands(
        candidates, _OVERSIZED_BAND_BLOCKS * block_size
    )
    if oversized_bands.count():
        candidates = assign_groups(
            materialize(
                split_bands(candidates, materialize(oversized_bands), n, threshold)
            )
        )
    members = materialize(_with_group_sizes(candidates.drop("text"), block_size))
    verified = materialize(
        _verify(_replicate_to_block_pairs(members, candidates), n, threshold)
    )

    partial_results = [
        nodes.select("node", "digest", (col("copies") - 1).alias("links")),
        members.filter("party.core").select(
            "node", expr("party_copies - copies").alias("links")
        ),
        verified.select("node", "links"),
        _label_components_by_min_id(
            members.select("node", "root")
            .union(verified.select("node", "root"))
            .filter("node != root")
        ),
    ]
    agg_exprs = alias_columns(
        digest=F.max("digest"),
        class_id=coalesce(F.min("class_id"), "node"),
        n_links=F.sum("links"),
    )
    result = lookup_join(
        signatures.select("doc_id", "digest"),
        union_by_name(partial_results).groupBy("node").agg(*agg_exprs),
        ["digest"],
    )
    result = result.select(
        "doc_id",
        *alias_columns(
            class_id=coalesce("class_id", "doc_id"), n_links=zeroifnull("n_links")
        ),
    )
    return result if count_links else result.drop("n_links")


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per class, the one whose ``doc_id`` is the ``class_id``, preserving all columns."""
    representatives = docs.join(
        classes.filter("doc_id = class_id").select("doc_id"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(_text_digest())
    )
    return (
        representatives.select(struct("*").alias("row"), row_number.alias("turn"))
        .filter("turn = 1")
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 224))


def _assign_band_leaders(node_bands: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a band, with their shared ``bands``, ``leader`` and whether each ``leads`` any band."""
    shared_bands = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("lowest"), count("*").alias("n"))
        .filter("n > 1")
    )
    agg_exprs = alias_columns(
        bands=collect_list("band"),
        leader=F.min("lowest"),
        leads=bool_or(expr("node = lowest")),
    )
    return (
        lookup_join(node_bands, shared_bands, ["band"], "inner")
        .groupBy("node")
        .agg(*agg_exprs)
        .join(nodes.drop("bands"), "node")
    )


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidates to their texts. A small set of candidate ids is broadcast to avoid shuffling the corpus."""
    candidate_texts = texts.selectExpr("doc_id AS node", "text").join(
        broadcast_if_small(candidates.select("node")), "node"
    )
    return materialize(
        candidate_texts.join(candidates, "node")
        .filter(_text_digest() == col("digest"))
        .dropDuplicates(["node"])
    )


def _with_leader_similarity(candidates: DataFrame, n: int) -> DataFrame:
    """Add each candidate's Jaccard ``similarity`` to its leader."""

    def compute_similarity(texts: pa.Array, leader_texts: pa.Array) -> tuple:
        pairs = zip(build_shingle_sets(texts, n), build_shingle_sets(leader_texts, n))
        sizes = np.array(
            [
                (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                for a, b in pairs
            ]
        )
        return (sizes[:, 0] / (sizes[:, 1] - sizes[:, 0]),)

    leaders = candidates.filter("leads").selectExpr(
        "node AS leader", "text AS leader_text"
    )
    paired = lookup_join(
        candidates.drop("digest", "leads"), leaders, ["leader"], "inner"
    )
    return add_computed_columns(
        paired, compute_similarity, "similarity double", "text", "leader_text"
    ).drop("leader_text")


def _with_group_sizes(members: DataFrame, block_size: int) -> DataFrame:
    """Add the document and block counts of each group (``party``): a leader's core or its non-core candidates."""
    weighted_size = count("*") + F.sum("n_shingles") / _SHINGLES_PER_PLACE
    agg_exprs = alias_columns(
        party_copies=F.sum("copies"), blocks=ceil(weighted_size / block_size)
    )
    return lookup_join(
        members, members.groupBy("party").agg(*agg_exprs), ["party"], "inner"
    )


def _replicate_to_block_pairs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replicate each candidate to every block pair (``meeting``) that needs it. A block may pair with itself."""
    member_bands = members.select(
        "node", "party", "blocks", explode("bands").alias("band")
    )
    band_groups = member_bands.selectExpr(
        "band", "party AS host", "blocks AS host_blocks"
    ).distinct()
    targets = lookup_join(member_bands, band_groups, ["band"], "inner").filter(
        "party != host OR NOT party.core"
    )
    replicas = targets.drop("band").repartition("node").distinct()
    replicas = replicas.join(
        candidates.select("node", "root", "copies", "text"), "node"
    )
    replicas = replicas.withColumn(
        "block", explode(sequence(lit(0), col("host_blocks") - 1))
    )
    source_block = struct("party", pmod(xxhash64("node"), "blocks").alias("block"))
    return replicas.withColumns(
        {"home": source_block, "away": struct(col("host").alias("party"), "block")}
    ).select(
        array_sort(array("home", "away")).alias("meeting"),
        expr("home <= away").alias("left"),
        expr("home >= away").alias("right"),
        "node",
        "root",
        "copies",
        "text",
    )


def _verify(visits: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return each linked ``node`` per block pair, with its ``links`` count and the lowest reachable node as ``root``.

    Roots are initialized from each candidate's link to its leader, so most block pairs of a group emit the same root.
    """

    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        nodes = block_pair["node"].to_numpy()
        copies = block_pair["copies"].to_numpy()
        left, right = (
            np.flatnonzero(block_pair[side].to_numpy()) for side in ("left", "right")
        )
        adjacency = np.zeros((len(nodes), len(nodes)), bool)
        if len(nodes) > 1 and len(left) and len(right):
            shingle_sets = build_shingle_sets(block_pair["text"].combine_chunks(), n)
            adjacency[np.ix_(left, right)] = (
                _compute_jaccard_similarities(shingle_sets, left, right)
                >= threshold - FLOAT_TOLERANCE
            )
        adjacency = (adjacency | adjacency.T) & ~np.eye(len(nodes), dtype=bool)
        roots = block_pair["root"].to_numpy()
        prev_roots = None
        while not np.array_equal(roots, prev_roots):
            roots, prev_roots = (
                np.where(adjacency, roots, roots[:, None]).min(axis=1),
                roots,
            )
        return pa.table(
            {"node": nodes, "links": adjacency @ copies, "root": roots}
        ).filter(adjacency.any(axis=1))

    return visits.groupBy("meeting").applyInArrow(
        verify_block_pair, "node long, links long, root long"
    )


def _compute_jaccard_similarities(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute Jaccard similarities between the ``left`` and ``right`` sets by multiplying incidence matrices."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_first = np.append(True, np.diff(shingles[order]) != 0)
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    chunk_width = _MATRIX_CELLS // len(shingle_sets)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(shingle_sets), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def _label_components_by_min_id(links: DataFrame) -> DataFrame:
    components = materialize(connected_components(links))
    min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return lookup_join(components, min_ids, ["component"]).drop("component")

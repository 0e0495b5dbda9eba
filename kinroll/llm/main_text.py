"""Main text extraction from web pages by per-host template detection.

Each page is tokenized into its words plus an opening and a closing token per block. A host's token streams are
concatenated, and a suffix array groups the substrings repeated across distinct pages. Blocks covered by these
repeats form the host's template. Of the remaining runs of unique blocks, the highest-scoring one is the article.

Hosts of any size are split into shards of bounded size. A substring that occurs on a given fraction of a host's
pages reaches that fraction in at least one shard (the SON algorithm: Savasere, Omiecinski and Navathe, 1995).
Each shard's suffix array therefore generates candidate repeats, and those that can still reach that fraction are
counted across the whole host. Their number does not grow with the host. All three steps share one shuffle of the pages.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from kinroll.llm.article import BlockCoverage, select_article_blocks
from kinroll.llm.batches import (
    add_computed_columns,
    ddl_to_arrow_schema,
    build_record_batch,
    sanitize_text,
)
from kinroll.llm.html_blocks import BLOCK_TYPE, Block, parse_blocks
from kinroll.llm.words import Ngrams, hash_ngrams, tokenize_whitespace
from kinroll.operators.joins import broadcast_if_small, lookup_join
from kinroll.operators.reshape import alias_columns
from kinroll.session import materialize

_REPEATS_SCHEMA = "host long, repeat long, pages long"


class TemplateRules(NamedTuple):
    """Settings for detecting a host's template.

    A block is repeated if most of its words fall in ``min_tokens``-token windows found on ``min_share`` of the pages.
    Articles quote and copy each other, so prose within an article must reach ``prose_share`` to count as template.
    If ``trust_markup`` is false, semantic tags and class names are ignored.
    """

    min_tokens: int = 5
    min_share: float = 0.05
    prose_share: float = 0.8
    trust_markup: bool = True


class _TokenStream(NamedTuple):
    """A shard's tokens, the page index of each token, and the position and block index of each word token."""

    tokens: np.ndarray
    pages: np.ndarray
    word_places: np.ndarray
    word_blocks: np.ndarray

    def windows(self, length: int) -> Ngrams:
        return hash_ngrams(self.tokens, self.pages, range(length))


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    shard_bytes: int = 1 << 20,
    max_shard_bytes: int = 1 << 24,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` is the article's blocks joined by blank lines, and is empty if the html is null or has no article.
    ``n_template`` counts the dropped blocks that repeat across the host. Non-repeated content, such as a host's
    only page or reader comments, is classified by its markup. Ties between runs go to the first one. A page
    whose url has no host is treated as its own host, and duplicate rows count as separate pages.

    Shards hold about ``shard_bytes`` of html, growing up to ``max_shard_bytes`` if needed to fit well over
    ``1 / min_share`` pages. As long as that many pages fit, sharding does not affect the result.
    """
    hostname = lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]+)", 1
        )
    )
    host_key = (
        when(hostname != "", xxhash64(hostname))
        .otherwise(xxhash64("page_id", "url", "html"))
        .alias("host")
    )
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html"),
        host_key,
    )
    host_bytes = F.sum(octet_length("html") + 100)
    n_pages = count("*")
    target_shards = least(
        ceil(host_bytes / shard_bytes), floor(n_pages * rules.min_share / 3)
    )
    host_stats = keyed_pages.groupBy("host").agg(
        *alias_columns(
            n_pages=n_pages,
            shards=greatest(target_shards, ceil(host_bytes / max_shard_bytes)),
        )
    )
    host_stats = broadcast_if_small(materialize(host_stats))

    sharded = lookup_join(keyed_pages, host_stats, ["host"]).withColumn(
        "shard", pmod(xxhash64("page_id", "url"), "shards")
    )
    parsed = add_computed_columns(
        sharded, _parse_pages, f"blocks array<{BLOCK_TYPE}>", "html"
    ).drop("html", "shards")
    shards = parsed.groupBy("host", "shard")

    def apply_per_shard(
        repeats: DataFrame, func: Callable[..., tuple], schema_ddl: str
    ) -> DataFrame:
        shard_ids = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
        schema = ddl_to_arrow_schema(schema_ddl)
        replicated = (
            lookup_join(repeats, host_stats, ["host"])
            .select(*repeats.columns, shard_ids)
            .groupBy("host", "shard")
        )

        def process_shard(shard: pa.Table, host_repeats: pa.Table) -> pa.Table:
            return pa.table(
                build_record_batch(func(shard, host_repeats, rules), schema)
            )

        return shards.cogroup(replicated).applyInArrow(process_shard, schema_ddl)

    shard_candidates = shards.applyInArrow(
        lambda shard: _find_shard_candidates(shard, rules), _REPEATS_SCHEMA
    )
    shard_counts = apply_per_shard(
        find_candidate_repeats(shard_candidates, host_stats, rules.min_share),
        _count_repeat_pages,
        _REPEATS_SCHEMA,
    )
    repeats = shard_counts.groupBy("host", "repeat").agg(F.sum("pages").alias("pages"))
    return apply_per_shard(
        repeats,
        _extract_shard_text,
        "page_id long, url string, text string, n_template long",
    )


def find_candidate_repeats(
    shard_candidates: DataFrame, host_stats: DataFrame, min_share: float
) -> DataFrame:
    """Return each ``host`` and ``repeat`` whose per-shard counts show it could reach ``min_share`` of the host's pages.

    Shards report repeats that reach half that fraction, so an unreported repeat is on at most one page of the shard
    or below that half. The reporting shards must account for the rest, which prunes repeats that are only locally frequent.
    """
    candidate_counts = lookup_join(
        shard_candidates.groupBy("host", "repeat").agg(F.sum("pages").alias("pages")),
        host_stats,
        ["host"],
    )
    return candidate_counts.filter(
        col("pages") + col("shards") >= min_share / 2 * col("n_pages")
    ).select("host", "repeat")


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using prefix doubling and re-sorting only tied suffixes."""
    size = len(tokens)
    suffix_array = np.argsort(tokens)
    ranks = np.full(size + 1, -1)
    keys = tokens[suffix_array]
    positions = np.arange(size)
    step = 1
    while len(positions):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffix_array[positions]] = np.maximum.accumulate(
            positions * is_group_start
        )
        positions = positions[~(is_group_start & np.roll(is_group_start, -1))]
        tied = suffix_array[positions]
        keys = ranks[tied] * (size + 1) + ranks[np.minimum(tied + step, size)]
        key_order = np.argsort(keys)
        suffix_array[positions], keys, step = tied[key_order], keys[key_order], 2 * step
    return suffix_array


def _parse_pages(html: pa.Array) -> tuple:
    return ([parse_blocks(page) for page in html.to_pylist()],)


def _build_token_stream(shard: pa.Table) -> _TokenStream:
    pages = shard["blocks"].combine_chunks()
    blocks = pages.flatten()
    words = tokenize_whitespace(blocks.field("text"))
    slots = blocks.field("slot").to_numpy().astype(np.uint64)
    block_indices = words.owners()
    block_offsets = words.bounds + 2 * np.arange(len(blocks) + 1)
    word_positions = np.arange(len(block_indices)) + 2 * block_indices + 1
    tokens = np.empty(block_offsets[-1], np.uint64)
    (
        tokens[block_offsets[:-1]],
        tokens[word_positions],
        tokens[block_offsets[1:] - 1],
    ) = (slots, words.hashes(), ~slots)
    return _TokenStream(
        tokens,
        np.repeat(pc.list_parent_indices(pages).to_numpy(), np.diff(block_offsets)),
        word_positions,
        block_indices,
    )


def _count_distinct_pages(
    group_ids: np.ndarray, pages: np.ndarray, n_groups: int
) -> np.ndarray:
    stride = pages.max(initial=0) + 1
    pair_keys = np.sort(group_ids.astype(np.int64) * stride + pages)
    return np.bincount(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0] // stride, minlength=n_groups
    )


def _find_shard_candidates(shard: pa.Table, rules: TemplateRules) -> pa.Table:
    """Return the hashes and page counts of the ``min_tokens``-token windows repeated on enough of the shard's pages."""
    stream = _build_token_stream(shard)
    windows = stream.windows(rules.min_tokens)
    window_by_position = np.full(len(stream.tokens), -1)
    window_by_position[windows.firsts] = np.arange(len(windows.firsts))
    window_order = window_by_position[build_suffix_array(stream.tokens)]
    windows = windows.take(window_order[window_order >= 0])
    # Suffixes with a long common prefix are adjacent, so each repeat is a contiguous range of the suffix array.
    is_group_start = np.diff(windows.hashes, prepend=~windows.hashes[:1]) != 0
    is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
    hashes = windows.hashes[is_group_start & is_repeated]
    page_counts = _count_distinct_pages(
        np.cumsum(is_group_start[is_repeated]) - 1,
        windows.owners[is_repeated],
        len(hashes),
    )
    host_keys = np.full(len(hashes), shard["host"][0].as_py())
    candidates = pa.table(
        {"host": host_keys, "repeat": hashes.view(np.int64), "pages": page_counts}
    )
    return candidates.filter(page_counts >= max(2, rules.min_share / 2 * len(shard)))


def _find_repeat_occurrences(
    windows: Ngrams, repeats: pa.Table
) -> tuple[Ngrams, np.ndarray]:
    """Return the windows found in ``repeats`` and the matching row index of each."""
    repeat_indices = pc.index_in(
        pa.array(windows.hashes.view(np.int64)), repeats["repeat"].combine_chunks()
    )
    repeat_indices = repeat_indices.fill_null(-1).to_numpy()
    return windows.take(repeat_indices >= 0), repeat_indices[repeat_indices >= 0]


def _count_repeat_pages(
    shard: pa.Table, repeats: pa.Table, rules: TemplateRules
) -> tuple:
    matches, repeat_indices = _find_repeat_occurrences(
        _build_token_stream(shard).windows(rules.min_tokens), repeats
    )
    return (
        repeats["host"].to_numpy(),
        repeats["repeat"].to_numpy(),
        _count_distinct_pages(repeat_indices, matches.owners, len(repeats)),
    )


def _extract_shard_text(
    shard: pa.Table, repeats: pa.Table, rules: TemplateRules
) -> tuple:
    stream = _build_token_stream(shard)
    n_pages = pc.max(shard["n_pages"]).as_py() or 0
    repeats = repeats.filter(
        pc.greater_equal(repeats["pages"], max(2, rules.min_share * n_pages))
    )
    matches, repeat_indices = _find_repeat_occurrences(
        stream.windows(rules.min_tokens), repeats
    )
    support, page_counts = (
        np.ones(len(stream.tokens)),
        repeats["pages"].to_numpy()[repeat_indices],
    )
    for offset in range(rules.min_tokens):
        support[matches.firsts + offset] = np.maximum(
            support[matches.firsts + offset], page_counts
        )
    support, word_counts = support[stream.word_places], np.bincount(stream.word_blocks)
    # Two or three pages may be versions of the same article, so rely on their markup in that case.
    thresholds = (
        2,
        max(2, rules.prose_share * n_pages),
        max(4, rules.prose_share * n_pages),
    )
    covered = [
        (
            np.bincount(stream.word_blocks, support >= threshold) > 0.6 * word_counts
        ).tolist()
        for threshold in thresholds
    ]
    coverage = list(map(BlockCoverage, word_counts.tolist(), *covered))

    pages = shard["blocks"].combine_chunks()
    blocks = list(
        map(
            Block,
            *(
                field.to_numpy(zero_copy_only=False).tolist()
                for field in pages.flatten().flatten()
            ),
        )
    )
    if not rules.trust_markup:
        blocks = [block._replace(article=0, furniture=False) for block in blocks]
    texts, n_template = [], []
    for start, stop in pairwise(
        [0, *np.cumsum(pc.list_value_length(pages).to_numpy()).tolist()]
    ):
        article_indices = [
            start + index
            for index in select_article_blocks(blocks[start:stop], coverage[start:stop])
        ]
        texts.append("\n\n".join(blocks[index].text for index in article_indices))
        n_template.append(
            sum(
                coverage[index].repeated
                for index in set(range(start, stop)).difference(article_indices)
            )
        )
    return (
        shard["page_id"].combine_chunks(),
        shard["url"].combine_chunks(),
        texts,
        n_template,
    )

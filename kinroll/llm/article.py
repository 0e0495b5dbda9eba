"""Main content extraction: select a page's article blocks, given which blocks repeat across its host."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

from kinroll.llm.html_blocks import Block

# Score multipliers for a run of blocks inside an <article> and for a run with a title, respectively.
_DECLARED, _TITLED = 3, 10

_DOMINANT_TEXT_SHARE = 0.8
_ARTICLE_WORDS = 50


class BlockCoverage(NamedTuple):
    """A block's word count (``words``) and how widely it repeats across the host's pages.

    A block is ``repeated`` if it appears on a significant share of the pages, ``general`` if it appears on nearly
    all of them, and ``established`` if it is general and appears on several pages.
    """

    words: int
    repeated: bool
    general: bool
    established: bool


def select_article_blocks(
    blocks: list[Block], coverage: list[BlockCoverage]
) -> list[int]:
    """Return the indexes of the blocks in the element containing the highest-scoring run, excluding boilerplate."""
    content_mask = _get_content_mask(blocks, coverage)
    readable_mask = [
        is_content and not block.linked
        for is_content, block in zip(content_mask, blocks)
    ]
    unique_mask = [
        is_readable and not stats.repeated
        for is_readable, stats in zip(readable_mask, coverage)
    ]
    main_run = _find_main_run(blocks, coverage, readable_mask, unique_mask)
    if not main_run:
        return []
    if blocks[main_run[0]].article:
        candidates = [index for index in main_run if content_mask[index]]
        boilerplate = {index for index in candidates if coverage[index].established}
    else:
        candidates = [
            index
            for index in _expand_run_to_article(blocks, coverage, main_run, unique_mask)
            if readable_mask[index]
        ]
        boilerplate = {index for index in candidates if coverage[index].general}
    # If most of the article appears on nearly every page, it is duplicated content rather than boilerplate.
    if _words(coverage, boilerplate) > _DOMINANT_TEXT_SHARE * _words(
        coverage, candidates
    ):
        return candidates

    slots = {blocks[index].slot for index in candidates if unique_mask[index]} or {
        blocks[index].slot for index in main_run
    }
    boilerplate.update(
        i
        for i in candidates
        if coverage[i].repeated and not (blocks[i].prose or blocks[i].slot in slots)
    )
    return [index for index in candidates if index not in boilerplate]


def _words(coverage: list[BlockCoverage], indexes: Iterable[int]) -> int:
    return sum(coverage[index].words for index in indexes)


def _get_content_mask(blocks: list[Block], coverage: list[BlockCoverage]) -> list[bool]:
    """Flag the blocks not excluded by markup. Layout elements holding nearly all unique text are treated as wrappers."""
    unique_indexes = [
        i
        for i, block in enumerate(blocks)
        if not (block.furniture or block.linked or coverage[i].repeated)
    ]
    layout_words = _words(
        coverage, (i for i in unique_indexes if blocks[i].layout and blocks[i].prose)
    )
    is_wrapper = layout_words > max(
        _DOMINANT_TEXT_SHARE * _words(coverage, unique_indexes), _ARTICLE_WORDS
    )
    exclude_layout = not is_wrapper or any(block.article for block in blocks)
    return [
        not (block.furniture or (block.layout and exclude_layout)) for block in blocks
    ]


def _find_main_run(
    blocks: list[Block],
    coverage: list[BlockCoverage],
    readable_mask: list[bool],
    unique_mask: list[bool],
) -> list[int]:
    """Return the highest-scoring run among the declared articles and the runs of consecutive unique blocks."""

    def find_runs(mask: list[bool]) -> list[list[int]]:
        grouped = groupby(
            range(len(blocks)), lambda index: (mask[index], blocks[index].article)
        )
        return [list(run) for (is_usable, _), run in grouped if is_usable]

    def score_run(run: list[int]) -> int:
        readable_indexes = [index for index in run if readable_mask[index]]
        has_title = len(readable_indexes) > 1 and any(
            blocks[index].title for index in readable_indexes
        )
        return (
            _words(coverage, readable_indexes)
            * (_DECLARED if blocks[run[0]].article else 1)
            * (_TITLED if has_title else 1)
        )

    # A duplicate page has no unique article, so repeated runs that start with a title are also candidates.
    prose_runs = find_runs(
        [
            is_readable and block.prose and not stats.general
            for is_readable, block, stats in zip(readable_mask, blocks, coverage)
        ]
    )
    titled_runs = [
        run for run in prose_runs if blocks[run[0]].title and coverage[run[0]].repeated
    ]
    heuristic_runs = (
        (find_runs(unique_mask) + titled_runs) or prose_runs or find_runs(readable_mask)
    )
    return max(
        find_runs([block.article > 0 for block in blocks]) + heuristic_runs,
        key=score_run,
        default=[],
    )


def _expand_run_to_article(
    blocks: list[Block],
    coverage: list[BlockCoverage],
    run: list[int],
    unique_mask: list[bool],
) -> list[int]:
    """Expand a run to the element enclosing its title and body, plus unique titles and unique prose in the body's slot.

    The body is the sibling group with the most words: paragraphs share a parent, while each comment has its own.
    """
    word_counts, parent_id = Counter(), 0
    for index in run:
        parent_id += blocks[index].shared < blocks[index].depth - 1
        word_counts[parent_id, blocks[index].slot] += coverage[index].words
    _, body_slot = max(word_counts, key=word_counts.get)
    first = next(
        index for index in run if blocks[index].title or blocks[index].slot == body_slot
    )
    last = max(index for index in run if blocks[index].slot == body_slot)

    single_block_depth = blocks[first].depth - blocks[first].prose
    depth = min(
        (block.shared for block in blocks[first + 1 : last + 1]),
        default=single_block_depth,
    )
    while first > 0 and blocks[first].shared >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared >= depth:
        last += 1
    return [
        index
        for index, block in enumerate(blocks)
        if first <= index <= last
        or (
            unique_mask[index]
            and (block.title or (block.prose and block.slot == body_slot))
        )
    ]

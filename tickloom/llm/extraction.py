"""Extract the main text of web pages using per-host wrapper induction.

Each page is reduced to its markup structure and the lengths and checksums of its text nodes. A host's pages are aligned
into one wrapper in salted groups that are merged hierarchically, so no single task processes all of a large host. The
wrapper captures cross-page statistics: which text slots are constant, which are mostly links, and which hold long,
variable text. Each page is then aligned with its host's wrapper to extract the text in the content slots.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    octet_length,
    pandas_udf,
    pmod,
    xxhash64,
)

from tickloom.llm.columns import text_or_empty
from tickloom.llm.markup import FLOW_TAGS, HEADING_TAGS, read_page
from tickloom.llm.url_templates import url_host
from tickloom.llm.workspace import broadcast_if_small, workspace
from tickloom.llm.wrappers import (
    GROUP,
    TEXT,
    Node,
    align,
    from_json,
    to_json,
    prune_rare_nodes,
)
from tickloom.session import register_module_by_value
from tickloom.sources.folders import checkpoint_to_shared_folder

register_module_by_value(__name__)

_MERGE_FAN_IN = 64
# A node seen only once on a host adds no information beyond its own page, so it is pruned from the final wrapper.
_MIN_SHARED_COUNT = 2
# Minimum number of identical occurrences, including the current page, for a text to count as part of the template.
_MIN_CONSTANT_COUNT = 6
_CONSTANT_WEIGHT = 0.05
_MENU_LINK_DENSITY_THRESHOLD = 0.8
# Decay factor for each container between a text and an article candidate, followed by the candidate score multipliers.
_NESTED_WEIGHT = 0.6
_TAG_BONUS = {"article": 4, "main": 2}
_HEADLINE_BONUS = 2


def infer_wrappers(pages: DataFrame, group_pages: int = 500) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host`` from all its pages. Pages that parse identically are deduplicated."""

    @pandas_udf("string")
    def parse_pages(markups: pd.Series) -> pd.Series:
        return markups.map(lambda markup: to_json(read_page(markup)))

    @pandas_udf("string")
    def prune_wrappers(wrapper_jsons: pd.Series) -> pd.Series:
        return wrapper_jsons.map(
            lambda wrapper: to_json(
                prune_rare_nodes(from_json(wrapper), _MIN_SHARED_COUNT)
            )
        )

    n_groups = max(math.ceil(pages.count() / group_pages), 1)
    wrappers = (
        pages.select(
            url_host(text_or_empty("url")).alias("host"),
            parse_pages(text_or_empty("html")).alias("wrapper"),
        )
        .distinct()
        .select(
            "host", pmod(xxhash64("wrapper"), lit(n_groups)).alias("group"), "wrapper"
        )
    )
    while True:
        sorted_wrappers = wrappers.repartition("host", "group").sortWithinPartitions(
            "host", "group", "wrapper"
        )
        wrappers = sorted_wrappers.mapInPandas(_align_groups, sorted_wrappers.schema)
        if n_groups == 1:
            break
        wrappers = wrappers.withColumn("group", floor(col("group") / _MERGE_FAN_IN))
        n_groups = math.ceil(n_groups / _MERGE_FAN_IN)
    with workspace(pages.sparkSession):
        return checkpoint_to_shared_folder(
            wrappers.select("host", prune_wrappers("wrapper").alias("wrapper"))
        )


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. ``wrappers`` is the output of ``infer_wrappers`` and is inferred from ``pages`` by default. A page
    whose host has no wrapper is scored using only its own markup and text lengths.

    Null, empty and textless pages yield an empty string. Malformed markup is parsed on a best-effort basis. Pages with
    a null URL are grouped under an empty host. Null and duplicate IDs are passed through.
    """

    @pandas_udf("string")
    def extract_main_texts(markups: pd.Series, wrapper_jsons: pd.Series) -> pd.Series:
        texts = pd.Series("", markups.index, object)
        for wrapper_json, host_markups in markups.groupby(wrapper_jsons):
            wrapper = from_json(wrapper_json) if wrapper_json else None
            texts[host_markups.index] = [
                main_text(markup, wrapper) for markup in host_markups
            ]
        return texts

    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    wrappers = broadcast_if_small(
        wrappers, octet_length("host") + octet_length("wrapper") + 50
    )
    pages_with_host = pages.select(
        "page_id", "url", "html", url_host(text_or_empty("url")).alias("host")
    )
    text = extract_main_texts(text_or_empty("html"), text_or_empty("wrapper"))
    return pages_with_host.join(wrappers, "host", "left").select(
        "page_id", "url", text.alias("text")
    )


def main_text(markup: str, wrapper: Node | None = None) -> str:
    """Extract the main text of a single page."""
    page = read_page(markup)
    page = align(wrapper, page) if wrapper else page
    region = _score_node(page).region
    if region is None:
        return ""
    slots = list(_iter_content_slots(region, region is not page, region.repeated))
    selected_slots = [
        slot for slot, repeated in slots if repeated or not _is_constant(slot)
    ]
    # If most of the article is constant, the host is serving duplicates of one article rather than template text.
    if 2 * _count_page_chars(selected_slots) < _count_page_chars(
        slot for slot, _ in slots
    ):
        selected_slots = [slot for slot, _ in slots]
    return "\n".join(
        text
        for _, text in sorted(block for slot in selected_slots for block in slot.texts)
    )


def _align_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    groups = groupby(rows, lambda row: (row.host, row.group))
    aligned = (
        (*key, _merge_wrappers(row.wrapper for row in group_rows))
        for key, group_rows in groups
    )
    for batch in batched(aligned, 1000):
        yield pd.DataFrame(batch, columns=["host", "group", "wrapper"])


def _merge_wrappers(wrapper_jsons: Iterable[str]) -> str:
    return to_json(reduce(align, map(from_json, wrapper_jsons)))


class _NodeScore(NamedTuple):
    """A node's depth-weighted text length, its headline flag, and the score and node of its best article candidate."""

    prose: float = 0.0
    headline: bool = False
    score: float = 0.0
    region: Node | None = None


def _score_node(node: Node) -> _NodeScore:
    if node.tag == TEXT:
        return _NodeScore(
            max(node.chars - node.link_chars, 1)
            * (_CONSTANT_WEIGHT if _is_constant(node) else 1)
        )
    weighted_chars = 0.0
    has_headline = node.tag == "h1"
    best = _NodeScore()
    for child in node.children:
        if not _is_boilerplate(child):
            child_score = _score_node(child)
            is_flow = child.tag in FLOW_TAGS or child.tag in (TEXT, GROUP)
            weighted_chars += child_score.prose * (1 if is_flow else _NESTED_WEIGHT)
            has_headline = has_headline or is_flow and child_score.headline
            best = child_score if child_score.score > best.score else best
    if node.in_page and node.tag not in FLOW_TAGS and node.tag != GROUP:
        bonus = (1 if node.repeated else _TAG_BONUS.get(node.tag, 1)) * (
            _HEADLINE_BONUS if has_headline else 1
        )
        score = bonus * weighted_chars / node.seen
        if score > best.score or node.tag == "article" and best.region:
            best = _NodeScore(score=max(score, best.score), region=node)
    return _NodeScore(weighted_chars, has_headline, best.score, best.region)


def _iter_content_slots(
    node: Node, in_article: bool, repeated: bool
) -> Iterator[tuple[Node, bool]]:
    """Yield each text slot under ``node`` and whether it is part of a repeated structure.

    Boilerplate, menus and user comments are skipped.
    """
    for child in node.children:
        if child.tag == TEXT:
            yield child, repeated or child.repeated
        elif (
            not child.in_page
            or in_article
            and child.tag == "article"
            or _is_menu(child)
        ):
            continue
        elif not _is_boilerplate(child):
            yield from _iter_content_slots(
                child, in_article, repeated or child.repeated
            )
        elif in_article and "header" in child.label:
            headings = (
                heading
                for heading in _iter_subtree(child)
                if heading.tag in HEADING_TAGS
            )
            yield from (
                slot
                for heading in headings
                for slot in _iter_content_slots(heading, in_article, repeated)
            )


def _is_boilerplate(node: Node) -> bool:
    """Return whether a node is marked as boilerplate and does not wrap the article (as a page-wide form would)."""
    if not node.furniture or node.tag not in (
        "div",
        "form",
        "section",
        "main",
        "article",
    ):
        return node.furniture
    tags = {subnode.tag for subnode in _iter_subtree(node)}
    return not ("main" in tags or {"h1", "p"} <= tags and "header" not in node.label)


def _is_menu(node: Node) -> bool:
    if node.tag not in ("ul", "ol", "div", "section"):
        return False
    nodes = list(_iter_subtree(node))
    return sum(n.link_chars for n in nodes) > _MENU_LINK_DENSITY_THRESHOLD * sum(
        n.chars for n in nodes
    )


def _is_constant(slot: Node) -> bool:
    return slot.constant is not None and slot.seen >= _MIN_CONSTANT_COUNT


def _iter_subtree(node: Node) -> Iterator[Node]:
    stack = [node]
    while stack:
        yield (node := stack.pop())
        stack.extend(node.children)


def _count_page_chars(slots: Iterable[Node]) -> int:
    return sum(len(text) for slot in slots for _, text in slot.texts)

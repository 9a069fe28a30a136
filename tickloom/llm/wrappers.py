"""Wrappers: union-free regular expressions over a site's pages (Crescenzi, Mecca and Merialdo, 2001).

Each page starts as a wrapper that matches only itself. Aligning two wrappers resolves their mismatches: differing texts
become a slot, parts that occur a different number of times become a repeated group, and parts present on only one side
become optional. Wrappers are trees, so groups never cross element boundaries.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby
from operator import attrgetter

from tickloom.session import register_module_by_value

register_module_by_value(__name__)

TEXT, GROUP = "#text", "#group"
# Allowed numbers of distinct elements in a repeated group.
_GROUP_SIZES = (2, 3, 4)


@dataclass(eq=False)
class Node:
    """An element, sibling group or text node. Nodes align if they have the same ``label``.

    ``seen`` is the occurrence count, and ``chars`` and ``link_chars`` are cumulative text lengths. A text node that
    never varies stores its checksum in ``constant``; all others are slots. While a page is being processed, the nodes
    it matches have ``in_page`` set and hold its ``texts`` as (index in page, text) pairs.
    """

    tag: str
    label: str
    furniture: bool = False
    seen: int = 1
    repeated: bool = False
    optional: bool = False
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    children: list["Node"] = field(default_factory=list)
    in_page: bool = False
    texts: list[tuple[int, str]] = field(default_factory=list)

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        formats = {
            TEXT: "SLOT" if self.constant is None else "TEXT",
            GROUP: f"({inner})",
        }
        return (
            formats.get(self.tag, f"{self.tag}({inner})")
            + ("", "?", "+", "*")[2 * self.repeated + self.optional]
        )


def to_json(wrapper: Node) -> str:
    """Serialise a wrapper to JSON, excluding page text."""

    def encode_node(node: Node) -> list:
        fields = (
            node.tag,
            node.label,
            node.furniture,
            node.seen,
            node.repeated,
            node.optional,
        )
        return [
            *fields,
            node.chars,
            node.link_chars,
            node.constant,
            [encode_node(child) for child in node.children],
        ]

    return json.dumps(encode_node(wrapper), separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialise a wrapper from the output of ``to_json``."""

    def decode_node(fields: list) -> Node:
        return Node(*fields[:-1], [decode_node(child) for child in fields[-1]])

    return decode_node(json.loads(text))


def align(one: Node, other: Node) -> Node:
    """Return a wrapper that matches everything either input matches. The inputs are not mutated."""
    return Node(
        one.tag,
        one.label,
        one.furniture,
        one.seen + other.seen,
        one.repeated or other.repeated,
        one.optional or other.optional,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.constant if one.constant == other.constant else None,
        (
            _align_siblings(one.children, other.children)
            if one.children or other.children
            else []
        ),
        one.in_page or other.in_page,
        one.texts + other.texts,
    )


def prune_rare_nodes(node: Node, min_count: float) -> Node:
    """Return a copy of the wrapper without optional nodes that occur fewer than ``min_count`` times."""
    retained_children = (
        child
        for child in node.children
        if child.seen >= min_count or not child.optional
    )
    return replace(
        node,
        children=[prune_rare_nodes(child, min_count) for child in retained_children],
    )


def _align_siblings(left_nodes: list[Node], right_nodes: list[Node]) -> list[Node]:
    if _get_labels(left_nodes) == _get_labels(right_nodes):
        return list(map(align, left_nodes, right_nodes))
    left = _group_label_runs(left_nodes)
    right = _group_label_runs(right_nodes)
    if units := {*_find_repeating_units(left), *_find_repeating_units(right)}:
        left = _group_label_runs(_group_repeating_units(left, units))
        right = _group_label_runs(_group_repeating_units(right, units))
    aligned = []
    for left_run, right_run in _match_reordered_optionals(
        _pair_runs_by_lcs(left, right)
    ):
        if len(left_run) == len(right_run):
            aligned.extend(map(align, left_run, right_run))
        else:
            node = _merge_nodes(left_run + right_run)
            repeated = node.repeated or max(len(left_run), len(right_run)) > 1
            optional = node.optional or not (left_run and right_run)
            aligned.append(replace(node, repeated=repeated, optional=optional))
    return aligned


def _get_labels(nodes: Sequence[Node]) -> list[str]:
    return [node.label for node in nodes]


def _group_label_runs(nodes: list[Node]) -> list[list[Node]]:
    return [list(run) for _, run in groupby(nodes, attrgetter("label"))]


def _merge_nodes(nodes: list[Node]) -> Node:
    middle = len(nodes) // 2
    return (
        align(_merge_nodes(nodes[:middle]), _merge_nodes(nodes[middle:]))
        if middle
        else nodes[0]
    )


def _find_repeating_units(runs: list[list[Node]]) -> Iterator[tuple[str, ...]]:
    """Yield the label sequences in ``runs`` that already form a group or occur twice in a row."""
    labels = tuple(run[0].label for run in runs)
    for start, run in enumerate(runs):
        if run[0].tag == GROUP:
            yield tuple(run[0].label.split(" "))
        for size in _GROUP_SIZES:
            unit = labels[start : start + size]
            if unit == labels[start + size : start + 2 * size] and not any(
                " " in label for label in unit
            ):
                if len(set(unit)) == size:
                    yield unit


def _group_repeating_units(
    runs: list[list[Node]], units: set[tuple[str, ...]]
) -> list[Node]:
    """Flatten ``runs``, wrapping each occurrence of a repeating unit in a group node."""
    labels, nodes, start = tuple(run[0].label for run in runs), [], 0
    while start < len(runs):
        unit = next(
            (
                unit
                for size in _GROUP_SIZES
                if (unit := labels[start : start + size]) in units
            ),
            (),
        )
        members = [
            node for run in runs[start : start + max(len(unit), 1)] for node in run
        ]
        if unit:
            in_page = any(member.in_page for member in members)
            members = [
                Node(
                    GROUP,
                    " ".join(unit),
                    seen=members[0].seen,
                    children=members,
                    in_page=in_page,
                )
            ]
        nodes.extend(members)
        start += max(len(unit), 1)
    return nodes


def _match_reordered_optionals(
    pairs: Iterable[tuple[list[Node], list[Node]]],
) -> list[tuple[list[Node], list[Node]]]:
    """Match named optional nodes that appear at different positions on the two sides.

    Nodes from different templates are kept in first-seen order, which would otherwise split their occurrence counts.
    """
    merged_pairs, unmatched = [], {}
    for left_run, right_run in pairs:
        node = (left_run or right_run)[0]
        if not (left_run and right_run) and node.label != node.tag:
            index, candidate = unmatched.pop((node.label, not left_run), (None, None))
            if candidate and (candidate.optional or node.optional):
                merged_pairs[index] = (
                    merged_pairs[index][0] or left_run,
                    merged_pairs[index][1] or right_run,
                )
                continue
            unmatched[node.label, bool(left_run)] = len(merged_pairs), node
        merged_pairs.append((left_run, right_run))
    return merged_pairs


def _pair_runs_by_lcs(
    left: list[list[Node]], right: list[list[Node]]
) -> Iterator[tuple[list[Node], list[Node]]]:
    """Pair runs by a longest common subsequence (LCS) of their labels. Unmatched runs are paired with an empty run.

    The bit-parallel table is filled backwards, one integer per row, with a zero bit wherever the LCS length increases.
    """
    label_masks: dict[str, int] = {}
    for column, run in enumerate(reversed(right)):
        label_masks[run[0].label] = label_masks.get(run[0].label, 0) | 1 << column
    dp_rows = [(1 << len(right)) - 1]
    for run in reversed(left):
        match_mask = dp_rows[-1] & label_masks.get(run[0].label, 0)
        dp_rows.append(
            ((dp_rows[-1] + match_mask) | (dp_rows[-1] - match_mask)) & dp_rows[0]
        )
    left_remaining = len(left)
    right_remaining = len(right)
    while left_remaining or right_remaining:
        if (
            left_remaining
            and right_remaining
            and left[-left_remaining][0].label == right[-right_remaining][0].label
        ):
            yield left[-left_remaining], right[-right_remaining]
            left_remaining = left_remaining - 1
            right_remaining = right_remaining - 1
        elif right_remaining and dp_rows[left_remaining] >> (right_remaining - 1) & 1:
            yield [], right[-right_remaining]
            right_remaining -= 1
        else:
            yield left[-left_remaining], []
            left_remaining -= 1

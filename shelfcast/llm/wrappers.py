"""Wrapper induction: merge page trees aligned by simple tree matching (Yang, 1991).

Consecutive siblings with the same label, such as an article's paragraphs, collapse into one
repeated wrapper node. Each wrapper node is a slot for page nodes, identified by a hash of its path.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import xxhash

from shelfcast.llm.html_tree import Node

# Wrapper size limit. Nodes missing from the wrapper still get a slot from the labels on their path.
MAX_NODES = 500

# Template content sits at the ends of long sibling lists. This many siblings at each end are
# aligned individually, and those in between are grouped by label.
END_CHILDREN = 32

# A wrapper node is ``[label, children]``, which is JSON-serialisable.
Wrapper = list


class _MergedSiblings:
    """Sibling nodes with the same label merged into one, with their children merged recursively."""

    __slots__ = ("label", "nodes", "children")

    def __init__(self, nodes: list[Node]) -> None:
        self.label, self.nodes = nodes[0].label, nodes
        child_nodes = (child for node in nodes for child in node.children)
        runs = [[*run] for _, run in groupby(child_nodes, _run_key)]
        middle_by_label = {}
        for run in runs[END_CHILDREN:-END_CHILDREN]:
            middle_by_label.setdefault(run[0].label, []).extend(run)
        runs[END_CHILDREN:-END_CHILDREN] = middle_by_label.values()
        self.children = [*map(_MergedSiblings, runs)]


class _Outline:
    """Adapts a wrapper node to the tree interface so it can be aligned with another wrapper."""

    __slots__ = ("label", "children")

    def __init__(self, wrapper: Wrapper) -> None:
        self.label = wrapper[0]
        self.children = [*map(_Outline, wrapper[1])]


def _run_key(node: Node) -> object:
    # Unnamed containers are distinguished only by position, so each forms its own run.
    return node if node.label in ("div", "td", "section") else node.label


def outline(page: Node) -> Wrapper:
    """Build the wrapper for one page. Pages that differ only in text have identical wrappers."""

    def to_wrapper(tree: _MergedSiblings) -> Wrapper:
        return [tree.label, [*map(to_wrapper, tree.children)]]

    return to_wrapper(_MergedSiblings([page]))


def induce_wrapper(pages: Iterable[Node]) -> Wrapper:
    """Induce a common wrapper from the given pages."""
    return merge_wrappers(map(outline, pages))


def merge_wrappers(wrappers: Iterable[Wrapper]) -> Wrapper:
    """Merge wrappers sequentially, inserting unmatched nodes into the gaps in each alignment."""
    wrapper, node_budget = ["html", []], MAX_NODES

    def merge_into(target: Wrapper, tree: _Outline, alignment: list) -> None:
        nonlocal node_budget
        matches = {
            idx: (wrapper_idx, sub_alignment)
            for wrapper_idx, idx, sub_alignment in alignment
        }
        merged, n_consumed = [], 0
        for idx, child in enumerate(tree.children):
            if idx in matches:
                wrapper_idx, sub_alignment = matches[idx]
                merged += target[1][n_consumed : wrapper_idx + 1]
                n_consumed = wrapper_idx + 1
                merge_into(merged[-1], child, sub_alignment)
            elif node_budget:
                node_budget -= 1
                merged.append([child.label, []])
                merge_into(merged[-1], child, [])
        target[1] = merged + target[1][n_consumed:]

    for tree in map(_Outline, wrappers):
        merge_into(wrapper, tree, _match_trees(wrapper, tree)[1])
    return wrapper


def assign_slots(wrapper: Wrapper, page: Node) -> None:
    """Set each page node's ``slot`` from its alignment with the wrapper."""

    def assign(tree: _MergedSiblings, slot: int, alignment: list) -> None:
        for node in tree.nodes:
            node.slot = slot
        matches = {
            idx: (wrapper_idx, sub_alignment)
            for wrapper_idx, idx, sub_alignment in alignment
        }
        for idx, child in enumerate(tree.children):
            path_segment, sub_alignment = matches.get(idx, (child.label, []))
            assign(child, signed_hash(str(path_segment), slot), sub_alignment)

    tree = _MergedSiblings([page])
    assign(tree, 0, _match_trees(wrapper, tree)[1])


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a signed 64-bit hash that fits in a Spark long."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed % 2**64) - 2**63


def _match_trees(
    wrapper: Wrapper, tree: _MergedSiblings | _Outline
) -> tuple[int, list]:
    """Run simple tree matching on two nodes with the same label.

    Returns the maximum number of matched nodes and the alignment, which preserves order and
    ancestry, as a list of ``(wrapper child index, tree child index, subtree alignment)``.
    """
    # row[j] holds the score and linked list of matches for the wrapper children processed so far
    # against the tree's first j children.
    row = [(0, None)] * (len(tree.children) + 1)
    for i, wrapper_child in enumerate(wrapper[1]):
        prev_row, row = row, [(0, None)]
        for j, tree_child in enumerate(tree.children):
            best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            if wrapper_child[0] == tree_child.label:
                score, sub_alignment = _match_trees(wrapper_child, tree_child)
                if prev_row[j][0] + score > best[0]:
                    best = prev_row[j][0] + score, (
                        (i, j, sub_alignment),
                        prev_row[j][1],
                    )
            row.append(best)
    return 1 + row[-1][0], [*_iter_linked_list(row[-1][1])]


def _iter_linked_list(link: tuple | None) -> Iterator[tuple]:
    while link:
        pair, link = link
        yield pair

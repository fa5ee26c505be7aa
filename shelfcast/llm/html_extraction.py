"""Extract article text from web pages using per-host wrapper induction.

1. Align the distinct tree shapes of each host's pages and merge them into a wrapper.
2. Align every page with its host's wrapper to assign each text block to a slot. Counts across all
   pages then identify the constant blocks (the template) and the container that usually holds the
   non-template text.
3. Extract the non-template text inside that container as the page's article.

A host's pages are counted by partial aggregation and joined to its wrapper, never collected.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    join_aggregate,
    map_packed,
    pack_columns,
    checkpoint_and_cleanup,
    text_or_empty,
    unpack_columns,
)
from shelfcast.llm.html_tree import HEADING_TAGS, TEXT_TAG, Node, parse
from shelfcast.llm.url_filter import parse_host_and_path
from shelfcast.llm.wrappers import assign_slots, merge_wrappers, outline, signed_hash
from shelfcast.operators.broadcasts import broadcast_if_small

CONTAINER_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "form",
    "center",
    "table",
    "tbody",
    "tr",
    "td",
}

# A block is constant if this fraction of a host's distinct pages have it in the same slot.
CONSTANT_BLOCK_RATIO = 0.8
# Minimum number of pages needed to treat a constant block within article prose as template.
MIN_CONFIDENT_PAGES = 8
# The container search descends into a child that holds this fraction of the non-template text.
DOMINANT_RATIO = 2 / 3
# A host's shapes are merged by tree reduction, about this many per group.
MERGE_FAN_IN = 64


def extract_articles(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Replace the HTML column with the article ``text`` and its length in code points, ``n_chars``.

    The text has one line per block, in document order, with character references decoded and
    whitespace collapsed. An explicit ``<article>`` or ``<main>`` overrides the induced container.

    Null, empty and boilerplate-only pages produce empty text. Malformed HTML is parsed on a
    best-effort basis, and pages are never truncated. Rows without a usable URL count as one host.
    Duplicate pages count once, so a host with one distinct page has no template and extraction
    relies on the page structure alone. Existing ``text`` and ``n_chars`` columns are overwritten.
    Empty input returns an empty DataFrame.
    """
    host, _ = parse_host_and_path(text_or_empty(url_col))
    packed = pack_columns(pages, html_col, host=host, text=text_or_empty(html_col))
    html_df = packed.select("host", "text")

    wrappers = _induce_wrappers(html_df)
    profiles = html_df.join(broadcast_if_small(wrappers), "host").mapInArrow(
        _profile_pages, "host string, page long, container long, blocks array<long>"
    )
    layouts = checkpoint_and_cleanup(
        wrappers.join(
            _infer_host_layouts(checkpoint_and_cleanup(profiles.distinct())), "host"
        )
    )

    articles = map_packed(
        packed.join(broadcast_if_small(layouts), "host"),
        _extract_batches,
        "text string",
    )
    return unpack_columns(articles, "text", n_chars=F.length("text").cast("long"))


def _induce_wrappers(html_df: DataFrame) -> DataFrame:
    """Build one wrapper per host by merging the distinct tree shapes of its pages."""
    shapes = html_df.mapInArrow(_extract_outlines, "host string, wrapper string")
    shapes = checkpoint_and_cleanup(
        shapes.groupBy("host", "wrapper").agg(F.count("*").alias("n_pages"))
    )
    max_shapes = (
        shapes.groupBy("host").count().agg(F.zeroifnull(F.max("count"))).first()[0]
    )
    n_groups = 1
    while n_groups * MERGE_FAN_IN < max_shapes:
        n_groups *= MERGE_FAN_IN
    shapes = shapes.withColumn("group", F.pmod(F.xxhash64("wrapper"), n_groups))
    while n_groups:
        shapes = shapes.groupBy("host", "group").applyInArrow(
            _merge_group, "host string, wrapper string, n_pages long, group long"
        )
        n_groups //= MERGE_FAN_IN
    return checkpoint_and_cleanup(shapes.select("host", "wrapper"))


def _extract_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shapes = [
            json.dumps(outline(parse(page))) for page in batch["text"].to_pylist()
        ]
        yield pa.record_batch({"host": batch["host"], "wrapper": shapes})


def _merge_group(shapes: pa.Table) -> pa.Table:
    """Merge a group's shapes into one wrapper, most frequent first, and assign its next group."""
    shapes = shapes.sort_by(
        [("n_pages", "descending"), ("wrapper", "ascending")]
    ).to_pydict()
    return pa.table(
        {
            "host": shapes["host"][:1],
            "wrapper": [json.dumps(merge_wrappers(map(json.loads, shapes["wrapper"])))],
            "n_pages": [sum(shapes["n_pages"])],
            "group": [shapes["group"][0] // MERGE_FAN_IN],
        }
    )


def _parse_and_align(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[Node]]]:
    """Yield small batches with their parsed trees, each aligned to its host's wrapper."""
    load_wrapper = lru_cache(256)(json.loads)
    for batch in arrays.split_batches(batches):
        trees = [parse(page) for page in batch["text"].to_pylist()]
        for tree, wrapper in zip(trees, batch["wrapper"].to_pylist()):
            assign_slots(load_wrapper(wrapper), tree)
        yield batch, trees


def _block_hash(block: Node) -> int:
    return signed_hash(block.text, block.slot)


def _profile_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's block hashes, their combined hash and the slot of its densest container."""
    for batch, trees in _parse_and_align(batches):
        block_hashes = [sorted({*map(_block_hash, tree.blocks())}) for tree in trees]
        yield pa.record_batch(
            {
                "host": batch["host"],
                "page": pa.array(
                    [signed_hash(str(hashes)) for hashes in block_hashes], pa.int64()
                ),
                "container": pa.array(
                    [_find_densest_container(tree, set()).slot for tree in trees],
                    pa.int64(),
                ),
                "blocks": pa.array(block_hashes, pa.list_(pa.int64())),
            }
        )


def _infer_host_layouts(profiles: DataFrame) -> DataFrame:
    """Return each host's page count, constant blocks and common containers as JSON.

    A constant block appears on most pages, so the list is roughly bounded by the blocks per page.
    """
    page_counts = profiles.groupBy("host").agg(
        F.count_if(F.size("blocks") > 0).alias("n_pages")
    )

    def find_frequent_values(
        df: DataFrame, min_ratio: float, output_col: str
    ) -> DataFrame:
        counts = (
            df.toDF("host", "value")
            .groupBy("host", "value")
            .count()
            .filter("count > 1")
        )
        frequent = join_aggregate(counts, page_counts, "host").filter(
            f"count >= {min_ratio} * n_pages"
        )
        return frequent.groupBy("host").agg(F.collect_list("value").alias(output_col))

    constants = find_frequent_values(
        profiles.select("host", F.explode("blocks")), CONSTANT_BLOCK_RATIO, "constants"
    )
    containers = find_frequent_values(
        profiles.select("host", "container"), 0.5, "containers"
    )
    layout = F.to_json(F.struct("n_pages", "constants", "containers")).alias("layout")
    host_stats = page_counts.join(constants, "host", "left").join(
        containers, "host", "left"
    )
    return host_stats.select("host", layout)


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch, trees in _parse_and_align(batches):
        layouts = map(json.loads, batch["layout"].to_pylist())
        texts = [
            _extract_article_text(tree, **layout)
            for tree, layout in zip(trees, layouts)
        ]
        yield batch, [pa.array(texts, pa.string())]


def _extract_article_text(
    page: Node,
    n_pages: int,
    constants: Iterable[int] = (),
    containers: Iterable[int] = (),
) -> str:
    template = _find_template_blocks(page, set(constants), n_pages)
    if container := _find_semantic_container(page, template):
        blocks = container.blocks()
        if template and _is_duplicate_article(container, template):
            template = set()
        elif n_pages < MIN_CONFIDENT_PAGES:
            template -= set(_blocks_in(container, HEADING_TAGS | {"p"}))
    else:
        container = _find_common_container(
            page, containers, template
        ) or _find_densest_container(page, template)
        blocks = [block for block in container.blocks() if not _is_menu(block)]
    if blocks and not _titles(container):
        blocks = _find_preceding_title(page, blocks[0], template) + blocks

    # Keep a constant subheading such as "Ingredients" when it introduces non-template text.
    subheadings = set(_blocks_in(container, HEADING_TAGS - {"h1"}))
    content_headings = subheadings & {
        block for block, next_block in pairwise(blocks) if next_block not in template
    }
    return "\n".join(
        block.text
        for block in blocks
        if block not in template or block in content_headings
    )


def _is_duplicate_article(article: Node, template: set[Node]) -> bool:
    """Check whether the article's title (or first block) and most of its text are template."""
    lead_blocks = (_titles(article) or article.blocks())[:1]
    is_mostly_constant = 2 * _count_content_chars(
        article, template
    ) < _count_content_chars(article, set())
    return is_mostly_constant and template.issuperset(lead_blocks)


def _find_template_blocks(page: Node, constants: set[int], n_pages: int) -> set[Node]:
    """Return the page's blocks that belong to its host's template."""
    if not constants:
        return set()
    constant_blocks = {
        block for block in page.blocks() if _block_hash(block) in constants
    }
    n_varying = Counter(
        block.slot for block in page.blocks() if block not in constant_blocks
    )
    n_constant = Counter(block.slot for block in constant_blocks)

    def is_template(slot: int) -> bool:
        is_inline_boilerplate = (
            n_pages >= MIN_CONFIDENT_PAGES and n_constant[slot] <= n_varying[slot]
        )
        return not n_varying[slot] or is_inline_boilerplate

    return {block for block in constant_blocks if is_template(block.slot)}


def _count_content_chars(node: Node, template: set[Node]) -> int:
    return sum(
        len(block.text) - block.link_chars
        for block in node.walk()
        if block not in template
    )


def _find_semantic_container(page: Node, template: set[Node]) -> Node | None:
    """Return the largest article, or main if the article is absent or a small, untitled part."""

    def find_largest(mark: str, root: Node) -> Node | None:
        candidates = [node for node in root.walk() if mark in node.marks]
        return max(
            candidates,
            key=lambda node: _count_content_chars(node, template),
            default=None,
        )

    main = find_largest("main", page)
    article = find_largest("article", main or page)
    if (
        main
        and article
        and not _titles(article)
        and 2 * article.n_chars() < main.n_chars()
    ):
        return main
    return article or main


def _find_common_container(
    page: Node, slots: Iterable[int], template: set[Node]
) -> Node | None:
    candidates = (
        node for node in page.walk() if node.slot in slots and node is not page
    )
    container = next(
        (node for node in candidates if _count_content_chars(node, template)), None
    )
    return container and _find_densest_container(container, template)


def _find_densest_container(node: Node, template: set[Node]) -> Node:
    """Find the deepest container with most of the content, without dropping sibling paragraphs."""
    while True:
        sizes = {
            child: _count_content_chars(child, template) for child in node.children
        }
        largest = max(sizes, key=sizes.get, default=node)
        has_paragraphs = any(
            size and child.label == "p" for child, size in sizes.items()
        )
        is_dominant = sizes.get(largest, 0) >= max(
            1, DOMINANT_RATIO * sum(sizes.values())
        )
        is_single_block = [child.tag for child in largest.children] == [TEXT_TAG]
        if (
            has_paragraphs
            or is_single_block
            or not is_dominant
            or largest.tag not in CONTAINER_TAGS
        ):
            return node
        node = largest


def _is_menu(block: Node) -> bool:
    return block.link_chars >= DOMINANT_RATIO * len(block.text)


def _blocks_in(node: Node, tags: set[str]) -> list[Node]:
    return [
        block
        for element in node.walk()
        if element.tag in tags
        for block in element.blocks()
    ]


def _titles(node: Node) -> list[Node]:
    return _blocks_in(node, {"h1"})


def _find_preceding_title(
    page: Node, first_block: Node, template: set[Node]
) -> list[Node]:
    """Find the nearest non-template ``<h1>`` block before an article that has no title."""
    blocks = page.blocks()
    preceding = set(blocks[: blocks.index(first_block)]) - template
    return [block for block in _titles(page) if block in preceding][-1:]

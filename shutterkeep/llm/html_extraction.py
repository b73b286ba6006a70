"""Main-text extraction by wrapper induction.

Pages on the same host share a small number of templates. Their full DOM trees are aligned into one
wrapper by simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs",
1991). Text in a wrapper slot is template text if it is constant across pages or rotates among a few
values, such as per-section menus. Slots with varying text hold the content, unless the markup
identifies them as boilerplate, such as reader comments.

Extraction takes two passes. The first reduces each page to its layout and text hashes. Each host's
distinct layouts are aligned in batches, and the resulting wrappers are merged the same way until
one remains. Text frequencies are then counted across all pages of the host. The second pass removes
the template text. Large hosts are spread over many tasks, and the HTML is shuffled only once.
"""

import json
import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterkeep.llm.columns import text_or_empty
from shutterkeep.llm.page_trees import (
    Block,
    Region,
    drop_boilerplate_regions,
    parse_page,
)
from shutterkeep.llm.url_filter import url_host
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize, scratch_scope
from shutterkeep.shipping import map_rows, register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate batch size for aligning a host's layouts, and for merging the resulting wrappers.
TREES_PER_RUN = 256
PAGES_PER_TASK = 2048
# Text is constant if it appears in its slot on at least this fraction of the distinct pages that
# have the slot.
MIN_CONSTANT_RATIO = 0.8
# A slot is rotating if recurring texts account for at least this fraction of its text occurrences.
MIN_ROTATING_RATIO = 0.5
# Below this page count, only fully constant regions are dropped, and never the longest region.
MIN_CONFIDENT_PAGES = 12
MAX_LINK_DENSITY = 0.5


def extract_main_text(
    pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract the main text of each HTML page.

    Returns ``page_id, url, text, n_chars`` and ``n_template_blocks``, the number of template blocks
    dropped. The main text is the text that varies across the host's pages, excluding boilerplate
    and link lists, and restricted to ``article`` or ``main`` if the page has them. Character
    references are decoded, ASCII whitespace and ``br`` collapse to a single space, and blocks are
    joined in document order with a blank line.

    Null or empty HTML produces an empty string. Long, deeply nested or malformed pages are never
    truncated. No template is inferred for a page that has no host or is its host's only page.
    Duplicate pages count once so their article is not classified as constant, and near-duplicates
    keep their ``article`` intact. Each input row produces one output row, even if its integer
    ``key`` is null or duplicated. Empty input produces empty output, and other columns are ignored.
    """
    pages_df = pages.select(
        F.col(key).cast("long"), url, text_or_empty(html), url_host(F.col(url))
    )
    pages_df = pages_df.toDF("page_id", "url", "html", "host")
    pages_df = pages_df.withColumn("place", F.xxhash64(*pages_df.columns))
    with scratch_scope() as keep:
        marks_df = keep(
            _find_template_texts(
                _collect_slot_texts(pages_df.filter(F.col("host") != ""))
            )
        )
    n_pages = pages_df.count()
    joined_df = _repartition_by_key(pages_df.drop("host"), n_pages, "place").join(
        _repartition_by_key(marks_df, n_pages, "place"), "place", "left"
    )
    texts_df = map_rows(
        joined_df,
        _extract_page_texts,
        "page_id long, url string, text string, dropped long",
        200,
    )
    return texts_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        F.col("dropped").alias("n_template_blocks"),
    )


def _repartition_by_key(df: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Hash-partition by ``key``, using enough partitions to bound the rows per task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(n_rows / PAGES_PER_TASK)), key)


def _collect_slot_texts(pages: DataFrame) -> DataFrame:
    """Return the text hashes (``texts``) of each page at each slot index (``at``) of its layout.

    ``layout_slot`` identifies the slot within the layout, and ``host_slot`` identifies the slot it
    aligns to in the host's wrapper. ``votes`` is true for only one page in each set of duplicates.
    """
    pages = pages.select("place", F.xxhash64("host").alias("site"), "html")
    schema = (
        "place long, site long, copy long, outline string, texts array<array<long>>"
    )
    id_cols = {
        "layout": F.xxhash64("site", "outline"),
        "row": F.monotonically_increasing_id(),
    }
    sketches_df = materialize(
        map_rows(pages, _sketch_pages, schema, 200).withColumns(id_cols)
    )
    canonical_row = F.max_by("row", "place").alias("voter")
    copy_counts_df = sketches_df.groupBy("site", "copy").agg(
        canonical_row, F.count("*").alias("n_copies")
    )
    joined_df = lookup_join(
        sketches_df,
        materialize(copy_counts_df.filter(F.col("n_copies") > 1)),
        ["site", "copy"],
    )
    slot_texts_df = lookup_join(
        joined_df, _align_layouts(sketches_df), ["layout"]
    ).select(
        "place",
        "site",
        "layout",
        "slots",
        (F.coalesce("voter", "row") == F.col("row")).alias("votes"),
        F.posexplode("texts").alias("at", "texts"),
    )
    return materialize(
        slot_texts_df.filter(F.array_size("texts") > 0).select(
            "place",
            "at",
            "votes",
            "texts",
            F.xxhash64("layout", "at").alias("layout_slot"),
            F.xxhash64("site", F.get("slots", F.col("at"))).alias("host_slot"),
        )
    )


def _align_layouts(sketches_df: DataFrame) -> DataFrame:
    """Map the ``slots`` of each ``layout`` to their indices in the host's merged wrapper."""
    trees_df = sketches_df.select("site", F.col("layout").alias("tree"), "outline")
    trees_df = materialize(trees_df.distinct())
    schema = "site long, tree long, wrapper long, moves array<int>, outline string"
    batch_id = F.pmod("tree", F.ceil(F.col("count") / TREES_PER_RUN))
    layouts_df = None
    while True:
        counts_df = materialize(trees_df.groupBy("site").count())
        n_trees, max_host_trees = (
            n or 0 for n in counts_df.agg(F.sum("count"), F.max("count")).first()
        )
        batches_df = lookup_join(trees_df, counts_df, ["site"]).withColumn(
            "wrapper", F.xxhash64("site", batch_id)
        )
        batches_df = _repartition_by_key(
            batches_df, n_trees, "wrapper"
        ).sortWithinPartitions("wrapper", "tree")
        aligned_df = materialize(map_rows(batches_df, _align_trees, schema, 200))
        slot_map_df = aligned_df.filter(F.col("tree").isNotNull()).select(
            "tree", "wrapper", "moves"
        )
        if layouts_df is not None:
            remapped = F.transform(
                "slots", lambda slot_idx: F.get("moves", slot_idx)
            ).alias("slots")
            slot_map_df = materialize(
                lookup_join(layouts_df, slot_map_df, ["tree"]).select(
                    "layout", "wrapper", remapped
                )
            )
        layouts_df = slot_map_df.toDF("layout", "tree", "slots")
        if max_host_trees <= TREES_PER_RUN:
            return layouts_df.drop("tree")
        wrappers_df = aligned_df.filter(F.col("tree").isNull())
        trees_df = wrappers_df.select("site", F.col("wrapper").alias("tree"), "outline")


def _find_template_texts(slot_texts_df: DataFrame) -> DataFrame:
    """Return each page's ``marks``: the texts that are constant or rotating in their slot.

    Each slot is classified across all pages of its host, and again within each layout that has at
    least ``MIN_CONFIDENT_PAGES`` pages. Otherwise, the content of a common layout would mask the
    template of a rarer one.
    """
    texts_df = slot_texts_df.withColumn("text", F.explode("texts")).drop("texts")
    recurring_df = lookup_join(
        texts_df,
        _find_recurring_texts(texts_df, "host_slot"),
        ["host_slot", "text"],
        "left_semi",
    )
    slot_key = F.explode(F.array("host_slot", "layout_slot"))
    occurrences_df = materialize(recurring_df).withColumn("slot", slot_key)
    counts_df = _find_recurring_texts(occurrences_df, "slot")
    by_slot = slot_texts_df.filter("votes").withColumn("slot", slot_key).groupBy("slot")
    totals_df = by_slot.agg(
        F.count("*").alias("n_pages"), F.sum(F.array_size("texts")).alias("n_texts")
    )
    totals_df = totals_df.join(
        counts_df.groupBy("slot").agg(F.sum("count").alias("n_recurring")), "slot"
    )
    is_confident = F.col("n_pages") >= MIN_CONFIDENT_PAGES
    classified_df = lookup_join(
        counts_df, materialize(totals_df), ["slot"], "inner"
    ).select(
        "slot",
        "text",
        is_confident.alias("sure"),
        (F.col("count") >= MIN_CONSTANT_RATIO * F.col("n_pages")).alias("constant"),
        (
            is_confident
            & (F.col("n_recurring") >= MIN_ROTATING_RATIO * F.col("n_texts"))
        ).alias("rotating"),
    )
    template_df = materialize(
        classified_df.filter(F.col("constant") | F.col("rotating"))
    )
    matched_df = lookup_join(occurrences_df, template_df, ["slot", "text"], "inner")
    matched_df = matched_df.filter(
        F.col("sure") | (F.col("slot") == F.col("host_slot"))
    )
    mark = F.struct("at", "text", "sure", "constant")
    return matched_df.groupBy("place").agg(F.collect_set(mark).alias("marks"))


def _find_recurring_texts(texts_df: DataFrame, slot_col: str) -> DataFrame:
    """Return texts that appear in the same slot on multiple distinct pages, with the page ``count``."""
    return materialize(
        texts_df.filter("votes")
        .groupBy(slot_col, "text")
        .count()
        .filter(F.col("count") > 1)
    )


class Slot:
    """A wrapper tree node that holds its aligned regions and its child slots."""

    def __init__(self, region: Region):
        """Build the wrapper for one page, merging siblings of the same shape into a single slot."""
        self.label, self.regions = region.label, [region]
        slots_by_shape: dict[int, Slot] = {}
        for child in map(Slot, region.children):
            if slots_by_shape.setdefault(child.shape, child) is not child:
                slots_by_shape[child.shape].absorb(child)
        self.children = list(slots_by_shape.values())
        self.shape = hash((self.label, *slots_by_shape))

    @classmethod
    def from_outline(cls, outline: list) -> "Slot":
        """Deserialize an ``outline`` into a tree with no text."""
        label, *children = outline
        slot = cls(Region(label[0], tuple(label[1:])))
        slot.children = list(map(cls.from_outline, children))
        return slot

    def outline(self) -> list:
        """Serialize the tree as a nested list: the label followed by each child's outline."""
        return [self.label, *(child.outline() for child in self.children)]

    def absorb(self, other: "Slot", pairs: list | None = None) -> None:
        """Merge another tree into this one, keeping unmatched nodes in their relative positions."""
        self.regions += other.regions
        merged, start, other_start = [], 0, 0
        for idx, other_idx, child_pairs in (
            simple_tree_match(self, other)[1] if pairs is None else pairs
        ):
            self.children[idx].absorb(other.children[other_idx], child_pairs)
            merged += self.children[start:idx] + other.children[other_start:other_idx]
            start, other_start = idx, other_idx + 1
        self.children = merged + self.children[start:] + other.children[other_start:]

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


def simple_tree_match(left: Slot, right: Slot) -> tuple[int, list]:
    """Return the size and pairs of the maximum top-down, order-preserving matching of two trees.

    Each pair holds the indices of two matched children and, recursively, their children's pairs.
    """
    if left.label != right.label:
        return 0, []
    common_labels = {child.label for child in left.children} & {
        child.label for child in right.children
    }
    candidates = [
        (idx, child)
        for idx, child in enumerate(right.children)
        if child.label in common_labels
    ]
    # Each DP cell holds the best score so far and its pairs as a linked list in reverse order.
    prev_row = [(0, None)] * (len(candidates) + 1)
    for left_idx, left_child in enumerate(left.children):
        if left_child.label not in common_labels:
            continue
        row = prev_row[:1]
        for col, (right_idx, right_child) in enumerate(candidates):
            best = row[-1] if row[-1][0] > prev_row[col + 1][0] else prev_row[col + 1]
            if left_child.label == right_child.label:
                size, child_pairs = simple_tree_match(left_child, right_child)
                if prev_row[col][0] + size > best[0]:
                    best = prev_row[col][0] + size, (
                        (left_idx, right_idx, child_pairs),
                        prev_row[col][1],
                    )
            row.append(best)
        prev_row = row
    (score, node), pairs = prev_row[-1], []
    while node:
        pair, node = node
        pairs.append(pair)
    return score + 1, pairs[::-1]


def _sketch_pages(pages: Iterator[dict]) -> Iterator[dict]:
    """Add each page's ``outline``, per-slot text hashes (``texts``) and dedup hash (``copy``)."""
    for page in pages:
        tree = parse_page(page["html"])
        layout = Slot(tree)
        yield page | {
            "copy": _hash(
                "\n".join(block.text for _, block in _iter_content_blocks(tree))
            ),
            "outline": json.dumps(layout.outline()),
            "texts": [list(_hash_slot_texts(slot)) for slot in layout.walk()],
        }


def _align_trees(trees: Iterator[dict]) -> Iterator[dict]:
    """Yield each batch's wrapper ``outline`` and each tree's slot mapping into it (``moves``)."""
    for (site, wrapper_id), batch in groupby(
        trees, lambda tree: (tree["site"], tree["wrapper"])
    ):
        wrapper, slot_maps = None, {}
        for tree in batch:
            root = Slot.from_outline(json.loads(tree["outline"]))
            slots = list(root.walk())
            slot_maps[tree["tree"]] = [0] * len(slots)
            for slot_idx, slot in enumerate(slots):
                slot.regions = [(tree["tree"], slot_idx)]
            if wrapper is None:
                wrapper = root
            else:
                wrapper.absorb(root)
        for wrapper_idx, slot in enumerate(wrapper.walk()):
            for tree_id, slot_idx in slot.regions:
                slot_maps[tree_id][slot_idx] = wrapper_idx
        yield {
            "site": site,
            "wrapper": wrapper_id,
            "outline": json.dumps(wrapper.outline()),
        }
        yield from (
            {"tree": tree_id, "wrapper": wrapper_id, "moves": slot_map}
            for tree_id, slot_map in slot_maps.items()
        )


def _extract_page_texts(pages: Iterator[dict]) -> Iterator[dict]:
    for page in pages:
        tree = parse_page(page["html"])
        n_dropped = (
            _drop_template(tree, _match_template(tree, page["marks"]))
            if page["marks"]
            else 0
        )
        drop_boilerplate_regions(tree)
        yield page | {"text": "\n\n".join(_iter_main_text(tree)), "dropped": n_dropped}


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _hash_slot_texts(slot: Slot) -> dict[int, str]:
    return {
        _hash(block.text): block.text
        for region in slot.regions
        for block in region.blocks
    }


class _SlotTemplate(NamedTuple):
    """A page's template texts in one slot.

    ``sure`` is true if the slot appears on at least ``MIN_CONFIDENT_PAGES`` pages. ``constant`` is
    the subset of ``texts`` classified as constant.
    """

    sure: bool
    texts: set[str]
    constant: set[str]


def _match_template(tree: Region, marks: list[dict]) -> dict[Region, _SlotTemplate]:
    """Map each region of a page to the template texts of its slot."""
    marks_by_slot: dict[int, list[dict]] = {}
    for mark in marks:
        marks_by_slot.setdefault(mark["at"], []).append(mark)
    template = {}
    for slot_idx, slot in enumerate(Slot(tree).walk()):
        texts_by_hash = _hash_slot_texts(slot)
        matched_marks = [
            mark
            for mark in marks_by_slot.get(slot_idx, ())
            if mark["text"] in texts_by_hash
        ]
        slot_template = _SlotTemplate(
            any(mark["sure"] for mark in matched_marks),
            {texts_by_hash[mark["text"]] for mark in matched_marks},
            {texts_by_hash[mark["text"]] for mark in matched_marks if mark["constant"]},
        )
        template |= dict.fromkeys(slot.regions, slot_template)
    return template


def _drop_template(tree: Region, template: dict[Region, _SlotTemplate]) -> int:
    """Remove a page's template blocks in place and return the number removed.

    The main content is the longest region or its enclosing article. Text such as table cells can
    legitimately recur there and in regions that share the longest region's slot, so only constant
    text is removed from them. A mostly constant article is treated as a near-duplicate rather than
    as template, and is left intact.
    """
    lengths: Counter[Region] = Counter()
    for region, block in tree.walk():
        lengths[region] += 0 if region.furniture else len(block.text)
    longest = max(lengths, key=lengths.get, default=tree)
    articles = (
        a
        for a in _find_outermost_regions(tree, "article")
        if any(r is longest for r, _ in a.walk())
    )
    article = next(articles, None)
    main_blocks = list(_iter_content_blocks(article or longest))
    main_regions = {region for region, _ in main_blocks}
    n_constant_chars = sum(
        len(b.text) for region, b in main_blocks if b.text in template[region].constant
    )
    is_near_duplicate = article is not None and 2 * n_constant_chars > sum(
        map(lengths.get, main_regions)
    )

    n_dropped = 0
    for region in lengths.keys() - main_regions if is_near_duplicate else lengths:
        is_confident, recurring_texts, constant_texts = template[region]
        allow_recurring = (
            region in main_regions or template[region] is template[longest]
        )
        texts_to_drop = constant_texts if allow_recurring else recurring_texts
        blocks = region.blocks
        n_template = sum(block.text in texts_to_drop for block in blocks)
        if is_confident or (n_template == len(blocks) and region is not longest):
            remaining_parts = (
                p
                for p in region.parts
                if not (isinstance(p, Block) and p.text in texts_to_drop)
            )
            region.parts = list(remaining_parts)
            n_dropped += n_template
    return n_dropped


def _iter_content_blocks(scope: Region) -> Iterator[tuple[Region, Block]]:
    return ((region, block) for region, block in scope.walk() if not region.furniture)


def _iter_main_text(tree: Region) -> Iterator[str]:
    """Yield the text of the remaining blocks, skipping link lists.

    Narrows to ``main`` and then ``article`` if they contain an ``h1`` or over a third of the text.
    """
    scopes = [tree]
    for tag in ("main", "article"):
        candidates = [
            region for scope in scopes for region in _find_outermost_regions(scope, tag)
        ]
        has_headline = any(region.holds("h1") for region in candidates)
        if has_headline or 3 * sum(map(Region.length, candidates)) > sum(
            map(Region.length, scopes)
        ):
            scopes = candidates
    for scope in scopes:
        regions = {region for region, _ in scope.walk()} - {scope} | {tree}
        link_lists = set(filter(_is_list_of_links, regions))
        yield from (
            block.text for region, block in scope.walk() if region not in link_lists
        )


def _find_outermost_regions(region: Region, tag: str) -> Iterator[Region]:
    for child in region.children:
        yield from [child] if child.tag == tag else _find_outermost_regions(child, tag)


def _is_list_of_links(region: Region) -> bool:
    blocks = [block for block in region.blocks if block.tag != "h1"]
    link_chars = sum(b.link_chars for b in blocks)
    total_chars = sum(len(b.text) for b in blocks)
    return link_chars > MAX_LINK_DENSITY * total_chars

"""Extract the main text of web pages using wrapper induction.

1. Compare a sample of each host's pages and select the medoid DOM tree as the host's pattern.
2. Align every page with that pattern using simple tree matching, which assigns each block to a slot.
3. Count how often each text occurs in each slot across the host's deduplicated articles. Constant texts, and the few
   texts that a slot rotates through, are classified as template. Any other text is candidate content.
4. On each page, select the container whose slots contribute the most unique text as the article.

Reader comments and ads also vary, so elements marked up as such are never treated as content. Only hashes and counts are
grouped by host, with partial aggregation before the shuffle, so the job tolerates arbitrary skew across hosts.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from rinkledger.llm.dom import Block, Node, Shape, TreeMatcher, parse
from rinkledger.llm.expressions import coalesce_empty
from rinkledger.operators.joins import broadcast_if_small, null_safe_join
from rinkledger.storage.workspace import materialize_as_parquet

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
_SLOT_VALUES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "slot": pa.int64(),
            "text": pa.int64(),
            "chars": pa.int64(),
            "weight": pa.int64(),
        }
    )
)
_ROW_BATCH_SIZE = 256
# Rarer slots are excluded from the wrapper to bound its size, and are scored per page instead.
_MIN_SLOT_SHARE = 0.02
# Score multiplier for a container that is inside an article element or contains the page title.
_ARTICLE_WEIGHT = 4
_MIN_MENU_BLOCKS = 3


@dataclass(frozen=True)
class InductionConfig:
    """Thresholds for classifying text as template.

    A text is constant if it occurs in its slot in at least `constant_share` of a host's distinct articles, and in at
    least `least_pages` of them. It is rotating if it occurs in at least `rotation_share` of the articles, and in at
    least `rotation` of them, provided such texts account for `constant_share` of the slot's occurrences. Both count as
    template. The pattern is selected from a sample of `seed_pages` pages.
    """

    constant_share: float = 0.8
    least_pages: int = 3
    rotation: int = 8
    seed_pages: int = 5
    rotation_share: float = 0.1


def extract_main_text(
    pages: DataFrame, config: InductionConfig = InductionConfig()
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` (one block per line) for each input row.

    Null, empty and boilerplate-only pages produce an empty string. Pages without a host are not compared with each
    other; like a host's only page, they are scored on their own structure. Null ids are preserved. Duplicate pages are
    counted once, but each gets an output row. Ties between containers go to the first. Pages are never truncated.
    Empty input returns an empty DataFrame.
    """
    host = coalesce(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    pages_with_host = pages.select(
        "page_id", "url", host.alias("host"), coalesce_empty("html")
    )
    wrappers = broadcast_if_small(
        induce_wrappers(pages_with_host.where("host != ''"), config)
    )
    text = _make_page_udf(lambda: _Aligner().main_text, pa.string())(
        "html", "pattern", "slots"
    )
    return null_safe_join(pages_with_host, wrappers, ["host"], "left").select(
        "page_id", "url", text.alias("text")
    )


def induce_wrappers(
    pages: DataFrame, config: InductionConfig = InductionConfig()
) -> DataFrame:
    """Return one row per `host` with its `pattern` tree and `slots` statistics, both as JSON."""
    patterns = broadcast_if_small(_infer_host_patterns(pages, config.seed_pages))
    slot_values = _make_page_udf(lambda: _Aligner().fillings, _SLOT_VALUES_ARROW_TYPE)(
        "html", "pattern"
    )
    aligned = materialize_as_parquet(
        null_safe_join(pages, patterns, ["host"])
        .select("host", slot_values.alias("fillings"))
        .distinct()
    ).where(size("fillings") > 0)
    # Page-level statistics locate the article bodies, which are then used to deduplicate the pages.
    page_slot_stats = broadcast_if_small(_compute_slot_stats(aligned, config))
    article_key = _make_page_udf(lambda: _Aligner().article_key, pa.int64())(
        "fillings", "slots"
    )
    keyed = null_safe_join(aligned, page_slot_stats, ["host"], "left").select(
        "host", "fillings", article_key.alias("article")
    )
    representative = min_by("fillings", xxhash64("fillings")).alias("fillings")
    articles = materialize_as_parquet(
        keyed.groupBy("host", "article").agg(representative)
    )
    return _compute_slot_stats(articles, config).join(patterns, "host")


def _compute_slot_stats(aligned: DataFrame, config: InductionConfig) -> DataFrame:
    """Aggregate `fillings` into per-host `slots` statistics as JSON, counting each input row once."""
    page_counts = aligned.groupBy("host").agg(F.count("*").alias("pages"))
    by_text = aligned.select("host", inline("fillings")).groupBy("host", "slot", "text")
    text_counts = null_safe_join(
        by_text.agg(F.count("*").alias("uses"), F.max("chars").alias("chars")),
        page_counts,
        ["host"],
    )

    uses, n_pages = col("uses"), col("pages")
    is_constant = (uses >= config.least_pages) & (
        uses >= config.constant_share * n_pages
    )
    is_recurring = is_constant | (
        (uses >= config.rotation) & (uses >= config.rotation_share * n_pages)
    )
    slot_stats = text_counts.groupBy("host", "pages", "slot").agg(
        F.sum("uses").alias("uses"),
        (F.sum(expr("chars DIV uses")) / n_pages).alias("fresh_chars"),
        (
            F.sum(uses * is_recurring.cast("int"))
            >= config.constant_share * F.sum("uses")
        ).alias("rotates"),
        (2 * F.count("*") > F.sum("uses") + 1).alias("varies"),
        collect_list(when(is_constant, col("text"))).alias("constants"),
        collect_list(when(is_recurring, col("text"))).alias("recurring"),
    )
    frequent_slots = slot_stats.where(uses >= _MIN_SLOT_SHARE * n_pages).groupBy("host")
    stats_struct = struct(
        "slot", "fresh_chars", "rotates", "varies", "constants", "recurring"
    )
    return frequent_slots.agg(to_json(collect_list(stats_struct)).alias("slots"))


def _infer_host_patterns(pages: DataFrame, seed_pages: int) -> DataFrame:
    """Select each host's medoid tree from pages sampled by a hash of only their id and URL."""
    hashed = pages.withColumn("ticket", xxhash64("page_id", "url"))
    min_hashes = hashed.groupBy("host", pmod("ticket", seed_pages)).agg(
        F.min("ticket").alias("ticket")
    )
    seeds = null_safe_join(
        hashed, broadcast_if_small(min_hashes.select("ticket")), ["ticket"], "left_semi"
    )
    unique_seeds = seeds.groupBy("host", "ticket").agg(F.max("html").alias("html"))
    seeds_by_host = unique_seeds.groupBy("host").agg(
        sort_array(collect_list("html")).alias("seeds")
    )
    return seeds_by_host.select(
        "host",
        _make_page_udf(lambda: _select_medoid_tree, pa.string())("seeds").alias(
            "pattern"
        ),
    )


def _select_medoid_tree(seeds: list[str]) -> str:
    matcher = TreeMatcher()
    shapes = [parse(html)[0].shape for html in seeds]
    return json.dumps(
        max(
            shapes,
            key=lambda shape: sum(matcher.match(shape, other)[0] for other in shapes),
        )
    )


def _make_page_udf(
    make_row_fn: Callable[[], Callable], result_type: pa.DataType
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `make_row_fn` once per task and applies the returned function to each row's values."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                columns = batch.slice(start, _ROW_BATCH_SIZE).flatten()
                yield pa.array(
                    list(map(row_fn, *(column.to_pylist() for column in columns))),
                    result_type,
                )

    page_udf = arrow_udf(process_batches, from_arrow_type(result_type))
    return lambda *columns: page_udf(struct(*columns))


class _Aligner:
    """Aligns pages with their host's pattern. Matches are cached because most pages of a host share a shape."""

    def __init__(self):
        memoize = lru_cache(maxsize=1024)
        self._matcher = TreeMatcher()
        self._pattern = memoize(
            lambda text: _as_shape(json.loads(text)) if text else None
        )
        self._slots = memoize(
            lambda text: {stats["slot"]: stats for stats in json.loads(text or "[]")}
        )
        self._slot_number = memoize(
            lambda parent, label, position: _hash_text(f"{parent}/{label}/{position}")
        )

    def fillings(self, html: str, pattern: str) -> list[tuple[int, int, int, int]]:
        """Return the page's distinct (slot, text hash, non-link character count, weight). Boilerplate has weight 0."""
        blocks, weights = self._aligned(html, pattern), {}
        for container, group in _group_by_container(
            _drop_boilerplate(blocks, {})
        ).items():
            weights.update(
                dict.fromkeys(
                    (block.node for block in group),
                    _get_container_weight(container, group),
                )
            )
        slot_values = {
            (node.slot, _hash_text(text)): (chars, weights.get(node, 0))
            for node, text, chars in blocks
        }
        return sorted(key + metrics for key, metrics in slot_values.items())

    def article_key(self, slot_values: list[dict], slot_stats: str | None) -> int:
        """Return the article's deduplication key: a hash of its body, the page's highest-scoring slot.

        If over two thirds of the body recurs on the host, the rest is treated as page-specific and left out of the hash.
        """
        slot_stats, by_slot = self._slots(slot_stats), defaultdict(list)
        for value in slot_values:
            by_slot[value["slot"]].append(value)

        def count_chars(values: list[dict]) -> int:
            return sum(value["chars"] for value in values)

        def score_slot(slot: int) -> tuple[float, int]:
            weight = max(value["weight"] for value in by_slot[slot])
            page_chars = count_chars(by_slot[slot])
            return (
                weight * slot_stats.get(slot, {}).get("fresh_chars", page_chars),
                weight * page_chars,
            )

        slot = max(by_slot, key=score_slot)
        body = by_slot[slot]
        recurring_hashes = set(slot_stats.get(slot, {}).get("recurring", ()))
        shared = [value for value in body if value["text"] in recurring_hashes]
        return _hash_text(
            str(
                [
                    value["text"]
                    for value in (
                        shared
                        if 3 * count_chars(shared) > 2 * count_chars(body)
                        else body
                    )
                ]
            )
        )

    def main_text(self, html: str, pattern: str | None, slot_stats: str | None) -> str:
        slot_stats = self._slots(slot_stats)
        blocks = _drop_boilerplate(self._aligned(html, pattern), slot_stats)
        return "\n".join(
            block.text
            for block in _drop_template_text(
                _select_article_blocks(blocks, slot_stats), slot_stats
            )
        )

    def _aligned(self, html: str, pattern: str | None) -> list[Block]:
        root, blocks = parse(html)
        self._number_slots(root, self._pattern(pattern))
        return blocks

    def _number_slots(self, node: Node, pattern: Shape | None) -> None:
        """Assign each child the slot of its matching pattern node. Unmatched children share one slot per label."""
        matches = self._matcher.match(node.shape, pattern)[1] if pattern else {}
        positions = {
            child: position
            for group, position in matches.items()
            for child in node.groups[group]
        }
        for child in node.children:
            position = positions.get(child)
            child.slot = self._slot_number(node.slot, child.label, position)
            if child.children:
                self._number_slots(
                    child, None if position is None else pattern[1][position]
                )


def _drop_boilerplate(blocks: list[Block], slot_stats: dict[int, dict]) -> list[Block]:
    """Drop blocks marked up as boilerplate, except for an article title inside a header."""
    boilerplate_by_block = [
        [node for node in block.node.lineage() if node.furniture] for block in blocks
    ]
    content_ancestors = _find_content_ancestors(blocks, boilerplate_by_block)

    def is_title(node: Node) -> bool:
        in_content_element = any(
            ancestor.tag in ("article", "main") for ancestor in node.lineage()
        )
        return node.tag == "h1" and (
            in_content_element or slot_stats.get(node.slot, {}).get("varies", False)
        )

    return [
        block
        for block, boilerplate in zip(blocks, boilerplate_by_block)
        if all(
            node in content_ancestors
            or ("header" in node.label and is_title(block.node))
            for node in boilerplate
        )
    ]


def _find_content_ancestors(
    blocks: list[Block], boilerplate_by_block: list[list[Node]]
) -> set[Node]:
    """Find boilerplate elements that wrap the main element, a titled article, or a title and most of the text."""
    chars = Counter()
    total_chars = sum(block.unlinked_chars for block in blocks)
    ancestors = set()
    flagged_blocks = [
        (block, boilerplate)
        for block, boilerplate in zip(blocks, boilerplate_by_block)
        if boilerplate
    ]
    for block, boilerplate in flagged_blocks:
        chars.update(dict.fromkeys(boilerplate, block.unlinked_chars))
    for block, boilerplate in flagged_blocks:
        is_title = block.node.tag == "h1"
        ancestors.update(
            node
            for node in boilerplate
            if is_title and 2 * (chars[node] - block.unlinked_chars) > total_chars
        )
        for node in block.node.lineage():
            if node.tag == "main" or (is_title and node.tag == "article"):
                ancestors.update(
                    ancestor
                    for ancestor in node.lineage()
                    if ancestor.tag not in ("aside", "footer", "nav")
                )
    return ancestors


def _select_article_blocks(
    blocks: list[Block], slot_stats: dict[int, dict]
) -> list[Block]:
    """Return the blocks of the article element enclosing the highest-scoring container.

    If there is no such element, return the blocks from the title through the container's last matching sibling.
    """
    if not blocks:
        return []
    by_container = _group_by_container(blocks)
    best_container = max(
        by_container,
        key=lambda container: _score_container(
            container, by_container[container], slot_stats
        ),
    )
    article_nodes = [
        node for node in best_container.lineage() if node.tag == "article"
    ][:1]
    body_nodes = set(
        article_nodes
        or _find_matching_siblings(best_container, len(by_container[best_container]))
    )
    indices = [
        i
        for i, block in enumerate(blocks)
        if not body_nodes.isdisjoint(block.node.lineage())
    ]
    body = blocks[indices[0] : indices[-1] + 1]
    intro = (
        []
        if any(block.node.tag == "h1" for block in body)
        else _opening(blocks[: indices[0]], body_nodes.pop().parent)
    )
    return (
        _drop_link_lists(intro) + body
        if article_nodes
        else _drop_link_lists(intro + body)
    )


def _group_by_container(blocks: list[Block]) -> dict[Node, list[Block]]:
    by_container = defaultdict(list)
    for block in blocks:
        by_container[block.node.container()].append(block)
    return by_container


def _score_container(
    container: Node, blocks: list[Block], slot_stats: dict[int, dict]
) -> float:
    """Score a container by its slots' average unique text per page. Unknown slots use this page's character count."""
    chars = Counter()
    for block in blocks:
        chars[block.node.slot] += block.unlinked_chars
    unique_chars = sum(
        slot_stats[slot]["fresh_chars"] if slot in slot_stats else count
        for slot, count in chars.items()
    )
    return unique_chars * _get_container_weight(container, blocks)


def _get_container_weight(container: Node, blocks: list[Block]) -> int:
    has_title = any(block.node.tag == "h1" for block in blocks)
    return (
        _ARTICLE_WEIGHT
        if has_title or any(node.tag == "article" for node in container.lineage())
        else 1
    )


def _find_matching_siblings(container: Node, n_blocks: int) -> list[Node]:
    """Return the container and its siblings with the same label and classes.

    A plain div or td is treated as page layout and returned alone, unless it is a single paragraph.
    """
    is_paragraph = n_blocks == 1 and not container.children
    if not container.parent or (container.label in ("div", "td") and not is_paragraph):
        return [container]
    return [
        node
        for node in container.parent.children
        if (node.label, node.classes) == (container.label, container.classes)
    ]


def _opening(preceding: list[Block], body_parent: Node | None) -> list[Block]:
    """Return the last title before the body, plus the blocks after it if a non-root `body_parent` contains them all."""
    title_indices = [i for i, block in enumerate(preceding) if block.node.tag == "h1"]
    if not title_indices:
        return []
    contains_title = (
        body_parent
        and body_parent.parent
        and body_parent in preceding[title_indices[-1]].node.lineage()
    )
    return (
        preceding[title_indices[-1] :]
        if contains_title
        else [preceding[title_indices[-1]]]
    )


def _drop_link_lists(blocks: list[Block]) -> list[Block]:
    """Drop menus, detected as runs of consecutive blocks with high link density."""
    runs = (
        (is_link, list(run))
        for is_link, run in groupby(
            blocks, lambda block: 4 * block.unlinked_chars < len(block.text)
        )
    )
    return [
        block
        for is_link, run in runs
        if not is_link or len(run) < _MIN_MENU_BLOCKS
        for block in run
    ]


def _drop_template_text(
    blocks: list[Block], slot_stats: dict[int, dict]
) -> list[Block]:
    """Drop constant and rotating text, unless it makes up most of the article, which indicates a duplicated article."""

    def is_content(block: Block) -> bool:
        stats = slot_stats.get(block.node.slot)
        template_hashes = (
            stats and stats["recurring" if stats["rotates"] else "constants"]
        )
        return not template_hashes or _hash_text(block.text) not in template_hashes

    content = list(filter(is_content, blocks))
    # Also consider the host's average article length, so a short article does not trigger the fallback to all blocks.
    avg_chars = sum(
        slot_stats[slot]["fresh_chars"]
        for slot in {block.node.slot for block in content}
        if slot in slot_stats
    )
    content_chars = max(avg_chars, sum(len(block.text) for block in content))
    return (
        content
        if 3 * content_chars >= sum(len(block.text) for block in blocks)
        else blocks
    )


def _as_shape(tree: list) -> Shape:
    return tree[0], tuple(map(_as_shape, tree[1]))


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1

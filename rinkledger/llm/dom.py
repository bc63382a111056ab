"""Parse web pages into block-level DOM trees and align them with simple tree matching.

Like a browser, the parser tolerates unclosed and unmatched tags. Only block elements become nodes, and the text between
their tags becomes text blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Layout tags define the page structure. Flow tags hold content and can repeat any number of times.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section table td tr".split()
)
FLOW_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre summary th ul".split()
)
# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)

_BLOCK_TAGS = LAYOUT_TAGS | FLOW_TAGS
_BREAK_TAGS = frozenset({"br", "hr"})
_EMPTY_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}
_MAX_DEPTH = 100
_LONGEST_DISTINCT_RUN = 4
_MAX_MATCHING_CELLS = 40_000

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTES = re.compile("class|id|role|style", re.IGNORECASE)
# Class names such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
_STATE_NAME = re.compile(r"(?<!\S)(?:\S+[-_])?(?:has|with|no|tag|category)[-_]\S+")

# A node's label and the shapes of its direct layout children.
Shape = tuple[str, tuple]


class Node:
    """A block-level element.

    `label` combines the tag with the words in its class, id and role. Digits are dropped because they often vary
    between pages. `classes` is the raw class attribute.
    """

    __slots__ = (
        "tag",
        "label",
        "classes",
        "furniture",
        "parent",
        "children",
        "groups",
        "shape",
        "slot",
    )

    def __init__(
        self,
        tag: str,
        label: str,
        classes: str,
        is_boilerplate: bool,
        parent: Node | None,
    ):
        self.tag = tag
        self.label = label
        self.classes = classes
        self.furniture = is_boilerplate
        self.parent = parent
        self.children: list[Node] = []
        self.groups: list[list[Node]] = []
        self.shape: Shape = (label, ())
        self.slot = 0

    def lineage(self) -> Iterator[Node]:
        """Yield this node, then its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent

    def container(self) -> Node:
        """Return the nearest layout element among this node and its ancestors, falling back to the root."""
        return next(
            node
            for node in self.lineage()
            if node.tag in LAYOUT_TAGS or not node.parent
        )


class Block(NamedTuple):
    node: Node
    text: str
    unlinked_chars: int


def parse(html: str) -> tuple[Node, list[Block]]:
    """Return the root node and non-empty text blocks in page order, with entities decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    builder.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    _set_shapes(builder.root)
    return builder.root, builder.blocks


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body", "body", "", False, None)
        self.blocks = []
        self._open = [("", self.root)]
        self._open_tags = Counter()
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        # The inline tag whose text is being skipped, and the nesting depth of that tag.
        self._muted, self._muted_depth = None, 0

    def text(self, text: str) -> None:
        if not self._muted:
            self._texts.append(unescape(text))
            self._link_chars += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._muted = None
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_innermost()
            node = parent = self._open[-1][1]
            # As in browsers, content beyond the depth limit is attached to the deepest element.
            if len(self._open) <= _MAX_DEPTH:
                node = Node(tag, *_describe_element(tag, attributes), parent)
                parent.children.append(node)
            self._open.append((tag, node))
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif self._muted:
            self._muted_depth += tag == self._muted
        elif (
            tag not in _EMPTY_TAGS
            and not attributes.endswith("/")
            and _describe_element(tag, attributes)[-1]
        ):
            self._muted, self._muted_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._muted, self._in_link = None, False
            if tag in _HEADINGS and self._open[-1][0] in _HEADINGS:
                self._close_innermost()
            elif self._open_tags[tag]:
                while self._close_innermost() != tag:
                    pass
        elif tag == self._muted:
            self._muted_depth -= 1
            self._muted = tag if self._muted_depth else None
        elif tag == "a":
            self._in_link = False

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, max(len(text) - self._link_chars, 0))
                )
            self._texts, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _describe_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's label, its class attribute, and whether it is boilerplate or hidden."""
    if not attributes or not _RELEVANT_ATTRIBUTES.search(attributes):
        return tag, "", tag in BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _STATE_NAME.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    words = sorted({word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)})
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden or tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
    )
    return ".".join([tag, *words]), values.get("class", ""), is_boilerplate


def _set_shapes(node: Node) -> None:
    """Compute shapes recursively, grouping each long run of same-shaped siblings as one variable-length list."""
    for child in node.children:
        if child.children:
            _set_shapes(child)
    for _, run in groupby(
        (child for child in node.children if child.tag in LAYOUT_TAGS),
        lambda child: child.shape,
    ):
        run = list(run)
        node.groups += (
            [run] if len(run) > _LONGEST_DISTINCT_RUN else [[child] for child in run]
        )
    node.shape = (node.label, tuple(group[0].shape for group in node.groups))


class TreeMatcher:
    """Simple tree matching (Yang, 1991): the maximum matching of equal labels that preserves order and ancestry."""

    def __init__(self, max_cache_size: int = 20_000):
        self._known, self._remembered = {}, max_cache_size

    def match(self, left: Shape, right: Shape) -> tuple[int, dict[int, int]]:
        """Return the number of matched nodes and a mapping of matched child indices from `left` to `right`.

        If the number of child pairs exceeds `_MAX_MATCHING_CELLS`, the two elements match but their children do not.
        """
        if left[0] != right[0]:
            return 0, {}
        if not 0 < len(left[1]) * len(right[1]) <= _MAX_MATCHING_CELLS:
            return 1, {}
        result = self._known.get((left, right))
        if result is None:
            if len(self._known) >= self._remembered:
                self._known.clear()
            result = self._known[left, right] = self._match_children(left[1], right[1])
        return result

    def _match_children(
        self, left_children: tuple, right_children: tuple
    ) -> tuple[int, dict[int, int]]:
        scores = [
            [self.match(left, right)[0] for right in right_children]
            for left in left_children
        ]
        dp = [[0] * (len(right_children) + 1) for _ in range(len(left_children) + 1)]
        for i in reversed(range(len(left_children))):
            for j in reversed(range(len(right_children))):
                dp[i][j] = max(
                    dp[i + 1][j], dp[i][j + 1], dp[i + 1][j + 1] + scores[i][j]
                )
        alignment, i, j = {}, 0, 0
        while dp[i][j]:
            if scores[i][j] and dp[i][j] == dp[i + 1][j + 1] + scores[i][j]:
                alignment[i] = j
                i, j = i + 1, j + 1
            elif dp[i][j] == dp[i + 1][j]:
                i += 1
            else:
                j += 1
        return dp[0][0] + 1, alignment

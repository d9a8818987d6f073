"""Parses possibly malformed HTML into a tree of block elements, and aligns two such trees."""

import json
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

from xxhash import xxh32_intdigest, xxh64_intdigest

TEXT_TAG = "#text"
# HTML tag groups: prose elements that repeat freely in body text, other block elements, elements whose content is not
# rendered as text, elements with no text of their own, and boilerplate elements that are not part of an article.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = {
    TEXT_TAG,
    *HEADING_TAGS,
    *"p ul ol li dl dt dd blockquote pre figure figcaption".split(),
}
BLOCK_TAGS = PROSE_TAGS | set(
    "div section article main header footer nav aside form menu dialog address center details summary fieldset "
    "table caption tr td th".split()
)
HIDDEN_TAGS = set(
    "noscript noframes template iframe svg object video audio canvas select datalist button".split()
)
NO_CONTENT_TAGS = set(
    "html head body area base col embed img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
# Maps a start tag to the open elements that it implicitly closes, as in a browser.
IMPLIED_END_TAGS = {
    tag: {"p", *group}
    for group in (["li"], ["dt", "dd"], ["td", "th"])
    for tag in group
}
IMPLIED_END_TAGS["tr"] = {"p", "tr", "td", "th"}
# Words in a class, id or role that indicate boilerplate, and prefixes of names that only describe the rest of the page.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice alert popup modal menu "
    "nav navbar navigation breadcrumb breadcrumbs header masthead footer contentinfo sidebar complementary related "
    "share social newsletter subscribe comment comments replies".split()
)
LAYOUT_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Elements nested deeper than this are flattened into siblings. Their text is preserved.
MAX_DEPTH = 100
# Siblings count as a list rather than layout if more than this many share a tag and class, or just a tag. Outlines
# exclude lists so that list length does not affect which layout is the most common. Lists are still aligned.
MOST_OF_ONE_KIND, MOST_OF_ONE_TAG = 12, 64
# Two sibling sequences with more candidate pairs than this are split into shorter segments before alignment.
MAX_SIBLING_PAIRS = 64 * 64

# Matches an entire raw text element; or a tag's slash, name and attributes; or a comment or declaration.
MARKUP_PATTERN = re.compile(
    r"""<(?:(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HINT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)
CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Python refuses to parse integers with thousands of digits. Eight digits already exceed the maximum code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass
class Node:
    """An element, or a text block with its ``digest``, length and link text length. ``furniture`` flags boilerplate."""

    tag: str
    style: str = ""
    furniture: bool = False
    digest: int = 0
    chars: int = 0
    linked: int = 0
    children: list["Node"] = field(default_factory=list)
    text: str = ""

    def walk(self) -> Iterator["Node"]:
        """Yield nodes in document order, skipping boilerplate subtrees."""
        stack = [self]
        while stack:
            node = stack.pop()
            if not node.furniture:
                yield node
                stack += reversed(node.children)

    def outline(self) -> str:
        return f"{self.tag}.{self.style}({''.join(self.children[i].outline() for i in self.layout())})"

    @cached_property
    def subtree_digest(self) -> int:
        child_digests = [child.subtree_digest for child in self.children]
        return xxh64_intdigest(
            repr((self.tag, self.style, self.digest, child_digests)).encode()
        )

    def places(self) -> list[int]:
        """Return the indices of the structural (non-prose) children."""
        return [
            i for i, child in enumerate(self.children) if child.tag not in PROSE_TAGS
        ]

    def layout(self) -> list[int]:
        """Return the indices of the children in the outline: all structural children except list entries."""
        kinds = {
            i: (child.tag, child.style)
            for i, child in enumerate(self.children)
            if child.tag not in PROSE_TAGS
        }
        if len(kinds) <= MOST_OF_ONE_KIND:
            return list(kinds)
        kind_counts = Counter(kinds.values())
        tags = {
            i: tag
            for i, (tag, style) in kinds.items()
            if kind_counts[tag, style] <= MOST_OF_ONE_KIND
        }
        tag_counts = Counter(tags.values())
        return [i for i, tag in tags.items() if tag_counts[tag] <= MOST_OF_ONE_TAG]


def parse_html(html: str) -> Node:
    """Parse HTML into a block tree, decoding character references and collapsing whitespace. ``<br>`` ends a block."""
    builder = _TreeBuilder()
    parts = MARKUP_PATTERN.split(html)
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.add_text(text)
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.add_text(parts[-1])
    builder.end_text()
    builder.uncover_headline()
    root = builder.open[0]
    _mark_surrounding_boilerplate(root)
    return root


def pack(tree: Node) -> bytes:
    """Serialise a tree as compressed JSON, omitting its text."""

    def to_fields(node: Node) -> list:
        return [
            node.tag,
            node.style,
            node.furniture,
            node.digest,
            node.chars,
            node.linked,
            node.children,
        ]

    return zlib.compress(
        json.dumps(tree, default=to_fields, separators=(",", ":")).encode(), 1
    )


def unpack(packed: bytes) -> Node:
    def build_node(fields: list) -> Node:
        return Node(*fields[:-1], [build_node(child) for child in fields[-1]])

    return build_node(json.loads(zlib.decompress(packed)))


def match_trees(tree: Node, template: Node) -> tuple[int, dict]:
    """Find the maximum-weight mapping between two layouts that preserves ancestry and sibling order.

    Uses simple tree matching (Yang, 1991). Elements match on tag, with extra weight for equal class and equal text.
    Returns the weight and a dict from each matched child's index to its template index and its subtree's mapping.
    """
    weight, mapping = _match_siblings(tree, template, tree.places(), template.places())
    same_prose = (
        {child.tag for child in tree.children}
        & {child.tag for child in template.children}
        & PROSE_TAGS
    )
    same_text = {child.digest for child in tree.children} & {
        child.digest for child in template.children
    } - {0}
    return (
        weight
        + 1
        + 2 * (tree.style == template.style)
        + len(same_prose)
        + len(same_text),
        mapping,
    )


def iter_text_slots(
    tree: Node,
    mapping: dict,
    path: str = "",
    subpath: str = "",
    in_boilerplate: bool = False,
) -> Iterator[tuple]:
    """Yield ``(slot, is_boilerplate, node)`` for each text node in document order.

    A slot is the ``path`` of the nearest layout element, as indices in the template, then ``|`` and the tags below it.
    """
    for i, child in enumerate(tree.children):
        is_boilerplate = in_boilerplate or child.furniture
        if child.tag == TEXT_TAG:
            yield f"{path}|{subpath}", is_boilerplate, child
        elif i in mapping:
            yield from iter_text_slots(
                child, mapping[i][1], f"{path}/{mapping[i][0]}", "", is_boilerplate
            )
        elif child.tag in PROSE_TAGS or subpath:
            yield from iter_text_slots(
                child, {}, path, f"{subpath}/{child.tag}.{child.style}", is_boilerplate
            )
        else:
            yield from iter_text_slots(
                child, {}, f"{path}/{child.tag}.{child.style}", "", is_boilerplate
            )


def _match_siblings(
    tree: Node,
    template: Node,
    left: list[int],
    right: list[int],
    anchor_attrs: tuple = ("subtree_digest", "style"),
) -> tuple[int, dict]:
    """Align the children of ``tree`` at the indices ``left`` with those of ``template`` at the indices ``right``.

    Long sequences are split at anchors: siblings whose value for one of ``anchor_attrs`` is unique on both sides.
    Without anchors they are paired from both ends, so that elements after a list match regardless of its length.
    """
    if len(left) * len(right) <= MAX_SIBLING_PAIRS:
        return _match_all_pairs(tree, template, left, right)
    if anchor_attrs:
        left_keys = [getattr(tree.children[i], anchor_attrs[0]) for i in left]
        right_keys = [getattr(template.children[j], anchor_attrs[0]) for j in right]
        segments, left_start, right_start = [], 0, 0
        for i, j in _find_anchors(left_keys, right_keys):
            segments += [
                (left[left_start:i], right[right_start:j]),
                ([left[i]], [right[j]]),
            ]
            left_start, right_start = i + 1, j + 1
        segments.append((left[left_start:], right[right_start:]))
    else:
        n_pairs = min(len(left), len(right))
        segments = [
            ([left[i]], [right[i]])
            for i in range(-(n_pairs // 2), n_pairs - n_pairs // 2)
        ]
    matches = [
        _match_siblings(tree, template, *segment, anchor_attrs[1:])
        for segment in segments
    ]
    return sum(weight for weight, _ in matches), {
        i: match for _, mapping in matches for i, match in mapping.items()
    }


def _match_all_pairs(
    tree: Node, template: Node, left: list[int], right: list[int]
) -> tuple[int, dict]:
    prev_row = [(0, None)] * (len(right) + 1)
    for i in left:
        row = [(0, None)]
        for column, j in enumerate(right):
            best = max(prev_row[column + 1], row[column], key=lambda cell: cell[0])
            if tree.children[i].tag == template.children[j].tag:
                weight, child_mapping = match_trees(
                    tree.children[i], template.children[j]
                )
                if prev_row[column][0] + weight > best[0]:
                    best = prev_row[column][0] + weight, (
                        i,
                        j,
                        child_mapping,
                        prev_row[column][1],
                    )
            row.append(best)
        prev_row = row
    (weight, backpointer), mapping = prev_row[-1], {}
    while backpointer:
        i, j, child_mapping, backpointer = backpointer
        mapping[i] = j, child_mapping
    return weight, mapping


def _find_anchors(left_keys: list, right_keys: list) -> list[tuple[int, int]]:
    """Return the longest increasing subsequence of index pairs whose key is unique on each side (patience sorting)."""
    left_counts = Counter(left_keys)
    right_counts = Counter(right_keys)
    right_index = {
        key: j
        for j, key in enumerate(right_keys)
        if left_counts[key] == right_counts[key] == 1
    }
    tails, predecessors = [], {}
    for pair in (
        (i, right_index[key]) for i, key in enumerate(left_keys) if key in right_index
    ):
        length = bisect_left(tails, pair[1], key=lambda tail: tail[1])
        predecessors[pair] = tails[length - 1] if length else None
        tails[length : length + 1] = [pair]
    anchors = tails[-1:]
    while anchors and predecessors[anchors[-1]]:
        anchors.append(predecessors[anchors[-1]])
    return anchors[::-1]


class _TreeBuilder:
    """Tracks the open block elements, the text since the last block boundary, and any inline element that hides text.

    If that inline element is never closed, it ends with its enclosing block.
    """

    def __init__(self) -> None:
        self.open = [Node("body")]
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        self.muted_by = ""
        self.muted_depth = 0
        self.open_in_muted = Counter()
        self.headlines, self.around_headline = 0, []

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.muted_depth and (self.muted_by in HIDDEN_TAGS or tag not in BLOCK_TAGS):
            self.muted_depth += tag == self.muted_by
            self.open_in_muted[tag] += 1
        elif tag in BLOCK_TAGS:
            self._start_block(tag, *_classify_element(tag, attributes))
        elif tag in ("br", "hr"):
            self.end_text()
        elif tag in HIDDEN_TAGS or (
            tag not in NO_CONTENT_TAGS
            and self.open[-1].tag != "pre"
            and _classify_element(tag, attributes)[1]
        ):
            self.muted_by, self.muted_depth = tag, int(not attributes.endswith("/"))
            self.open_in_muted.clear()
        elif tag == "a":
            self.in_link = True

    def end_tag(self, tag: str) -> None:
        if self.muted_depth and (
            self.open_in_muted[tag] or all(node.tag != tag for node in self.open)
        ):
            self.muted_depth -= tag == self.muted_by
            self.open_in_muted[tag] -= self.open_in_muted[tag] > 0
        elif tag in BLOCK_TAGS:
            self.end_text()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    del self.open[depth:]
                    break
        elif tag == "a":
            self.in_link = False

    def add_text(self, text: str) -> None:
        if not self.muted_depth:
            self.parts.append(
                unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.linked += self.in_link * len(text)

    def end_text(self) -> None:
        self.muted_depth = 0
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                text_stats = (
                    xxh32_intdigest(text.encode()),
                    len(text),
                    min(self.linked, len(text)),
                )
                self.open[-1].children.append(
                    Node(TEXT_TAG, "", False, *text_stats, text=text)
                )
            self.parts, self.linked = [], 0

    def uncover_headline(self) -> None:
        """If no ``h1`` is visible and just one is in an article, clear attribute-based boilerplate flags above it."""
        flagged_ancestors = [node for node in self.around_headline if node.furniture]
        if (
            flagged_ancestors
            and self.headlines == 1
            and not any(node.tag == "h1" for node in self.open[0].walk())
        ):
            for node in flagged_ancestors:
                node.furniture = node.tag in BOILERPLATE_TAGS

    def _start_block(self, tag: str, style: str, is_flagged: bool) -> None:
        self.end_text()
        while (
            self.open[-1].tag in IMPLIED_END_TAGS.get(tag, {"p"})
            or len(self.open) > MAX_DEPTH
        ):
            self.open.pop()
        if tag in ("article", "main", "h1"):
            # Some sites wrap the whole page in a form, or the main element in something like "content-sidebar-wrap".
            for ancestor in (
                node for node in self.open if node.tag == "form" or tag == "main"
            ):
                ancestor.furniture = False
        is_article_header = tag in ("header", "h1") and any(
            node.tag == "article" for node in self.open
        )
        if is_article_header and tag == "h1":
            self.headlines, self.around_headline = self.headlines + 1, self.open[:]
        node = Node(
            tag,
            style,
            (is_flagged or tag in BOILERPLATE_TAGS)
            and tag != "main"
            and not is_article_header,
        )
        self.open[-1].children.append(node)
        self.open.append(node)


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role without digits, and whether its attributes mark it hidden or boilerplate.

    The id of a heading is ignored, since it usually repeats the heading's words, as in "related-work".
    """
    if not attributes or not HINT_ATTRIBUTE_PATTERN.search(attributes):
        return "", False
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in ATTRIBUTE_PATTERN.findall(attributes)
    }
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(values.get(key, "") for key in keys)
    words = _extract_hint_words(names)
    camel_parts = (
        []
        if names.islower()
        else _extract_hint_words(CAMEL_CASE_BOUNDARY.sub("-", names))
    )
    is_hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    return "-".join(words), is_hidden or not BOILERPLATE_WORDS.isdisjoint(
        words + camel_parts
    )


def _extract_hint_words(names: str) -> list[str]:
    relevant_names = (
        name for name in names.lower().split() if not name.startswith(LAYOUT_PREFIXES)
    )
    return re.findall("[a-z]+", " ".join(relevant_names))


def _mark_surrounding_boilerplate(root: Node) -> None:
    """If articles, or else the main element, contain over a quarter of the text, mark the rest as boilerplate."""

    def count_chars(node: Node) -> int:
        return sum(descendant.chars for descendant in node.walk())

    def mark_outside_tag(node: Node, tag: str) -> bool:
        if not node.furniture and node.tag != tag:
            node.furniture = not any(
                [mark_outside_tag(child, tag) for child in node.children]
            )
        return not node.furniture

    visible = list(root.walk())
    for tag in ("article", "main"):
        if 4 * sum(count_chars(node) for node in visible if node.tag == tag) > sum(
            node.chars for node in visible
        ):
            mark_outside_tag(root, tag)
            return

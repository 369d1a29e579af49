"""Parse HTML into text blocks and enclosing elements, and separate content from boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, compress
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag categories. Tags not listed in any of these sets are treated as inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
WIDGET_TAGS = frozenset("audio button canvas object select svg template video".split())
CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure hgroup html main ol section "
    "summary table tbody tfoot thead tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TRAILING_UNQUOTED_VALUE_RE = re.compile(r"""=\s*[^\s"'=]*\Z""")
# Python rejects integers with thousands of digits, and eight already exceed the maximum code point.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Names such as "has-sidebar" describe a wrapper's layout, so their tokens are ignored.
_NAME_TOKEN_RE = re.compile(r"(?:has|no|with)[-_]\S+|([a-z]+)")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning blocks ``start`` to ``end``, with two hashes of its subtree.

    ``digest`` is a content hash of tags and text only, so a menu hashes the same regardless of
    which entry is highlighted. ``shape`` is a structural hash that excludes text, since ad text
    varies by page. It combines the ``path`` of tags and name tokens from the root with the
    distinct structural hashes of the ``children``, ignoring how often each occurs.
    """

    tag: str
    is_furniture: bool
    is_article: bool
    start: int
    path: int = 0
    end: int = 0
    digest: int = 0
    shape: int = 0
    children: set[int] = field(default_factory=set)

    @property
    def key(self) -> int:
        """The content hash as a signed integer, odd if and only if the tag is a prose tag."""
        return self.digest >> 2 << 1 | (self.tag in PROSE_TAGS)

    @property
    def shape_key(self) -> int:
        """The structural hash as a negative integer, so it never collides with a ``key``."""
        return ~(self.shape >> 1)

    def holds(self, other: Element | None) -> bool:
        """Return whether this element contains all the text of ``other``."""
        return other is not None and self.start <= other.start and other.end <= self.end


class PageSignature(NamedTuple):
    """A page's ``article`` hash, all its ``keys``, and the structural keys with article text."""

    article: int
    keys: list[int]
    article_keys: list[int]


class ParsedPage:
    """A page's text ``blocks`` in document order and its non-empty ``elements`` in post-order.

    The parser tolerates unclosed, doubly closed and misnested tags at any depth.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._containers: list[Element] = []
        self._is_link: list[bool] = []
        self._open = [Element("", False, False, 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by = ""
        self._muted_depth = 0
        self._muted_nesting = 0
        position = 0
        while markup := _MARKUP_RE.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in RAW_TEXT_TAGS:
                end_match = re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I).search(
                    html, position
                )
                position = position if _is_self_closing(attributes) else end_match.end()
            else:
                self._start_tag(tag, attributes)
        self._text(html[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self._open[0].end = len(self.blocks)

    def main_text(self, template: Collection[int] = ()) -> tuple[str, int]:
        """Return the newline-joined article blocks and the number of template blocks removed.

        Subtrees whose key is in ``template`` are removed first, then boilerplate identified by the
        markup. The remaining text is restricted to the marked article. If no article is marked,
        the region around the headline is used instead, excluding link lists.
        """
        sizes, n_template_blocks = self._article_sizes(template)
        return "\n".join(compress(self.blocks, sizes)), n_template_blocks

    def outline(self) -> PageSignature:
        """Compute the page's signature for template detection, using only its own markup."""
        sizes, _ = self._article_sizes(())
        offsets = [0, *accumulate(sizes)]
        containers = [
            element for element in self.elements if element.tag not in PROSE_TAGS
        ]
        return PageSignature(
            xxh3_64_intdigest("\n".join(compress(self.blocks, sizes)).encode()) >> 1,
            sorted({e.key for e in self.elements} | {e.shape_key for e in containers}),
            sorted(
                {e.shape_key for e in containers if offsets[e.end] > offsets[e.start]}
            ),
        )

    def _article_sizes(self, template: Collection[int]) -> tuple[list[int], int]:
        """Return the block lengths (0 outside the article) and the number of template blocks."""
        lengths = list(map(len, self.blocks))
        core = self._core(lengths)
        removable = [element for element in self.elements if not element.holds(core)]
        template_mask = self._covered(
            self._matching(removable, template, core) if template else ()
        )
        boilerplate_mask = self._covered(
            element for element in removable if element.is_furniture
        )
        if title := self._title_in(core):
            boilerplate_mask[title.start] = False
        sizes = _mask_sizes(_mask_sizes(lengths, template_mask), boilerplate_mask)

        article = self._article(sizes)
        sizes = _mask_outside_region(sizes, article)
        if article is None or article.tag != "article":
            sizes = _mask_sizes(sizes, self._is_link)
            sizes = _mask_outside_region(sizes, self._around_headline(sizes))
        return sizes, sum(template_mask)

    def _matching(
        self, elements: list[Element], template: Collection[int], core: Element | None
    ) -> list[Element]:
        """Return the elements that match the template by content hash or structural hash.

        Structural matches are a weaker signal. They are ignored inside an ``<article>`` region,
        and inside any other content region if they would leave no more than the headline.
        """
        by_content = [element for element in elements if element.key in template]
        by_structure = [
            element for element in elements if element.shape_key in template
        ]
        region = core or self._open[0]
        n_remaining = self._covered(by_content + by_structure)[
            region.start : region.end
        ].count(False)
        if region.tag == "article" or n_remaining < 2:
            by_structure = [
                element for element in by_structure if not region.holds(element)
            ]
        return by_content + by_structure

    def _core(self, lengths: list[int]) -> Element | None:
        """Find the content element to preserve even inside a boilerplate wrapper such as a form."""
        content_sizes = _mask_sizes(
            lengths, self._covered(e for e in self.elements if e.is_furniture)
        )
        if region := self._article(content_sizes) or self._around_headline(
            content_sizes
        ):
            return region
        if self._title_in(region := self._article(lengths)):
            return region
        region = region or self._around_headline(lengths)
        return (
            region
            if region
            and 4 * sum(content_sizes) < sum(_mask_outside_region(lengths, region))
            else None
        )

    def _title_in(self, region: Element | None) -> Element | None:
        titles = (element for element in self.elements if element.tag == "h1")
        return region and next(filter(region.holds, titles), None)

    def _article(self, sizes: list[int]) -> Element | None:
        """Find the innermost marked article containing over half the text of the largest one."""
        offsets = [0, *accumulate(sizes)]
        articles = [
            (e, offsets[e.end] - offsets[e.start])
            for e in self.elements
            if e.is_article
        ]
        largest, max_size = max(articles, key=lambda pair: pair[1], default=(None, 0))
        return next(
            (e for e, size in articles if 2 * size > max_size and largest.holds(e)),
            None,
        )

    def _around_headline(self, sizes: list[int]) -> Element | None:
        """Find the innermost element with the headline and the longest run of sibling paragraphs.

        Comments and teasers each have their own container, so they only form short runs.
        """
        headings = [
            e for e in self.elements if e.tag in ("h1", "h2") and sizes[e.start]
        ]
        if not headings:
            return None
        run_sizes = Counter()
        for container, size in zip(self._containers, sizes, strict=True):
            run_sizes[container] += size
        required = (
            min(headings, key=lambda heading: heading.tag),
            max(run_sizes, key=run_sizes.get),
        )
        offsets = [0, *accumulate(sizes)]
        ancestors = (
            e
            for e in self.elements
            if all(map(e.holds, required)) and e.tag not in HEADING_TAGS
        )
        return next(
            (
                e
                for e in ancestors
                if 4 * (offsets[e.end] - offsets[e.start]) > offsets[-1]
            ),
            None,
        )

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        depth_deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_boilerplate, is_main, tokens = (
            _classify_attributes(attributes) if attributes else (False, False, "")
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            # A heading's id is derived from its text, so it does not indicate the heading's role.
            is_boilerplate = tag in BOILERPLATE_TAGS or (
                is_boilerplate and tag not in HEADING_TAGS
            )
            is_article = is_main or tag in ("article", "main")
            path_segment = tag if tag in PROSE_TAGS else f"{tag} {tokens}"
            path_hash = xxh3_64_intdigest(path_segment.encode(), self._open[-1].path)
            self._open.append(
                Element(tag, is_boilerplate, is_article, len(self.blocks), path_hash)
            )
            self._open_tags[tag] += 1
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in VOID_TAGS or _is_self_closing(attributes):
            return
        elif self._muted_by:
            self._muted_nesting += tag == self._muted_by
        elif is_boilerplate or tag in WIDGET_TAGS:
            self._muted_by, self._muted_depth, self._muted_nesting = (
                tag,
                len(self._open),
                1,
            )
        elif tag == "a":
            self._in_link = True

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._close().tag != tag:
                pass
        elif tag == self._muted_by:
            self._muted_nesting -= 1
            if not self._muted_nesting:
                self._muted_by = ""
        elif tag == "a":
            self._in_link = False

    def _close(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if len(self._open) < self._muted_depth:
            self._muted_by = ""
        element.end = len(self.blocks)
        if element.end > element.start:
            element.digest = xxh3_64_intdigest(element.tag.encode(), element.digest)
            element.shape = xxh3_64_intdigest(
                sum(element.children).to_bytes(16), element.path
            )
            self._absorb(element.digest.to_bytes(8))
            self._open[-1].children.add(element.shape)
            self.elements.append(element)
        return element

    def _text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(_decode_entities(text))
            self._link_chars += self._in_link * len(self._pieces[-1])

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if block := " ".join("".join(self._pieces).split()):
            tag = self._open[-1].tag
            link_density = self._link_chars / len(block)
            self.blocks.append(block)
            self._containers.append(
                self._open[-2 if tag in PROSE_TAGS and tag != "td" else -1]
            )
            self._is_link.append(
                tag != "h1" and link_density > (0.8 if tag == "p" else 0.5)
            )
            self._absorb(block.encode())
        self._pieces, self._link_chars = [], 0

    def _absorb(self, content: bytes) -> None:
        self._open[-1].digest = xxh3_64_intdigest(content, self._open[-1].digest)


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash that is not part of a value, as it is in ``<script src=/code/>``."""
    return attributes.endswith("/") and not _TRAILING_UNQUOTED_VALUE_RE.search(
        attributes
    )


def _mask_sizes(sizes: list[int], drop_mask: list[bool]) -> list[int]:
    return [0 if drop else size for size, drop in zip(sizes, drop_mask, strict=True)]


def _mask_outside_region(sizes: list[int], region: Element | None) -> list[int]:
    if region is None:
        return sizes
    return (
        [0] * region.start
        + sizes[region.start : region.end]
        + [0] * (len(sizes) - region.end)
    )


def _classify_attributes(attributes: str) -> tuple[bool, bool, str]:
    """Return an element's boilerplate flag, main-content flag and class, id and role tokens."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    if values.keys() <= {"href", "src", "lang"}:
        return False, False, ""
    tokens = _NAME_TOKEN_RE.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = (
        "hidden" in values
        or _HIDDEN_STYLE_RE.search(values.get("style", "")) is not None
    )
    is_boilerplate = is_hidden or not BOILERPLATE_KEYWORDS.isdisjoint(tokens)
    return is_boilerplate, values.get("role") == "main", " ".join(tokens)

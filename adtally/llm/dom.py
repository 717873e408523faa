"""Parse HTML pages into a simplified DOM: a tree of block elements with the text between their tags as leaves."""

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from adtally.llm import markup

# Node kinds and their tags. Any other block element defaults to "box".
NODE_KINDS = {
    "text": "",
    "box": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quotation": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "section": "section",
}

# Semantic roles and the keywords that hint at them in a tag name or a class, id, role or itemprop attribute.
HINT_KEYWORDS = {
    "content": "article articlebody body content entry main post story text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager skip toolbar links",
    "header": "header masthead topbar logo brand branding",
    "footer": "footer foot contentinfo copyright legal colophon imprint address",
    "sidebar": "aside sidebar side rail widget widgets complementary",
    "related": "related recommended popular trending more teaser teasers share sharing social tags",
    "advert": "ad ads adv advert adverts advertisement advertising adslot sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay disclaimer paywall",
    "form": "form fieldset search login signin signup subscribe newsletter",
    "comments": "comment comments commentlist reply replies respond responses discussion feedback",
    "byline": "byline author meta dateline timestamp",
}

_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rb rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_CONTAINER_TAGS = frozenset(
    "address aside center details dialog div fieldset footer form header hgroup menu nav".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("button input select".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist map object select svg template video".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tag -> (open elements it implicitly closes in addition to <p>, scope elements that stop the search).
_AUTO_CLOSE_RULES = {
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    "tr": (["tr"], ["table"]),
}

_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(NODE_KINDS.values()) for tag in tags.split()
}
_KEYWORD_TO_HINT_BIT = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_TEXT, _BOX = 0, 1
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """An element or text node. ``look`` is a signature ID shared by elements with the same tag and first class."""

    parent: int
    kind: int
    cues: int = 0
    look: int = 0
    link_chars: int = 0
    text: str = ""


class _OpenElement(NamedTuple):
    """An unclosed element. Its text attaches to ``node``: its own node if ``is_block``, otherwise an ancestor's."""

    name: str
    node: int
    is_block: bool
    linked: bool = False
    hidden: bool = False


class Forest:
    """The nodes of multiple pages in document order, with one root per page. Elements without text are omitted.

    ``ends`` holds the exclusive end index of each node's subtree, and ``controls`` the node index of each form control.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.nodes: list[Node] = []
        self.ends: list[int] = []
        self.controls: list[int] = []
        self.roots: list[int] = []
        self._looks: dict[tuple[str, ...], int] = {}
        for page in pages:
            self._add_page(page or "")

    def _add_page(self, page: str) -> None:
        self.roots.append(len(self.nodes))
        self._open = [_OpenElement("", self._add(Node(-1, _BOX)), is_block=True)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = 0
        after_break = False
        for text, tag, is_end_tag, raw_attrs in markup.iter_tags(
            page.removeprefix("\ufeff")
        ):
            if text:
                self._read(text)
                after_break = after_break and text.isspace()
            if not tag or tag in _IMPLIED_TAGS:
                continue
            if tag in _VOID_TAGS:
                self._pass(tag, after_break)
                after_break = after_break or tag == "br"
            elif is_end_tag:
                self._close(tag)
            else:
                self._start(tag, raw_attrs)
        self._close_from(0)

    def _add(self, node: Node) -> int:
        self.nodes.append(node)
        self.ends.append(len(self.nodes))
        return len(self.nodes) - 1

    def _read(self, text: str) -> None:
        if not self._open[-1].hidden:
            self._run.append(markup.decode_entities(text))
            if self._open[-1].linked:
                self._link_chars += len(self._run[-1].strip())

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(
                    Node(
                        self._open[-1].node,
                        _TEXT,
                        0,
                        0,
                        min(self._link_chars, len(text)),
                        text,
                    )
                )
            self._run, self._link_chars = [], 0

    def _pass(self, tag: str, after_break: bool) -> None:
        """Handle a void element. A single <br> is whitespace; a second consecutive one ends the text node."""
        if tag == "hr" or tag == "br" and after_break:
            self._end_run()
        elif tag == "br":
            self._read(" ")
        elif tag in _CONTROL_TAGS:
            self.controls.append(self._open[-1].node)

    def _start(self, tag: str, raw_attrs: str) -> None:
        if is_block := self._is_block(tag):
            self._end_implied(tag)
        elif tag == "a" and self._open[-1].name == "a":
            self._close(tag)
        elif raw_attrs.endswith("/") and tag in _NON_TEXT_TAGS:
            return

        _, node, _, in_link, hidden = self._open[-1]
        should_parse = raw_attrs and (
            is_block or "hidden" in raw_attrs or "none" in raw_attrs
        )
        attrs = markup.parse_attributes(raw_attrs) if should_parse else {}
        hidden_by_attrs = (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
        )
        hidden = hidden or hidden_by_attrs or tag in _NON_TEXT_TAGS
        if tag in _CONTROL_TAGS:
            self.controls.append(node)
        if is_block := is_block and not hidden:
            self._end_run()
            node = self._add(self._element(node, tag, attrs))
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                node,
                is_block,
                in_link or tag == "a" and "href" in raw_attrs.lower(),
                hidden,
            )
        )

    def _is_block(self, tag: str) -> bool:
        """Check whether a tag starts a block. Unknown tags do, except in <p>; tags in non-text elements never do."""
        if (
            tag in _INLINE_TAGS
            or tag in _NON_TEXT_TAGS
            or self._open[-1].hidden
            and self._innermost(_NON_TEXT_TAGS)
        ):
            return False
        return tag in _TAG_TO_KIND or tag in _CONTAINER_TAGS or not self._depths["p"]

    def _element(self, parent: int, tag: str, attrs: dict[str, str]) -> Node:
        hint_mask = _KEYWORD_TO_HINT_BIT.get(tag, 0)
        signature = (tag,)
        if attrs:
            attr_text = " ".join(
                attrs.get(attribute, "")
                for attribute in ("class", "id", "role", "itemprop")
            )
            for word in _ATTRIBUTE_WORD_PATTERN.findall(attr_text):
                hint_mask |= _KEYWORD_TO_HINT_BIT.get(word.lower(), 0)
            signature = (tag, *attrs.get("class", "").split()[:1])
        return Node(
            parent,
            _TAG_TO_KIND.get(tag, _BOX),
            hint_mask,
            self._looks.setdefault(signature, len(self._looks) + 1),
        )

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _end_implied(self, tag: str) -> None:
        if self._depths["p"]:
            self._close_from(self._depths["p"][-1])
        if tag in _AUTO_CLOSE_RULES:
            close_depth, scope_depth = map(self._innermost, _AUTO_CLOSE_RULES[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        elif self._open[-1].name in _HEADING_TAGS and (
            tag == "p" or tag in _HEADING_TAGS
        ):
            self._close_from(len(self._open) - 1)

    def _close(self, tag: str) -> None:
        depths = self._depths[tag]
        depth = (
            depths[-1]
            if depths
            else self._innermost(_HEADING_TAGS) if tag in _HEADING_TAGS else 0
        )
        if not depth:
            if tag == "p":
                self._end_run()
        # A formatting end tag such as </b> does not close a block that was opened inside the element.
        elif (
            tag not in _INLINE_TAGS
            or tag == "a"
            or self._open[depth].node == self._open[-1].node
        ):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node, is_block, _, _ = self._open[-1]
            if is_block:
                self._end_run()
                self.ends[node] = len(self.nodes)
                if tag and node == len(self.nodes) - 1:
                    self._drop_last()
            if self._open.pop().name:
                self._depths[tag].pop()

    def _drop_last(self) -> None:
        """Remove the last node, an element without text. If it had form controls, its parent inherits one."""
        parent = self.nodes.pop().parent
        had_controls = False
        self.ends.pop()
        while self.controls and self.controls[-1] == len(self.nodes):
            had_controls = self.controls.pop() is not None
        if had_controls:
            self.controls.append(parent)

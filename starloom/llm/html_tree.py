"""Parse a web page into a tree of block elements and text nodes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# The attribute that labels an element and its descendants as "content" or "clutter" (boilerplate).
LABEL_ATTRIBUTE = "data-starloom"
TEXT = "#text"

# Block elements, grouped by semantic role.
KINDS = {
    TEXT: TEXT,
    "box": "div section center details fieldset hgroup",
    "article": "article",
    "main": "main",
    "menu": "nav menu search",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form",
    "control": "button label legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote summary",
    "figure": "figure figcaption caption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
}
# Keywords in a class, id or role that indicate an element's purpose. The last group marks content.
HINTS = {
    "comments": "comment comments commentlist reply replies respond discussion disqus feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle adslot sponsor "
    "sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert alertdialog popup modal overlay dialog "
    "paywall disclaimer",
    "form": "newsletter subscribe signup login search form",
    "share": "share sharing social follow",
    "related": "related recommended popular trending teaser teasers tags",
    "menu": "nav navbar navigation topnav menu menubar breadcrumb breadcrumbs crumbs pagination "
    "pager skip toolbar",
    "sidebar": "sidebar side aside widget widgets rail complementary",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "header": "header head masthead topbar top logo",
    "content": "article content post entry story main body text prose",
}

_TAG_TO_KIND = {tag: kind for kind, tags in KINDS.items() for tag in tags.split()}
_WORD_TO_HINT = {word: hint for hint, words in HINTS.items() for word in words.split()}
_NON_RENDERED_TAGS = set(
    "script style title template noscript noframes svg iframe object canvas video audio select "
    "datalist textarea".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_TAGS = ("html", "head", "body")
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": set(_TAG_TO_KIND) - {"button", "label"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Tree:
    """Nodes in document order, stored as parallel lists. Node 0 is the root and has parent -1.

    ``hints`` holds each node's first boilerplate hint (or None) and whether it has a content hint.
    """

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    kinds: list[str] = field(default_factory=list)
    hints: list[tuple[str | None, bool]] = field(default_factory=list)
    labels: list[str | None] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)


def parse_page(html: str) -> Tree:
    """Parse any string as HTML, skipping content that a browser would not render."""
    builder = _TreeBuilder()
    # HTMLParser rejects unknown "<![" sections, which browsers treat as comments.
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    builder.close()
    return builder.tree


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tree = Tree()
        self._open: list[tuple[str, int]] = []
        self._n_open: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_link_chars = 0
        self._in_link = False
        # The hidden element currently being skipped, and the open tag counts for its subtree.
        self._hidden: str | None = None
        self._n_hidden: Counter[str] = Counter()
        self._open.append(("", self._add("box")))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag in _IMPLICITLY_CLOSED_BY.get(self._hidden, ())
            and self._n_hidden.total() == 1
        ):
            self._hidden = None
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
        elif self._hidden:
            self._n_hidden[tag] += 1
        elif tag in _NON_RENDERED_TAGS or _is_hidden(attributes := dict(attrs)):
            self._hidden, self._n_hidden = tag, Counter([tag])
        else:
            hints = _extract_hints(attributes)
            if tag in _TAG_TO_KIND or hints[0] and self._stands_alone():
                self._start_block(tag, hints, attributes.get(LABEL_ATTRIBUTE))
            self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._hidden and self._n_hidden[tag]:
            self._n_hidden[tag] -= 1
            if not self._n_hidden[self._hidden]:
                self._hidden = None
            return
        if self._hidden and (tag == "p" or not self._n_open[tag]):
            return
        self._hidden = None
        if self._n_open[tag]:
            self._end_run()
            while self._pop() != tag:
                pass
        elif tag in _TAG_TO_KIND:
            self._end_run()
        self._in_link &= tag != "a" and tag not in _IMPLICITLY_CLOSED_BY

    def handle_data(self, data: str) -> None:
        if not self._hidden and (self._run or not data.isspace()):
            self._run.append(data)
            self._run_link_chars += len(data) * self._in_link

    def close(self) -> None:
        # Discard a truncated trailing tag or comment, which would otherwise be parsed as text.
        if re.match("<[a-zA-Z/!]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_run()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line and column tracking, which is unused here."""
        return end

    def _stands_alone(self) -> bool:
        """Return whether an inline element here would start between blocks, not mid-sentence."""
        return not self._run and self.tree.kinds[self._open[-1][1]] in (
            "box",
            "article",
            "main",
        )

    def _start_block(
        self, tag: str, hints: tuple[str | None, bool], label: str | None
    ) -> None:
        self._end_run()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._pop()
        self._open.append((tag, self._add(_TAG_TO_KIND.get(tag, "box"), hints, label)))
        self._n_open[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(
                    TEXT, text=text, link_chars=min(self._run_link_chars, len(text))
                )
            self._run, self._run_link_chars = [], 0

    def _add(
        self,
        kind: str,
        hints: tuple[str | None, bool] = (None, False),
        label: str | None = None,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        tree = self.tree
        tree.parents.append(self._open[-1][1] if self._open else -1)
        tree.depths.append(len(self._open))
        tree.kinds.append(kind)
        tree.hints.append(hints)
        tree.labels.append(label)
        tree.texts.append(text)
        tree.link_chars.append(link_chars)
        return len(tree.kinds) - 1


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


def _extract_hints(attributes: dict[str, str | None]) -> tuple[str | None, bool]:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    if not names:
        return None, False
    matched_hints = {
        _WORD_TO_HINT.get(part.lower()) for part in _NAME_PARTS.findall(names)
    }
    boilerplate_hint = next(
        (hint for hint in HINTS if hint in matched_hints and hint != "content"), None
    )
    return boilerplate_hint, "content" in matched_hints

"""Parse a batch of HTML pages into a single array-backed tree whose leaves are text blocks."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from html import unescape
from typing import NamedTuple

# Block-level tags, grouped by node kind. A custom element that contains one of them is also block-level.
KINDS = {
    "box": "div center details fieldset hgroup",
    "section": "section",
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary caption figcaption",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl table figure",
    "row": "thead tbody tfoot tr th",
    "item": "li dt dd td",
    "header": "header",
    "furniture": "nav menu footer aside form dialog address button select",
}
# Keywords in class names, ids and roles that indicate boilerplate, ordered from weakest hint to strongest.
HINTS = {
    "header": "header masthead topbar brand logo",
    "furniture": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer foot contentinfo copyright "
    "legal sidebar side aside rail widget complementary related recommended popular trending share sharing social tags "
    "byline meta search login signup subscribe newsletter form",
    "notice": "notice cookie cookies consent gdpr alert banner modal popup overlay dialog paywall disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "comment": "comment comments reply replies responses discussion thread feedback",
}
# Hint keywords that are also article topics, so they can appear in the names of content elements.
AMBIGUOUS_WORDS = (
    "advertising banner brand consent cookies copyright discussion feedback foot form legal menu navigation popular "
    "promotion rail recommended related responses search share sharing side social thread"
).split()
CONTENT_WORDS = frozenset(
    "article content main post entry story body text prose".split()
)
# Name prefixes that describe an element's state or topic rather than its role: `has-sidebar`, `tag-social`.
STATE_WORDS = frozenset("has with no without tag category".split())
# Open elements that each start tag closes implicitly, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Inline elements that have an end tag, so their attributes apply to the enclosed text.
PHRASING_TAGS = frozenset(
    "a abbr b cite code em font i ins label mark s small span strong sub sup time u".split()
)
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

KIND_NAMES = ("page", "text", "phrase", *KINDS)
HINT_NAMES = ("none", *HINTS, "hidden")
_KIND_BY_TAG = {
    tag: KIND_NAMES.index(kind) for kind, tags in KINDS.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: HINT_NAMES.index(hint)
    for hint, words in HINTS.items()
    for word in words.split()
}
_ADVERT = HINT_NAMES.index("advert")
_HIDDEN = HINT_NAMES.index("hidden")

# Excluded from the page text: raw text elements, which end at the first end tag, and embedded markup, which may nest.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|noembed|noframes|iframe"
_EMBEDDED_TAGS = frozenset("svg video audio canvas object template datalist".split())
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^<>]*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integers with thousands of digits, and such references are not valid characters anyway.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)


class ElementHints(NamedTuple):
    """Signals from an element's names: the strongest boilerplate `hint`, and whether any name suggests content.

    `doubt` is 1 if the hint comes from an ambiguous word, and 2 if that word is only in the id, as in a heading anchor.
    """

    hint: int = 0
    doubt: int = 0
    sounds_like_content: bool = False
    has_name: bool = False


_NO_HINTS = ElementHints()


class Forest:
    """Parsed pages as parallel lists with one entry per node, in document order. Node 0 is the parent of all pages.

    A hinted inline element within other text becomes a phrase node under that text's node. `pieces` maps each such
    block to its segments, as (node, unnormalized text) pairs.

    The parser accepts any string. Scripts, styles and comments are dropped, and unclosed elements end with their
    enclosing element.
    """

    def __init__(self, pages: Iterable[str]):
        self.parent = [0]
        self.depth = [0]
        self.kind = [0]
        self.purpose = [_NO_HINTS]
        self.text, self.link_chars = [""], [0]
        self.pieces: dict[int, list[tuple[int, str]]] = {}
        self.roots = []
        for html in pages:
            self.roots.append(self._add(0, KIND_NAMES.index("page")))
            self._parse(html, self.roots[-1])

    def block_text(self, node: int, keep_mask: Sequence[bool]) -> str:
        """Return a block's text, including only the phrases selected by `keep_mask`."""
        if node not in self.pieces:
            return self.text[node]
        return _normalize_whitespace(
            text
            for owner, text in self.pieces[node]
            if owner == node or keep_mask[owner]
        )

    def _add(
        self,
        parent: int,
        kind: int,
        hints: ElementHints = _NO_HINTS,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.kind.append(kind)
        self.purpose.append(hints)
        self.text.append(text)
        self.link_chars.append(min(link_chars, len(text)))
        return len(self.parent) - 1

    def _parse(self, html: str, root: int) -> None:
        stack = [("", root)]
        n_open = Counter()
        block = _Block()
        in_link = False
        tokens = list(_visible_tokens(html.removeprefix("\ufeff")))
        custom_blocks = _find_custom_blocks(tokens)
        for index, (is_end_tag, tag, attributes, text) in enumerate(tokens):
            if tag in _KIND_BY_TAG or index in custom_blocks:
                block = self._finish(block, stack[-1][1])
                if is_end_tag:
                    tag = stack[-1][0] if {tag, stack[-1][0]} <= HEADING_TAGS else tag
                    in_link, remaining = False, n_open[tag] - 1
                    while n_open[tag] > max(remaining, 0):
                        n_open[stack.pop()[0]] -= 1
                else:
                    while (
                        (top := stack[-1][0]) == "p"
                        or top in HEADING_TAGS
                        or top in IMPLIED_END_TAGS.get(tag, ())
                    ):
                        n_open[stack.pop()[0]] -= 1
                    kind = _KIND_BY_TAG.get(tag, _KIND_BY_TAG["div"])
                    stack.append(
                        (
                            tag,
                            self._add(
                                stack[-1][1],
                                kind,
                                _infer_element_hints(tag, attributes),
                            ),
                        )
                    )
                    n_open[tag] += 1
            elif tag == "hr" or tag == "br" and block.after_break:
                block = self._finish(block, stack[-1][1])
            elif tag:
                block.note_inline(tag, is_end_tag, attributes)
                in_link = not is_end_tag if tag == "a" else in_link
            if text:
                block.write(text, in_link)
        self._finish(block, stack[-1][1])

    def _finish(self, block: "_Block", parent: int) -> "_Block":
        """Flush `block` to the tree and return a new one. If all its text is hinted, it inherits the strongest hint."""
        if not block.has_text:
            return _Block()
        phrases = [run for run in block.runs if run.purpose.hint and run.has_text]
        hints = _NO_HINTS
        if not any(run.has_text and not run.purpose.hint for run in block.runs):
            phrases, hints = [], max(run.purpose for run in phrases)
        phrase_nodes = dict.fromkeys(phrases)
        text_runs = [run for run in block.runs if run not in phrase_nodes]
        text = _normalize_whitespace(part for run in text_runs for part in run.parts)
        link_chars = sum(run.link_chars for run in text_runs)
        node = self._add(parent, KIND_NAMES.index("text"), hints, text, link_chars)
        for run in phrases:
            kind = KIND_NAMES.index("phrase")
            phrase_nodes[run] = self._add(
                node,
                kind,
                run.purpose,
                _normalize_whitespace(run.parts),
                run.link_chars,
            )
        if phrases:
            self.pieces[node] = [
                (phrase_nodes.get(run, node), "".join(run.parts)) for run in block.runs
            ]
        return _Block()


class _TextRun:
    """A run of text inside a hinted inline element, or between two of them."""

    def __init__(self, hints: ElementHints = _NO_HINTS):
        self.purpose = hints
        self.link_chars = 0
        self.has_text = False
        self.parts: list[str] = []


class _Block:
    """A buffer for the text between two block boundaries."""

    def __init__(self):
        self.runs = [_TextRun()]
        self.hinted_tag = ""
        self.nesting = 0
        self.after_break = self.has_text = False

    def note_inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "br":
            self.runs[-1].parts.append(" ")
            self.after_break = True
        elif self.nesting:
            self.nesting += (tag == self.hinted_tag) * (-1 if is_end_tag else 1)
            if not self.nesting:
                self.runs.append(_TextRun())
        elif (
            (tag in PHRASING_TAGS or "-" in tag)
            and not is_end_tag
            and not attributes.endswith("/")
        ):
            if (hints := _infer_element_hints(tag, attributes)).hint:
                self.hinted_tag, self.nesting = tag, 1
                self.runs.append(_TextRun(hints))

    def write(self, markup: str, in_link: bool) -> None:
        if (run := self.runs[-1]).purpose.hint == _HIDDEN:
            return
        run.parts.append(
            text := unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", markup))
        )
        if text.strip():
            self.after_break, self.has_text, run.has_text = False, True, True
            run.link_chars += in_link * len(text)


def _normalize_whitespace(parts: Iterable[str]) -> str:
    return b" ".join("".join(parts).encode().split()).decode()


def _visible_tokens(html: str) -> Iterator[tuple[bool, str, str, str]]:
    """Yield (is_end_tag, tag name, attributes, trailing text) for each tag outside embedded markup."""
    parts = _MARKUP.split(html)
    embedded_tag = ""
    depth = 0
    yield False, "", "", parts[0]
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = (tag or "").lower()
        if (
            tag == embedded_tag if depth else tag in _EMBEDDED_TAGS and not is_end_tag
        ) and not attributes.endswith("/"):
            embedded_tag = tag
            depth = depth + (-1 if is_end_tag else 1)
        if not depth:
            yield bool(is_end_tag), tag, attributes, text


def _find_custom_blocks(tokens: Sequence[tuple[bool, str, str, str]]) -> set[int]:
    """Return the token indices of the start and end tags of custom elements that contain a block-level tag."""
    indices = set()
    start_indices = defaultdict(list)
    last_block_index = -1
    for index, (is_end_tag, tag, _, _) in enumerate(tokens):
        if tag in _KIND_BY_TAG:
            last_block_index = index
        elif "-" in tag and not is_end_tag:
            start_indices[tag].append(index)
        elif (
            "-" in tag
            and start_indices[tag]
            and (start := start_indices[tag].pop()) < last_block_index
        ):
            indices |= {start, index}
    return indices


def _infer_element_hints(tag: str, attributes: str) -> ElementHints:
    if not attributes and "-" not in tag:
        return _NO_HINTS
    # For duplicate attributes, keep the first occurrence.
    values = {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(attributes))
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(values.get("style", ""))
    ):
        return ElementHints(_HIDDEN)
    # A multi-word id on a heading is usually a slug of the heading text.
    if tag in HEADING_TAGS and len(_NAME_WORD.findall(values.get("id", ""))) > 1:
        del values["id"]
    names = [
        (attribute, name)
        for attribute in NAMING_ATTRIBUTES
        for name in values.get(attribute, "").split()
    ]
    hints, is_content, is_body = [], False, False
    for attribute, name in names + [("tag", tag)] * ("-" in tag):
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if words and words[0] not in STATE_WORDS:
            ambiguity = 2 if attribute == "id" else 1
            hints += [
                (_HINT_BY_WORD[word], ambiguity * (word in AMBIGUOUS_WORDS))
                for word in words
                if word in _HINT_BY_WORD
            ]
            is_content |= not CONTENT_WORDS.isdisjoint(words)
            is_body |= len(words) > 1 and CONTENT_WORDS.issuperset(words)
    hint = max((hint for hint, _ in hints), default=0)
    # An unambiguous content name like `article-body` overrides weaker hints on the element, such as `paywall`.
    if not hint or is_body and hint < _ADVERT:
        return ElementHints(0, 0, is_content, bool(names))
    return ElementHints(
        hint, min(ambiguity for _, ambiguity in hints), is_content, True
    )

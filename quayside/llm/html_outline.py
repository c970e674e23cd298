"""Lenient single-pass parsing of an HTML page into containers and text blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import filterfalse

# Container tags can hold an article, block tags start a new line, and void tags have no content.
CONTAINER_TAGS = frozenset(
    "article aside div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr li menu ol p pre summary table th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags, ARIA roles, and class or id words that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form label menu nav object select svg "
    "template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads aside banner consent disclaimer disqus gdpr masthead menu modal nav notice pagination "
    "paywall popup promo recommended related replies reply share signup social subscribe toolbar "
    "topbar trending".split()
)
# These identify boilerplate even as substrings of a longer word.
_BOILERPLATE_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|navbar|navigation|newsletter|sidebar|sponsor"
)

# A header belongs to the article, not the site, if it is inside one or named with one of these words.
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_PAGE_TAGS = frozenset(("html", "head", "body"))

# Text weight decays by this factor for each plain container between it and the one being scored.
_SCORE_DECAY = 0.6
_LANDMARK_BONUS = {"article": 2.0, "main": 1.2}
_HEADLINE_BONUS = 1.8

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_RAW_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<raw>{_RAW_TAGS})(?=[\s/>]).*?(?:</(?P=raw)[^>]*>|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as has-sidebar or tag-cookies describe the article, not the element's role.
_STATE_CLASS_PATTERN = re.compile(r"(?:has|is|no|with|tag|category)[-_]")
_WORD_BOUNDARY_PATTERN = re.compile(r"[-_]|(?<=[a-z])(?=[A-Z])|\d+\Z")
# int() rejects thousands of digits. Eight significant digits already exceed the largest code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

NUMBER_PATTERN = "[0-9]+"


def generalised(path: str) -> str:
    """Replace each number in ``path`` with *, since templates embed post ids in class names."""
    return re.sub(NUMBER_PATTERN, "*", path)


@dataclass(eq=False)
class Element:
    """An HTML element with its text statistics and its path segment, ``step``.

    ``is_furniture`` flags boilerplate. ``landmark`` is "article" or "main" if the tag or ARIA role
    matches. ``block_depth`` is the depth of the innermost enclosing block, including itself.
    """

    tag: str
    parent: Element | None
    step: str
    is_furniture: bool = False
    landmark: str | None = None
    in_landmark: bool = False
    block_depth: int = 0
    has_headline: bool = False
    links: int = 0
    prose: int = 0
    own_prose: int = 0
    score: float = 0.0

    @property
    def path(self) -> str:
        """The tag-and-class path from the root, built on demand to avoid quadratic memory use."""
        segments, element = [], self
        while element:
            segments.append(element.step)
            element = element.parent
        return "".join(reversed(segments))


@dataclass
class Outline:
    """A page's elements in pre-order, and its text blocks as lists of ``(element, text)`` runs."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", None, "body")]
    )
    blocks: list[list[tuple[Element, str]]] = field(default_factory=lambda: [[]])

    @classmethod
    def parse(cls, html: str) -> Outline:
        """Parse any string as HTML, closing open elements at EOF and ignoring unmatched end tags."""
        outline = cls()
        _OutlineParser(outline).read(html)
        outline._settle_furniture()
        outline._score()
        return outline

    def best(self) -> Element | None:
        """Return the top-scoring container, or None if the page has only boilerplate."""
        best = max(reversed(self._containers()), key=lambda element: element.score)
        return best if best.score else None

    def at(self, path: str) -> list[Element]:
        """Return the top-scoring container matching ``path`` and all that share its literal path.

        A * matches any number. A path ending in an unnamed ``div`` or ``td`` is ambiguous, so only
        its top-scoring match is returned.
        """
        matches = self._on(path) | self._on(path, generalised)
        candidates = [element for element in self._containers() if element in matches]
        best = max(candidates, key=lambda element: element.score, default=None)
        if best is None or path.endswith((">div", ">td")):
            return [element for element in candidates if element is best]
        exact_matches = self._on(best.path)
        return [element for element in candidates if element in exact_matches]

    def text(self, containers: Sequence[Element]) -> str:
        """Return the non-boilerplate text in ``containers``, one block per line in document order."""
        included = set(containers)
        for element in self.elements:
            if element.parent in included and not element.is_furniture:
                included.add(element)
        block_texts = (
            "".join(run for parent, run in block if parent in included)
            for block in self.blocks
        )
        return "\n".join(
            filter(None, (" ".join(block.split()) for block in block_texts))
        )

    def _on(self, path: str, transform: Callable[[str], str] = str) -> set[Element]:
        """Return the elements that match ``path`` after applying ``transform`` to their segments."""
        prefix_lengths = {None: 0}
        for element in self.elements:
            if (start := prefix_lengths.get(element.parent)) is not None:
                segment = element.step and transform(element.step)
                if path.startswith(segment, start):
                    prefix_lengths[element] = start + len(segment)
        return {
            element
            for element, end in prefix_lengths.items()
            if element and end == len(path)
        }

    def _containers(self) -> list[Element]:
        root, *descendants = self.elements
        return [
            root,
            *(
                el
                for el in descendants
                if el.tag in CONTAINER_TAGS and not el.is_furniture
            ),
        ]

    def _settle_furniture(self) -> None:
        """Flag link lists as boilerplate, unflag article wrappers, and propagate to descendants."""
        root, *descendants = self.elements
        for element in reversed(descendants):
            element.prose += element.own_prose
            element.parent.prose += element.prose
            element.parent.links += element.links
            element.parent.has_headline |= element.has_headline
        for element in descendants:
            is_main_content = (
                element.landmark or 2 * element.prose > root.prose + root.own_prose
            )
            if (
                is_main_content
                and element.has_headline
                and element.tag not in ("header", "h1")
            ):
                element.is_furniture = False
            is_menu = element.tag in ("div", "td", "ul") and element.links > max(
                2, element.prose
            )
            element.is_furniture |= is_menu or element.parent.is_furniture

    def _score(self) -> None:
        """Score elements by non-link text length.

        Landmarks and headline parents get a bonus and count descendant text without decay.
        """
        decayed_lengths = Counter()
        descendant_lengths = Counter()
        bonus = {}
        for element in reversed(self.elements):
            if element.is_furniture:
                continue
            if element.tag == "h1" and element.parent.parent:
                bonus[element.parent] = _HEADLINE_BONUS
            if element.landmark:
                bonus[element] = _LANDMARK_BONUS[element.landmark]
            length = (
                element.own_prose
                + (descendant_lengths if element in bonus else decayed_lengths)[element]
            )
            element.score = length * bonus.get(element, 1)
            decayed_lengths[element.parent] += length * (
                _SCORE_DECAY if element.tag in CONTAINER_TAGS else 1
            )
            descendant_lengths[element.parent] += (
                element.own_prose + descendant_lengths[element]
            )


class _OutlineParser:
    """Populates an ``Outline`` while tracking the stack of open elements.

    The stack is indexed by tag and never scanned, so the cost per tag is independent of depth.
    """

    def __init__(self, outline: Outline) -> None:
        self._outline = outline
        self._open = outline.elements[:1]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def read(self, html: str) -> None:
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in BLOCK_TAGS and self._outline.blocks[-1]:
                self._outline.blocks.append([])
            if not tag or tag in _PAGE_TAGS or tag in VOID_TAGS:
                continue
            if markup["end"]:
                self._close(
                    {tag}, across_blocks=tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS
                )
            elif tag in BLOCK_TAGS or not markup["attributes"].endswith("/"):
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            parent = self._open[-1]
            self._outline.blocks[-1].append((parent, _unescape_html(text)))
            if not any(element.tag == "a" for element in self._open[-3:]):
                parent.own_prose += len(text.strip())

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            while self._close(
                {"p", *_IMPLIED_END_TAGS.get(tag, ())}, across_blocks=False
            ):
                pass
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        classes = list(
            filterfalse(_STATE_CLASS_PATTERN.match, attributes.get("class", "").split())
        )
        ids = attributes.get("id", "").split()
        parent = self._open[-1]
        segment = ""
        if tag in CONTAINER_TAGS:
            names = sorted(set(map(str.lower, classes or ids)))
            segment = ".".join([f">{tag}", *names])
        # Heading and paragraph ids are anchors generated from their text and do not indicate a role.
        names = (
            classes + ids
            if tag in CONTAINER_TAGS or tag in ("ol", "ul", "table")
            else classes
        )
        roles = attributes.get("role", "").lower().split()
        is_boilerplate = _is_hidden(attributes) or self._is_furniture(tag, roles, names)
        landmark = next(filter(_LANDMARK_BONUS.get, (tag, *roles)), None)
        element = Element(tag, parent, segment, is_boilerplate, landmark)
        element.in_landmark = bool(landmark) or parent.in_landmark
        element.block_depth = (
            len(self._open) if tag in BLOCK_TAGS else parent.block_depth
        )
        element.has_headline, element.links = tag == "h1" or landmark == "main", int(
            tag == "a"
        )
        self._outline.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _is_furniture(self, tag: str, roles: list[str], names: list[str]) -> bool:
        words = {
            word.lower()
            for name in names
            for word in _WORD_BOUNDARY_PATTERN.split(name)
        }
        is_site_header = (
            "header" in (tag, *words)
            and _ARTICLE_WORDS.isdisjoint(words)
            and tag in CONTAINER_TAGS
            and not self._open[-1].in_landmark
        )
        return (
            is_site_header
            or tag in BOILERPLATE_TAGS
            or not BOILERPLATE_ROLES.isdisjoint(roles)
            or not BOILERPLATE_WORDS.isdisjoint(words)
            or any(map(_BOILERPLATE_PATTERN.search, words))
        )

    def _close(self, tags: set[str], across_blocks: bool) -> bool:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                depth = max(depth, depths[-1])
        if not depth or (depth < self._open[-1].block_depth and not across_blocks):
            return False
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        return True


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _unescape_html(text: str) -> str:
    """Decode HTML character references, including numeric references of any length."""
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))

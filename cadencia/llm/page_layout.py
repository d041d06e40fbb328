"""Parse a web page into elements and score them to find the main content.

Real pages contain unclosed tags and duplicate end tags, so tags are matched leniently and no input
raises an error. Time and memory are linear in the page length, regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from xxhash import xxh64_intdigest

# Element categories, based on the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAG_PATTERN = "script|style|title|textarea|noscript|noframes|iframe|template"
INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {"body", "main", "article", "section", "div", "td", "center"}
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    "nav menu header footer aside form dialog button select svg audio video canvas".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar""".split()
)
# Words that distinguish an article header from a site header.
ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's purpose.
MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

# Fraction of a container's score that propagates to the enclosing container.
INHERITED_SHARE = 0.6
# Score multipliers for semantic tags that explicitly mark the main content.
CONTENT_BONUS = {"article": 3.0, "main": 1.5}
# Minimum link count and link density for a list or container to count as a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
SELF_CLOSING_PATTERN = r"""(?:[^>]*[ "'])?/>"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({UNRENDERED_TAG_PATTERN})(?=[\s/>])(?:{SELF_CLOSING_PATTERN}|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({ATTRIBUTE_LIST_PATTERN})>?|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
SERIAL_NUMBER_PATTERN = re.compile(r"[0-9][0-9a-f]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `path` is a hash of its `label` and the labels of all its ancestors.

    Siblings with the same label get an index suffix after the first, as in "div.box[2]".
    `is_furniture` flags boilerplate and hidden elements.
    """

    tag: str
    label: str
    parent: "Element | None"
    path: int
    is_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    has_headline: bool = False
    has_content: bool = False
    links: int = 0
    link_size: int = 0
    size: int = 0
    score: float = 0.0

    def spelled_path(self) -> str:
        labels, element = [], self
        while element:
            labels.append(element.label)
            element = element.parent
        return " > ".join(reversed(labels))


class PageLayout:
    """A parsed page, with `elements` in document order and `runs` as (element, text) pairs."""

    def __init__(self, html: str) -> None:
        body = Element("body", "body", None, 0)
        self.elements, self.runs = [body], []
        self._open = [body]
        self._open_tags = Counter()
        self._siblings = Counter()
        text, *parts = MARKUP_PATTERN.split(html)
        self._add_text(text.removeprefix("\ufeff"))
        for end_slash, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(1, 5))
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(end_slash))
            if text:
                self._add_text(text)
        self._mark_furniture()

    def containers(self) -> list[Element]:
        return [
            e for e in self.elements if e.tag in CONTAINER_TAGS and not e.is_furniture
        ]

    def best_container(self) -> Element | None:
        """Return the first highest-scoring container, or None if the page has no content text.

        Non-link text counts in full for the nearest container and decays with each enclosing one.
        No decay applies within an article or a container with a headline, which is scored as a unit.
        """
        scores = {
            element: element.score
            for element in self.elements
            if not element.is_furniture
        }
        for element in reversed(scores):
            if parent := element.parent:
                is_unit = parent.in_article or (
                    parent.has_headline and not element.has_headline
                )
                skip_decay = element.tag not in CONTAINER_TAGS or (
                    is_unit and parent.tag != "body"
                )
                scores[parent] += scores[element] * (
                    1 if skip_decay else INHERITED_SHARE
                )
        candidates = [element for element in self.containers() if scores[element]]
        return max(
            candidates,
            key=lambda e: scores[e] * CONTENT_BONUS.get(e.tag, 1),
            default=None,
        )

    def text_at(self, path: int) -> str:
        """Return the text of the container at `path`, excluding nested boilerplate."""
        selected = set()
        for element in self.elements:
            if not element.is_furniture and (
                element.path == path or element.parent in selected
            ):
                selected.add(element)
        runs = [
            text
            for element, text in self.runs
            if element is None or element in selected
        ]
        return " ".join("".join(runs).split())

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        text = _unescape_html(text)
        self.runs.append((element, text))
        size = len(text.strip())
        element.size += size
        if element.in_link:
            element.link_size += size
        else:
            element.score += size

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag not in INLINE_TAGS:
            self.runs.append((None, " "))
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if is_end_tag or tag == "a":
            self._close(tag)
        elif tag not in INLINE_TAGS and tag not in (
            "button",
            "select",
            "svg",
            "path",
            "option",
        ):
            self._close("p")
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        if is_end_tag or attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            return
        parent = self._open[-1]
        label, is_boilerplate = _classify_element(
            tag, attributes, tag in HEADING_TAGS or parent.tag in HEADING_TAGS
        )
        if self._only_styles(tag, is_boilerplate):
            return
        self._siblings[parent, label] += 1
        if (sibling_index := self._siblings[parent, label]) > 1:
            label = f"{label}[{sibling_index}]"
        path = xxh64_intdigest(label.encode(), parent.path) >> 1
        in_link = parent.in_link or tag == "a"
        in_article = parent.in_article or tag == "article"
        element = Element(tag, label, parent, path, is_boilerplate, in_link, in_article)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _only_styles(self, tag: str, is_boilerplate: bool) -> bool:
        """Return whether the tag is formatting-only and can be skipped.

        Skipped tags create no element, so they cannot change a path or close a block when
        misplaced. In a code block, a class such as "comment" is only syntax highlighting. A tag
        nested in an element of the same name is kept, or its end tag would close that element.
        """
        is_plain = not is_boilerplate or self._open_tags["pre"] > 0
        return (
            tag in INLINE_TAGS and tag != "a" and is_plain and not self._open_tags[tag]
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its unclosed descendants."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _mark_furniture(self) -> None:
        """Flag menus as boilerplate by link density, and unflag wrappers of the main content."""
        for element in reversed(self.elements[1:]):
            tag, parent = element.tag, element.parent
            element.has_headline |= tag == "h1"
            element.has_content |= tag == "main" or (
                tag == "article" and element.has_headline
            )
            wraps_headline = element.has_headline and (
                tag == "form" or element.in_article
            )
            if element.has_content or wraps_headline:
                element.is_furniture = False
            elif element.links >= MENU_LINKS and tag in (
                "ul",
                "ol",
                "div",
                "section",
                "td",
            ):
                element.is_furniture |= element.link_size >= MENU_SHARE * element.size
            if not element.is_furniture:
                parent.has_headline |= element.has_headline
                parent.has_content |= element.has_content
                parent.links += element.links + (tag == "a")
                parent.link_size += element.link_size
                parent.size += element.size
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture


def _unescape_html(text: str) -> str:
    """Decode HTML entities, truncating overlong decimal character references first.

    Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
    """
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


@lru_cache(maxsize=2**10)
def _classify_element(tag: str, attributes: str, in_heading: bool) -> tuple[str, bool]:
    """Return an element's label and whether it is marked as boilerplate or hidden.

    The label is the tag plus the first class, falling back to the id. Serial numbers are masked so
    that it is stable across pages built from the same template. Heading ids are ignored because
    they describe the topic, as in "social-life", rather than the element's purpose.
    """
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if in_heading:
        attrs.pop("id", None)
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    names = [
        SERIAL_NUMBER_PATTERN.sub("#", name)
        for name in names
        if not name.startswith(MODIFIER_CLASS_PREFIXES)
    ]
    words = {word.lower() for word in NAME_TOKEN_PATTERN.findall(" ".join(names))}
    markers = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    is_hidden = "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    is_boilerplate = bool(
        is_hidden or (markers - {"header"} if words & ARTICLE_WORDS else markers)
    )
    return ".".join([tag, *names[:1]]), is_boilerplate

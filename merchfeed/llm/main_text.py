"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and the score is propagated to its ancestors
with decreasing weight. Container scores are discounted by link density. The top-scoring container
is kept, along with any siblings that appear to be part of the same content.
"""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column

from merchfeed.llm.frames import map_chunks, sanitize_text


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _parse_name_set(
    "p pre li dt dd caption figcaption address summary"
)
TEXT_GROUP_TAGS = _parse_name_set("ul ol dl blockquote figure table hgroup details")
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | TEXT_GROUP_TAGS
    | _parse_name_set(
        "div section article main header footer nav aside form fieldset center dialog menu"
        " thead tbody tfoot tr td th br hr"
    )
)
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements that a start tag implicitly closes when they are the innermost open blocks.
IMPLIED_END_TAGS = {
    "li": _parse_name_set("li"),
    "dt": _parse_name_set("dt dd"),
    "dd": _parse_name_set("dt dd"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
}
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = _parse_name_set(
    "title script style noscript template svg canvas iframe object audio video"
    " nav menu aside footer dialog button select textarea label"
)
BOILERPLATE_WORDS = _parse_name_set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner masthead nav navbar"
    " navigation menu breadcrumb breadcrumbs pager pagination footer contentinfo sidebar"
    " complementary widget related share sharing social comment comments replies cookie cookies"
    " consent notice alert popup modal dialog newsletter subscribe signup login search"
)
CONTENT_WORDS = _parse_name_set("article main content entry post story")
# Classes such as "has-sidebar" or "tag-social" describe content and do not indicate boilerplate.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|and|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Fraction of a paragraph's score added to each ancestor, starting with its container.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 12)
SIBLING_SCORE_RATIO = 0.2


def extract_main_text(html: Column) -> Column:
    """Extract the article text of each page, one block per line, in document order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages yield an empty string. Pages are parsed in full regardless of length or
    nesting depth, and unclosed tags and duplicate end tags are tolerated. Rows are processed
    independently, so duplicates, other columns and empty input need no special handling.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(_extract_article, pages.to_pylist()), pa.string())

    return map_chunks(sanitize_text(html), extract, "string")


@dataclass(eq=False)
class _Box:
    """A block-level element. Its counts include all descendants."""

    tag: str
    parent: "_Box | None" = None
    article: "_Box | None" = None
    is_content: bool = False
    holds_article: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density) * (2 if self.is_content else 1)


class _PageParser(HTMLParser):
    """Parses a page into `boxes` (parents first) and text `blocks`, skipping boilerplate."""

    def __init__(self):
        super().__init__()
        self.boxes, self.blocks = [_Box("body")], []
        # Stack of open elements: (tag, box that receives its text, is_boilerplate).
        self._open = [("", self.boxes[0], False)]
        self._depths, self._pieces = {}, []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
            while self._open[-1][1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1][1].tag)
            self.end_block()
        elif tag == "a":
            self.handle_endtag("a")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attr_words = _get_attribute_words(dict(attrs)) if attrs else set()
        box = self._open[-1][1]
        is_boilerplate = self._is_clutter(tag, attr_words)
        if tag in BLOCK_TAGS:
            box = _Box(tag, box, box.article, bool({tag, *attr_words} & CONTENT_WORDS))
            box.article = box.article or (box if tag == "article" else None)
            box.holds_article = tag in ("article", "main", "h1") and not is_boilerplate
            self.boxes.append(box)
        box.links += tag == "a" and not is_boilerplate
        self._open.append((tag, box, is_boilerplate))
        self._depths[tag] = self._depths.get(tag, 0) + 1

    def _is_clutter(self, tag: str, attr_words: set[str]) -> bool:
        """Return whether the element being opened is boilerplate.

        `<main>` never inherits boilerplate status from its ancestors.
        """
        _, box, in_boilerplate = self._open[-1]
        if tag in BOILERPLATE_TAGS or "hidden" in attr_words:
            return True
        if tag == "main" or tag in HEADING_TAGS:
            return in_boilerplate and tag != "main"
        in_article = (
            box.article or self._depths.get("main") or attr_words & CONTENT_WORDS
        )
        is_page_header = (tag == "header" or "header" in attr_words) and not in_article
        return (
            in_boilerplate
            or is_page_header
            or not attr_words.isdisjoint(BOILERPLATE_WORDS)
        )

    def handle_endtag(self, tag):
        depth = self._depths.get(tag)
        while depth and self._depths[tag] == depth:
            if self._open[-1][0] in BLOCK_TAGS:
                self.end_block()
            self._depths[self._open.pop()[0]] -= 1

    def handle_data(self, data):
        _, box, is_boilerplate = self._open[-1]
        if not is_boilerplate:
            self._pieces.append(data)
            box.chars += (n_chars := len(data.strip()))
            box.link_chars += n_chars if self._depths.get("a") else 0

    def parse_marked_section(self, i, report=1):
        """Treat `<![...>` as browsers do; the standard parser fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._open[-1][1], text))
            self._pieces = []


def _get_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    """Return the words in an element's class, id and role, plus "hidden" if it is not displayed."""
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", _DESCRIPTIVE_CLASS.sub("", attr_text))
    if "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style") or ""):
        words.append("hidden")
    return {word.lower() for word in words}


def _extract_article(html: str) -> str:
    parser = _PageParser()
    # No code point has this many digits, and Python rejects integers with thousands of digits.
    parser.feed(re.sub(r"&#\d{64,};?", "�", html))
    parser.close()
    parser.end_block()
    for box in reversed(parser.boxes[1:]):
        box.parent.chars += box.chars
        box.parent.link_chars += box.link_chars
        box.parent.links += box.links
        box.parent.holds_article |= box.holds_article
    excluded_boxes = _with_descendants(
        parser.boxes, set(filter(_is_form_or_menu, parser.boxes))
    )
    blocks = [(box, text) for box, text in parser.blocks if box not in excluded_boxes]
    for box, text in blocks:
        _propagate_score(box, text)
    best_box = max(parser.boxes, key=lambda box: (box.score, box.points))
    best_box = best_box.article or best_box
    while best_box.parent and best_box.parent.chars == best_box.chars:
        best_box = best_box.parent
    siblings = {
        box
        for box in parser.boxes
        if box.parent is best_box.parent and _is_content_sibling(box, best_box)
    }
    content_boxes = _with_descendants(parser.boxes, {best_box, *siblings})
    return "\n".join(text for box, text in blocks if box in content_boxes)


def _propagate_score(box: _Box, paragraph: str) -> None:
    n_commas = sum(map(paragraph.count, ",，、،"))
    points = min(len(paragraph) / 25, 1) + min(len(paragraph) / 100, 3) + n_commas
    ancestor = box.parent if box.tag in PARAGRAPH_TAGS else box
    for weight in ANCESTOR_SCORE_WEIGHTS:
        if ancestor:
            ancestor.points += points * weight
            ancestor = ancestor.parent


def _is_form_or_menu(box: _Box) -> bool:
    """Return whether a box is a form or a link menu.

    Boxes that contain the article are exempt, because some sites wrap the whole page in a form.
    """
    is_menu = box.links > 1 and box.link_density > 0.8 and box.tag not in PARAGRAPH_TAGS
    return (
        (box.tag == "form" or is_menu)
        and box.parent is not None
        and not box.holds_article
    )


def _is_content_sibling(sibling: _Box, best_box: _Box) -> bool:
    """Return whether `sibling` continues the content of the top-scoring container.

    An `<article>` is treated as self-contained.
    """
    if best_box.tag == "article" and sibling.tag not in ("article", "h1"):
        return False
    in_content = sibling.parent is not None and sibling.parent.is_content
    if (
        in_content
        or sibling.tag in PARAGRAPH_TAGS | TEXT_GROUP_TAGS
        or sibling.holds_article
    ):
        return sibling.link_density < 0.5
    return (
        sibling.tag == best_box.tag == "section"
        or sibling.score >= SIBLING_SCORE_RATIO * best_box.score
    )


def _with_descendants(boxes: list[_Box], selected: set[_Box]) -> set[_Box]:
    for box in boxes:
        if box.parent in selected:
            selected.add(box)
    return selected

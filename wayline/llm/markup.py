"""Split an HTML page into lines of text and drop those that its markup identifies as boilerplate."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block elements that only format prose. Unless they have a class or an id, they inherit their container's slot.
_PROSE_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form header html legend main menu nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select textarea".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Keywords in a class or id that indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_BOILERPLATE_WORDS_OUTSIDE_CONTENT = _BOILERPLATE_WORDS | {"header"}
# Words that only describe layout or position. They are ignored, so `related-posts` still counts as boilerplate.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container entry form icons inner item items left "
    "link links list main page panel post posts primary right secondary section site slot top unit wrap wrapper".split()
)
# Classes that describe an element's state or topic rather than its role, such as `has-sidebar`.
_STATE_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# The open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(frozen=True, slots=True)
class _ElementContext:
    """The DOM context of a text node. `slot` hashes its container path, which is stable across a site's template.

    `suspect` is the id of the innermost ancestor that may be boilerplate but may also contain the main content.
    """

    block: str = ""
    slot: int = 0
    article: int = 0
    in_main: bool = False
    in_heading: bool = False
    in_link: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    suspect: int = 0
    article_is_in_furniture: bool = False


@dataclass(frozen=True, slots=True)
class _Line:
    text: str
    place: _ElementContext
    is_menu: bool


@dataclass(frozen=True)
class PageOutline:
    """A page's candidate main-content lines, their slots, and the line indices of its `h1` `headings`.

    `is_marked` is true if the lines come from an `article` element.
    """

    title: str
    lines: list[str]
    slots: list[int]
    headings: list[int]
    is_marked: bool


def _find_boilerplate_qualifiers(
    tag: str, attributes: dict[str, str | None], parent: _ElementContext
) -> list[set[str]]:
    """Return the other non-layout words of each class or id with a boilerplate keyword, e.g. `work` in `related-work`."""
    if not attributes or tag in ("html", "body"):
        return []
    keywords = (
        _BOILERPLATE_WORDS
        if parent.article or parent.in_main
        else _BOILERPLATE_WORDS_OUTSIDE_CONTENT
    )
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        for name in names
        if not _STATE_CLASS_PATTERN.search(name)
    )
    return [
        words - keywords - _LAYOUT_WORDS
        for words in word_sets
        if not keywords.isdisjoint(words)
    ]


def _is_boilerplate_element(
    tag: str, attributes: dict[str, str | None], parent: _ElementContext
) -> bool:
    is_site_header = tag == "header" and not (parent.article or parent.in_main)
    is_nested_in_article = tag in ("article", "form") and parent.article > 0
    return (
        tag in _BOILERPLATE_TAGS
        or is_site_header
        or is_nested_in_article
        or attributes.get("role") in _BOILERPLATE_ROLES
    )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.lines: list[_Line] = []
        self._open = [("", _ElementContext())]
        self._n_open: Counter[str] = Counter()
        self._n_articles = 0
        # The parent id of each suspected boilerplate element. Id 0 is the page root.
        self.outer_suspects = [0]
        self._runs: list[tuple[str, _ElementContext]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if tag in _VOID_TAGS:
            return
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while tag in _BLOCK_TAGS and (
            (block := self._open[-1][1].block) == "p" or block in implied_end_tags
        ):
            self.handle_endtag(block)
        self._open.append((tag, self._enter(tag, dict(attrs), self._open[-1][1])))
        self._n_open[tag] += 1

    def _enter(
        self, tag: str, attributes: dict[str, str | None], parent: _ElementContext
    ) -> _ElementContext:
        changes = {}
        if tag in _BLOCK_TAGS:
            changes["block"] = tag
            name = attributes.get("class") or re.sub(
                r"\d", "", attributes.get("id") or ""
            )
            if name or tag not in _PROSE_TAGS:
                changes["slot"] = zlib.crc32(f"/{tag}.{name}".encode(), parent.slot)
        qualifiers = _find_boilerplate_qualifiers(tag, attributes, parent)
        if tag in _NON_CONTENT_TAGS or "hidden" in attributes:
            changes["is_unseen"] = True
        elif tag == "main" or attributes.get("role") == "main":
            changes.update(in_main=True, is_furniture=False, suspect=0)
        elif _is_boilerplate_element(tag, attributes, parent):
            changes["is_furniture"] = True
        elif tag == "article":
            self._n_articles += 1
            in_boilerplate = parent.is_furniture or not all(qualifiers)
            changes.update(
                article=self._n_articles,
                is_furniture=False,
                article_is_in_furniture=in_boilerplate,
            )
        elif not all(qualifiers) and tag not in _HEADING_TAGS:
            changes["is_furniture"] = True
        elif (
            tag == "form"
            or qualifiers
            and not (parent.article or parent.in_main or tag in _HEADING_TAGS)
        ):
            changes["suspect"] = len(self.outer_suspects)
            self.outer_suspects.append(parent.suspect)
        if tag in ("a", "h1"):
            changes["in_link" if tag == "a" else "in_heading"] = True
        return replace(parent, **changes) if changes else parent

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        tag, context = self._open[-1]
        if tag == "title" and not self._n_open["svg"]:
            self.title += data
        if not context.is_unseen and not context.is_furniture:
            self._runs.append((data, context))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do, because the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if self._runs and (
            text := " ".join("".join(data for data, _ in self._runs).split())
        ):
            n_link_chars = sum(
                len(data.strip()) for data, context in self._runs if context.in_link
            )
            is_sentence = text.endswith(tuple(".!?。")) and " " in text
            self.lines.append(
                _Line(
                    text,
                    self._runs[0][1],
                    2 * n_link_chars > len(text) and not is_sentence,
                )
            )
        self._runs.clear()


def _filter_suspected_boilerplate(
    lines: list[_Line], parent_ids: list[int]
) -> list[_Line]:
    """Drop `lines` in suspected boilerplate, unless the element holds most of the text and so is a page wrapper."""
    text_lengths = [0] * len(parent_ids)
    for line in lines:
        text_lengths[line.place.suspect] += len(line.text)
    for suspect_id in range(len(text_lengths) - 1, 0, -1):
        text_lengths[parent_ids[suspect_id]] += text_lengths[suspect_id]
    return [
        line for line in lines if 2 * text_lengths[line.place.suspect] > text_lengths[0]
    ]


def extract_outline(html: str) -> PageOutline:
    """Extract the visible, non-boilerplate lines from the best content region that `html` marks up.

    In order of preference, that is articles with an `h1`, all articles, `main`, or the whole page.
    Outside articles, lines that are mostly links and not sentences are dropped as menus. An `h1` is always kept.

    A class or id marks boilerplate only if it has no qualifying words. If it does have some, the element is content
    inside an article or `main`. Elsewhere it is dropped, like a form, unless it holds most of the page's text.
    """
    parser = _LineParser()
    # Python refuses to parse integers with thousands of digits, and no character reference that long is valid.
    parser.feed(re.sub(r"&#0*[0-9]{12,}", "&#xfffd", html) if "&#" in html else html)
    parser.close()
    parser.end_line()

    articles_with_heading = {
        line.place.article for line in parser.lines if line.place.in_heading
    } - {0}
    lines = [
        line for line in parser.lines if line.place.article in articles_with_heading
    ]
    if not lines:
        candidate_lines = [
            line for line in parser.lines if not line.place.article_is_in_furniture
        ]
        prose_lines = [
            line
            for line in candidate_lines
            if line.place.article or line.place.in_heading or not line.is_menu
        ]
        region_attr = (
            "article" if any(line.place.article for line in prose_lines) else "in_main"
        )
        has_region = any(getattr(line.place, region_attr) for line in prose_lines)
        lines = [
            line
            for line in prose_lines
            if not has_region
            or getattr(line.place, region_attr)
            or line.place.in_heading
        ]
        lines = _filter_suspected_boilerplate(lines, parser.outer_suspects)
    return PageOutline(
        " ".join(parser.title.split()),
        [line.text for line in lines],
        [line.place.slot for line in lines],
        [index for index, line in enumerate(lines) if line.place.in_heading],
        any(line.place.article for line in lines),
    )

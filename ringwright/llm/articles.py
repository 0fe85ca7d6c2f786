"""Extract the article from a page using its site's wrapper.

The wrapper identifies the site's template text, lists of links or repeated entries, and the element
with the most non-template prose on average. That element is the article's main content container,
even on a page where it is shorter than the surrounding content.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto

from ringwright.llm import wrappers
from ringwright.llm.markup import ARTICLE, FURNITURE, MAIN, TEXT, Node, parse_page
from ringwright.llm.wrappers import GROUP_TAG, Term, label_of, get_text_nodes

# Link density above which an element is treated as navigation.
MAX_LINK_SHARE = 0.8
# Each positive signal multiplies an element's content score by this weight, and a boilerplate signal divides it.
MARKUP_SIGNAL_WEIGHT = 4
# Maximum length of a name, date or caption above prose, and minimum block count to be more than a headline and lead.
MAX_LABEL_CHARS = 40
MIN_BODY_BLOCKS = 4

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LISTS = {"ol", "ul"}
# Tags that make up running text. Their prose is attributed to the enclosing element.
_RUNNING_TEXT = {
    TEXT,
    GROUP_TAG,
    *_HEADINGS,
    *_LISTS,
    *"blockquote dd dl dt figcaption figure li p pre".split(),
}

# English, German, French and Spanish captions that introduce adverts, comments and related links.
_CAPTION = re.compile(
    r"""[\W\d]*(?:advert(?:isement)?|sponsored(?:\ \w+)?|anzeige|werbung|publicité|publicidad
        |(?:reader\S*\ |user\ )?comments?|replies|(?:leser)?kommentare?|commentaires?|comentarios?
        |related(?:\ (?:articles|posts|stories))?|read\ (?:more|next)|most\ (?:popular|read))[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)


class _BoilerplateSignal(Enum):
    """A reason to suspect that an element is boilerplate even though it is not marked as such."""

    CAPTION = auto()
    ENTRY = auto()
    FIXED_HEADING = auto()


@dataclass(slots=True, eq=False)
class _Element:
    """A node, its wrapper term, and its index range in the page's list of text blocks."""

    node: Node
    term: Term
    parent: "_Element | None"
    start: int
    stop: int = 0
    doubt: _BoilerplateSignal | None = None

    def lineage(self) -> Iterator["_Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


def _contains_tag(node: Node, *tags: str) -> bool:
    return node.tag in tags or any(
        _contains_tag(child, *tags) for child in node.children
    )


def _is_running_text(term: Term) -> bool:
    """Return whether a term is a running-text block or a container holding only one such block."""
    wraps_text_block = (
        len(term.body) == 1
        and term.body[0].label != GROUP_TAG
        and _is_running_text(term.body[0])
    )
    return wraps_text_block or term.label.partition(".")[0] in _RUNNING_TEXT


def _iter_text_slots(term: Term) -> Iterator[Term]:
    """Yield the non-template text slots in a term's own running text."""
    if term.label == TEXT and not term.is_template:
        yield term
    for child in filter(_is_running_text, term.body):
        yield from _iter_text_slots(child)


def _mean_prose_chars(term: Term) -> float:
    """Return the mean number of non-template, non-link characters in a term's own running text."""
    return (
        sum(slot.chars - slot.link_chars for slot in _iter_text_slots(term)) / term.seen
    )


def _is_comment_or_teaser(node: Node) -> bool:
    """Return whether a repeated element looks like a comment or teaser: prose under a name, date or link."""
    if (
        node.tag not in (ARTICLE, "div", "li")
        or len(node.children) < 2
        or _contains_tag(node, "h1")
    ):
        return False
    header, *siblings = node.children
    header_chars = sum(len(text_node.text) for text_node in get_text_nodes(header))
    is_link = (
        sum(text_node.link_chars for text_node in get_text_nodes(header))
        > MAX_LINK_SHARE * header_chars
    )
    starts_section = header.tag in ("h2", "h3") or label_of(header) in (
        "p",
        "blockquote",
        *_LISTS,
    )
    is_distinct = not any(
        sibling.tag in _LISTS or label_of(sibling) == label_of(header)
        for sibling in siblings
    )
    return (
        node.tag == ARTICLE
        or is_distinct
        and (is_link or header_chars <= MAX_LABEL_CHARS and not starts_section)
    )


def _content_score(element: _Element) -> float:
    """Score an element by mean prose length, weighted by markup, headline and boilerplate signals."""
    lineage = list(element.lineage())
    term = element.term
    has_role = any(
        ancestor.node.role in (ARTICLE, MAIN) and not ancestor.doubt
        for ancestor in lineage
    )
    has_headline = any(child.tag == "h1" for child in element.node.children)
    is_complete = (
        has_headline
        and sum(slot.seen for slot in _iter_text_slots(term))
        >= MIN_BODY_BLOCKS * term.seen
    )
    return _mean_prose_chars(term) * MARKUP_SIGNAL_WEIGHT ** (
        has_role + is_complete - any(el.doubt for el in lineage)
    )


class _BlockExtractor:
    """Collects non-boilerplate text blocks and elements in one traversal of a page and its wrapper."""

    def __init__(self, page: Node, wrapper: Term):
        self._wrapper = wrapper
        self._texts = []
        self._is_template = []
        self._elements = []
        self._visit(_Element(page, wrapper, None, 0), False, False)

    def _is_furniture(self, node: Node, term: Term, in_article: bool) -> bool:
        """Detect boilerplate. A node with most of the prose may wrap the page, despite links or a misleading name."""
        prose, total = (
            (t.chars - t.link_chars) / t.seen for t in (term, self._wrapper)
        )
        if node.role != FURNITURE:
            is_container = not node.role and (
                node.tag in _LISTS or node.tag not in _RUNNING_TEXT
            )
            is_link_heavy = (
                is_container and term.link_chars > MAX_LINK_SHARE * term.chars
            )
            return (
                is_link_heavy and prose <= total / 2 and not _contains_tag(node, "h1")
            )
        if in_article:
            return not _contains_tag(node, "h1")
        return not (
            prose > total / 2
            and _contains_tag(node, "h1", MAIN)
            or prose > 0.9 * total
            and _contains_tag(node, ARTICLE)
        )

    def _doubt(self, element: _Element, is_repeated: bool) -> _BoilerplateSignal | None:
        node = element.node
        header = element.node.children[0]
        if is_repeated and _is_comment_or_teaser(node):
            return _BoilerplateSignal.ENTRY
        if (
            not element.parent
            or node.role
            or node.tag in _RUNNING_TEXT
            or header.role
            or len(header.children) > 1
        ):
            return None
        first_text = self._texts[element.start]
        if len(first_text) <= MAX_LABEL_CHARS and _CAPTION.fullmatch(first_text):
            return None if _contains_tag(node, "h1") else _BoilerplateSignal.CAPTION
        has_template_heading = (
            header.tag in _HEADINGS and self._is_template[element.start]
        )
        return (
            _BoilerplateSignal.FIXED_HEADING
            if has_template_heading and not _contains_tag(node, "h1")
            else None
        )

    def _visit(self, element: _Element, in_article: bool, is_repeated: bool) -> None:
        node, term = element.node, element.term
        in_article = in_article or node.role == ARTICLE
        label_counts = Counter(map(label_of, node.children))
        for child, child_term in wrappers.match_children(node, term):
            if child.text:
                self._texts.append(child.text)
                self._is_template.append(
                    child_term.is_template and 2 * child_term.seen > self._wrapper.seen
                )
            elif not self._is_furniture(child, child_term, in_article):
                is_child_repeated = (
                    child_term.seen > term.seen or label_counts[child_term.label] > 1
                )
                self._visit(
                    _Element(child, child_term, element, len(self._texts)),
                    in_article,
                    is_child_repeated,
                )
        element.stop = len(self._texts)
        if element.start < element.stop:
            element.doubt = self._doubt(element, is_repeated)
            self._elements.append(element)

    def _body(self, content: _Element) -> range:
        """Return the block range of ``content``, expanded to its enclosing article or similar sibling sections."""
        sections = [
            ancestor for ancestor in content.lineage() if ancestor.node.role == ARTICLE
        ][-1:]
        if (
            not sections
            and content.parent
            and content.term.seen > content.parent.term.seen
        ):
            sections = [content.parent]
        siblings = [
            element for element in self._elements if element.parent is content.parent
        ]
        if (
            not sections
            and content.node.name
            and any(element.node.tag == "h1" for element in siblings)
        ):
            sections = [
                el
                for el in siblings
                if (el.node.tag, el.node.name) == (content.node.tag, content.node.name)
            ]
        return (
            range(sections[0].start, sections[-1].stop)
            if sections
            else range(content.start, content.stop)
        )

    def _headline(self, body: range) -> int:
        """Return the article's start index: the last non-template h1, or else a heading directly before the body."""
        headings = [
            el
            for el in self._elements
            if el.node.tag in _HEADINGS and not self._is_template[el.start]
        ]
        h1_starts = [
            heading.start
            for heading in headings
            if heading.node.tag == "h1" and heading.start < body.stop
        ]
        adjacent_starts = [
            heading.start for heading in headings if heading.stop == body.start
        ]
        return min(body.start, max(h1_starts or adjacent_starts, default=body.start))

    def _foreign_blocks(self, content: _Element, body: range) -> set[int]:
        """Return block indices to exclude: flagged elements before the body, captioned ones and trailing entries."""
        lineage = set(content.lineage())
        flagged = [
            element
            for element in self._elements
            if element.doubt and element not in lineage
        ]
        flagged_blocks = {
            i for element in flagged for i in range(element.start, element.stop)
        }
        last_block = max(
            (i for i in body if i not in flagged_blocks and not self._is_template[i]),
            default=body.stop,
        )
        if any(ancestor.doubt is _BoilerplateSignal.ENTRY for ancestor in lineage):
            last_block = body.stop

        def is_boilerplate(element: _Element) -> bool:
            is_trailing_entry = (
                element.doubt is _BoilerplateSignal.ENTRY and element.start > last_block
            )
            return (
                is_trailing_entry
                or element.doubt is _BoilerplateSignal.CAPTION
                or element.stop <= body.start
            )

        return {
            i
            for element in filter(is_boilerplate, flagged)
            for i in range(element.start, element.stop)
        }

    def text(self) -> str:
        """Join the blocks from the headline to the end of the body, excluding boilerplate and template text."""
        containers = [
            element
            for element in self._elements
            if element.node.tag not in _RUNNING_TEXT
        ]
        if not containers:
            return ""
        content = max(containers, key=_content_score)
        body = self._body(content)
        excluded = self._foreign_blocks(content, body)
        blocks = [
            i for i in range(self._headline(body), body.stop) if i not in excluded
        ]
        # If little text varies, the site's pages are near-duplicates of one article, so keep their shared text.
        keep_template = sum(
            len(self._texts[i]) for i in blocks if self._is_template[i]
        ) > _mean_prose_chars(content.term)
        return "\n\n".join(
            self._texts[i] for i in blocks if keep_template or not self._is_template[i]
        )


def extract_page_text(html: str | None, wrapper: Term | None = None) -> str:
    """Extract the main text of a page. If no site wrapper is given, build one from the page itself."""
    page = parse_page(html)
    return _BlockExtractor(page, wrapper or wrappers.build_literal_wrapper(page)).text()

"""Parse possibly malformed HTML into a tree of block elements and text nodes."""

import re
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"

# Roles inferred from an element's own tag and attributes. FURNITURE marks boilerplate.
FURNITURE = "furniture"
ARTICLE = "article"
MAIN = "main"

# Elements beyond this depth still separate text nodes, but are flattened.
MAX_DEPTH = 100

# Inline tags do not split a text node, and void tags have no content.
# Implicit close rules map a start tag to (open tags it closes, scope tags that stop the search).
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big body cite code data del dfn em font head html i img input ins kbd label link mark
    meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set(
    "area base col embed hr img input link meta param source track wbr".split()
)
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = set(
    """ad adbox ads adsense adslot advert advertisement advertising adverts alert announcement aside banner breadcrumb
    breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright crumbs dialog
    disclaimer foot footer gdpr header masthead menu meta modal nav navbar navigation newsletter notice notification
    pager pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar trending widget""".split()
)

_LINE_BREAK = "\N{LINE SEPARATOR}"
_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(
    r"(?:\b|_)(?:has|with|without|no|tag|category)[-_]\S*|\b[a-z]++[-_](?:open|closed|enabled|disabled|free)\b"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """A block element with its children, or a text node with a count of its characters inside links."""

    tag: str
    name: str = ""
    role: str = ""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def _name_and_role(tag: str, attribute_text: str) -> tuple[str, str]:
    role = (
        FURNITURE if tag in _BOILERPLATE_TAGS else tag if tag in (ARTICLE, MAIN) else ""
    )
    if not attribute_text:
        return "", role
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    # Ignore heading ids, which are often generated from the text, and numbers in names, which often vary by page.
    classes = attributes.get("class", "")
    element_id = "" if re.fullmatch(r"h\d", tag) else attributes.get("id", "")
    name = (
        re.sub(r"[-_]\d+", "", classes.split()[0])
        if classes.strip()
        else re.sub(r"\d+", "", element_id)
    )
    role_hints = _STATE_CLASS.sub(
        "", f"{classes} {element_id} {attributes.get('role', '')}"
    )
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return name, FURNITURE
    if attributes.get("itemprop") == "articleBody" or attributes.get("role") == MAIN:
        return name, MAIN
    words = map(str.lower, re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", role_hints))
    return name, role if _BOILERPLATE_WORDS.isdisjoint(words) else FURNITURE


class _TreeBuilder:
    def __init__(self):
        self.open = [Node("html")]
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by = ""

    def text(self, raw_text: str) -> None:
        if raw_text and not self._muted_by:
            self._parts.append(unescape(raw_text))
            self._link_chars += self._in_link * len(self._parts[-1])

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.open[-1].children.append(
                Node(TEXT, text=text, link_chars=min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars, self._muted_by = [], 0, ""

    def close_from(self, depth: int) -> None:
        """Flush the buffered text and close open elements at ``depth`` or deeper, dropping those without text."""
        self._end_text()
        while len(self.open) > depth:
            if (element := self.open.pop()).children:
                self.open[-1].children.append(element)
            self._in_link = False

    def _depth_of(self, tags, scope_tags=()) -> int:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope_tags:
                break
        return len(self.open)

    def _inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        if is_end_tag:
            self._muted_by = "" if tag == self._muted_by else self._muted_by
        elif (
            tag == "span"
            and self.open[-1].tag != "pre"
            and _name_and_role(tag, attributes)[1] == FURNITURE
        ):
            self._muted_by = tag

    def tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in _INLINE_TAGS:
            self._inline(tag, attributes, is_end_tag)
        elif tag == "br":
            # A single <br> is treated as whitespace; two in a row end the paragraph.
            if "".join(self._parts[-2:]).rstrip(" \t\r\n").endswith(_LINE_BREAK):
                self._end_text()
            self._parts.append(_LINE_BREAK)
        elif is_end_tag:
            self.close_from(self._depth_of((tag,)))
        else:
            self.close_from(len(self.open) - (self.open[-1].tag == "p"))
            if tag in _IMPLICIT_CLOSE_RULES:
                self.close_from(self._depth_of(*_IMPLICIT_CLOSE_RULES[tag]))
            if (
                tag not in _VOID_TAGS
                and not attributes.endswith("/")
                and len(self.open) < MAX_DEPTH
            ):
                self.open.append(Node(tag, *_name_and_role(tag, attributes)))


def parse_page(html: str | None) -> Node:
    """Parse a page into a tree of visible blocks, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    tokens = _TOKEN.split(html or "")
    builder.text(tokens[0].removeprefix("\N{BYTE ORDER MARK}"))
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if tag:
            builder.tag(tag.lower(), attributes, bool(slash))
        builder.text(text)
    builder.close_from(1)
    return builder.open[0]

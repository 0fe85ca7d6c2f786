"""Wrapper induction for a site's pages, using union-free regular expressions (Crescenzi et al., "RoadRunner", 2001).

A site's first page is the initial wrapper, and each subsequent page is aligned with it. Mismatched
texts become slots. A term present on only one side joins a repeated group if it repeats a recent
term, and otherwise becomes optional. Two wrappers are aligned the same way, so each task can infer
a partial wrapper to be merged later.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

from ringwright.llm.markup import TEXT, Node

GROUP_TAG = "#group"

# Maximum number of preceding terms to search for the start of a repetition.
MAX_REPEAT_LENGTH = 16
# A text is part of the template once it has appeared unchanged with this many distinct articles.
MIN_TEMPLATE_SUPPORT = 3

# Generic container elements, whose labels include the first child's tag to disambiguate them.
_GENERIC_TAGS = {"div", "section", "table", "td", "tr"}


@dataclass(slots=True)
class Term:
    """An element with its ``body``, a text, or a repeated group of terms with distinct labels.

    A term is optional if its ``seen`` count is below that of its context. For a text, ``value`` is the
    checksum of its content, or None once it becomes a slot. Character counts are summed over all matches.
    """

    label: str
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    value: int | None = None
    witnesses: list[int] = field(default_factory=list)
    body: list["Term"] = field(default_factory=list)

    @property
    def members(self) -> list["Term"]:
        return self.body if self.label == GROUP_TAG else [self]

    @property
    def is_template(self) -> bool:
        return self.value is not None and len(self.witnesses) >= MIN_TEMPLATE_SUPPORT

    def overlaps(self, other: "Term") -> bool:
        if GROUP_TAG not in (self.label, other.label):
            return self.label == other.label
        return any(
            ours.label == theirs.label
            for ours in self.members
            for theirs in other.members
        )

    def walk(self) -> Iterator["Term"]:
        yield self
        for term in self.body:
            yield from term.walk()

    def __str__(self) -> str:
        if self.label == TEXT:
            return "TEXT" if self.value is not None else "SLOT"
        required_count = (
            max((term.seen for term in self.body), default=0)
            if self.label == GROUP_TAG
            else self.seen
        )
        body = " ".join(
            f"{term}{'?' * (term.seen < required_count)}" for term in self.body
        )
        return f"({body})+" if self.label == GROUP_TAG else f"{self.label}[{body}]"


def label_of(node: Node) -> str:
    """Return the label that two nodes must share to be aligned."""
    label = f"{node.tag}.{node.name}" if node.name else node.tag
    return f"{label}>{node.children[0].tag}" if node.tag in _GENERIC_TAGS else label


def get_text_nodes(node: Node) -> list[Node]:
    """Return the text nodes of the subtree rooted at ``node``, in document order."""
    text_nodes, stack = [], [node]
    while stack:
        if (node := stack.pop()).text:
            text_nodes.append(node)
        stack += reversed(node.children)
    return text_nodes


def build_literal_wrapper(page: Node) -> Term:
    """Build a wrapper that matches exactly one page. The checksum of its longest text identifies the article."""
    article_hash = zlib.crc32(
        max((node.text for node in get_text_nodes(page)), key=len, default="").encode()
    )

    def build_term(node: Node) -> Term:
        if node.text:
            return Term(
                TEXT,
                1,
                len(node.text),
                node.link_chars,
                zlib.crc32(node.text.encode()),
                [article_hash],
            )
        term = Term(label_of(node), body=list(map(build_term, node.children)))
        for child in term.body:
            term.chars += child.chars
            term.link_chars += child.link_chars
        return term

    return build_term(page)


def _group_terms(terms: list[Term], seen: int) -> Term:
    members: dict[str, Term] = {}
    for term in terms:
        for member in term.members:
            members[member.label] = (
                merged(members[member.label], member)
                if member.label in members
                else member
            )
    return Term(GROUP_TAG, seen, body=list(members.values()))


def _add_unmatched(aligned: list[Term], term: Term) -> None:
    """Append a term. If it repeats a recent pattern, collapse it and all prior repetitions into one group."""
    lookback = range(len(aligned) - 1, max(len(aligned) - MAX_REPEAT_LENGTH, 0) - 1, -1)
    start = next((i for i in lookback if aligned[i].overlaps(term)), len(aligned))
    while aligned and (len(aligned) > start or aligned[-1].overlaps(term)):
        previous = aligned.pop()
        term = _group_terms([previous, term], max(previous.seen, term.seen))
    aligned.append(term)


def _align_terms(ours: list[Term], theirs: list[Term]) -> list[Term]:
    if len(ours) == len(theirs) and all(map(Term.overlaps, ours, theirs)):
        return list(map(merged, ours, theirs))
    # The reversed lists act as stacks, so a label is still pending while its position is below the stack's length.
    stacks, aligned = (ours[::-1], theirs[::-1]), []
    last_positions = [
        {
            member.label: len(terms) - 1 - i
            for i, term in enumerate(terms)
            for member in term.members
        }
        for terms in (ours, theirs)
    ]

    def get_skip_priority(side: int) -> tuple:
        term, other = stacks[side][-1], 1 - side
        matches_later = any(
            last_positions[other].get(member.label, 2**63) < len(stacks[other])
            for member in term.members
        )
        return (
            bool(aligned) and aligned[-1].overlaps(term),
            not matches_later,
            len(stacks[side]),
        )

    while stacks[0] and stacks[1]:
        if stacks[0][-1].overlaps(stacks[1][-1]):
            aligned.append(merged(stacks[0].pop(), stacks[1].pop()))
        else:
            _add_unmatched(aligned, stacks[max(0, 1, key=get_skip_priority)].pop())
    for term in reversed(stacks[0] or stacks[1]):
        _add_unmatched(aligned, term)
    return aligned


def merged(ours: Term, theirs: Term) -> Term:
    """Merge two overlapping terms into one that generalizes both. The inputs may be mutated and must not be reused."""
    if GROUP_TAG in (ours.label, theirs.label):
        return _group_terms([ours, theirs], ours.seen + theirs.seen)
    ours.seen += theirs.seen
    ours.chars += theirs.chars
    ours.link_chars += theirs.link_chars
    if ours.label != TEXT:
        ours.body = _align_terms(ours.body, theirs.body)
    elif ours.value == theirs.value:
        ours.witnesses = sorted({*ours.witnesses, *theirs.witnesses})[
            :MIN_TEMPLATE_SUPPORT
        ]
    else:
        ours.value, ours.witnesses = None, []
    return ours


def match_children(node: Node, term: Term) -> Iterator[tuple[Node, Term]]:
    """Yield each child of ``node`` with its matching term in ``term.body``, or a literal wrapper if none matches."""
    candidates_by_label: dict[str, list[tuple[int, int, Term]]] = {}
    for i, subterm in enumerate(term.body):
        for member in subterm.members:
            candidates_by_label.setdefault(member.label, []).append(
                (i, i + (subterm.label != GROUP_TAG), member)
            )
    cursor = 0
    for child in node.children:
        if candidates := candidates_by_label.get(label_of(child)):
            while len(candidates) > 1 and candidates[0][0] < cursor:
                del candidates[0]
            _, cursor, member = candidates[0]
            yield child, member
        else:
            yield child, build_literal_wrapper(child)


def to_bytes(wrapper: Term) -> bytes:
    """Serialize a wrapper as compressed JSON. No term is pruned, since each is evaluated against the others' counts."""
    wrapper_json = json.dumps(
        wrapper,
        default=lambda term: [getattr(term, name) for name in Term.__match_args__],
    )
    return zlib.compress(wrapper_json.encode())


def from_bytes(data: bytes) -> Term:
    """Deserialize a wrapper produced by ``to_bytes``."""

    def build_term(fields: list) -> Term:
        return Term(*fields[:-1], body=list(map(build_term, fields[-1])))

    return build_term(json.loads(zlib.decompress(data)))

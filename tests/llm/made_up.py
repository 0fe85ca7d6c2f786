"""Synthetic texts and rows for tests, including deliberate edge cases."""

import random
import re

SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö qua ri so tu vy wé xa zo".split()
DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "place",
    "text_hash",
    "line_no",
    "key",
    "digest",
    "size",
    "item",
    "tile",
    "originals",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "x",
    "One TWO three",
    "one two\tTHREE",
    "École école  ÉCOLE\u00a0nbsp \u2003em \u3000wide\x1c \x85next",
    "日本語のテキスト 🙂🙂 \U0010fffd \x00 nul\ufffd",
    "  leading and trailing   \n\n  it's  we'll 's  ",
    "a <|endoftext|> b\n <|endoftext|><s> </s> <unk> <0x41> ▁marks▁▁here",
    " " * 70 + "indented" + "=" * 300 + " 12345678901234567890",
    "ab" * 3_000,
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def split_words(text: str | None) -> list[str]:
    """Tokenize text by lowercasing ASCII letters and splitting on ASCII whitespace (reference implementation)."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )

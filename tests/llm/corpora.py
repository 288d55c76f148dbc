"""Small synthetic corpora for tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é \U0001f600 漢字 no break wide gap \x1c \x85 nul\x00l",
    "it's 3.14%, isn't it? <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> </w>",
    "x" * 3000,
    "ab " * 500,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "id_hash",
    "text_hash",
    "spans",
    "cut",
    "statistics",
    "lot",
    "pool",
    "count",
    "col",
    "a.b",
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: object, num_words: int) -> str:
    """Generate multiline text of words built from random syllables."""
    rng = random.Random(seed)
    syllables = (
        "an ber co dé el for gan hi in jo ka lu mon ne or pa qui re so tü".split()
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering edge-case texts, a very long text, null IDs, a duplicate row and a duplicate ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000)], 1000))
    duplicate_row = (2000, generate_text("twice", 60))
    return [
        *rows,
        (None, generate_text("no id", 50)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (2001, generate_text(1, 40)),
        (2001, generate_text(2, 40)),
    ]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def has_conflicting_columns_intact(rows) -> bool:
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)

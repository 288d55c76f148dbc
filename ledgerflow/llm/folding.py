"""Normalization of obfuscated text for word matching: homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata
from itertools import product

# Cyrillic and Greek letters mapped to their Latin look-alikes.
HOMOGLYPHS = {
    "АВЕЅІЈКМНОРСТУХ": "ABESIJKMHOPCTYX",
    "аеѕіјкорсухһԁԛԝ": "aesijkopcyxhdqw",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αεικνορτυχ": "aeikvoptux",
}
# Digits and symbols mapped to the letters they replace. Both 1 and | are ambiguous (i or l), so they normalize to 1.
LEETSPEAK_TABLE = str.maketrans("0345789!$@|", "oeastbgisa1")
# The soft hyphen, and zero-width spaces, joiners and direction marks.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"

_MAX_AMBIGUOUS_LETTERS = 6

_CHAR_REPLACEMENTS = dict(
    zip("".join(HOMOGLYPHS), "".join(HOMOGLYPHS.values()), strict=True)
) | dict.fromkeys(INVISIBLE_CHARS, "")
_OBFUSCATED_CHAR_RE = re.compile(f"[{''.join(_CHAR_REPLACEMENTS)}]")
_LEETSPEAK_RE = re.compile("[0-9!$@|]+")
_WORD_RE = re.compile(r"[^\W_]+")


def extract_normalized_words(text: str) -> list[str]:
    """Return case-folded, deobfuscated alphanumeric words. Accents are preserved because they distinguish words."""
    normalized = _OBFUSCATED_CHAR_RE.sub(
        lambda found: _CHAR_REPLACEMENTS[found[0]], unicodedata.normalize("NFKC", text)
    ).casefold()
    return _WORD_RE.findall(_LEETSPEAK_RE.sub(_decode_leetspeak, normalized))


def generate_spelling_variants(phrase: str) -> set[str]:
    """Return the variants of a normalized phrase to match in normalized text, where 1 may replace i or l."""
    choices = [char + "1" if char in "il" else char for char in phrase]
    if sum(len(choice) > 1 for choice in choices) > _MAX_AMBIGUOUS_LETTERS:
        return {
            phrase.replace("i", i_variant).replace("l", l_variant)
            for i_variant, l_variant in product("i1", "l1")
        }
    return set(map("".join, product(*choices)))


def _decode_leetspeak(found: re.Match) -> str:
    """Convert matched digits and symbols to letters if they are part of a word, not a number or punctuation."""
    symbols = found[0]
    text = found.string
    start = found.start()
    end = found.end()
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if not (follows_letter or precedes_letter):
        return symbols
    if not follows_letter:
        symbols = symbols.lstrip("!@|").rjust(len(symbols))
    if not precedes_letter:
        symbols = symbols.rstrip("!@|$" if "$$$" in symbols else "!|").ljust(
            len(symbols)
        )
    return symbols.translate(LEETSPEAK_TABLE)

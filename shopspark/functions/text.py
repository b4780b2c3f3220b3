"""Text expressions: Unicode trimming and case- and accent-insensitive folding.

Everything here is built from Spark expressions (``translate``,
``regexp_replace``), so no text leaves the JVM.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java's \p{IsWhite_Space}); \z so a
# final newline is not treated as the end of input.
_OUTER_WS = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+\z"
_COMBINING = r"\p{M}+"

# Hangul syllables: the first, the letters that each is made of, and how many have one leading consonant or one vowel.
_HANGUL = 0xAC00
_LEADS, _VOWELS, _TAILS = ("".join(map(chr, range(first, first + n))) for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))
_PER_LEAD, _PER_VOWEL = 588, 28


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str, dict[str, str]]:
    """What each letter folds to: two strings that map letters to one letter each, and a map of those that become several.

    Derived by rule over all of Unicode with :func:`fold_literal`. Hangul syllables are left to :func:`fold`.
    """
    src, dst, several = [], [], {}
    for ch in map(chr, (*range(0x41, 0xAC00), *range(0xD7A4, 0xD800), *range(0xE000, 0x30000))):
        folded = fold_literal(ch)
        if len(folded) == 1 and folded != ch:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            several[ch] = folded
    return "".join(src), "".join(dst), several


def trim_ws(col: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (Spark's ``trim`` only drops spaces)."""
    return F.regexp_replace(_c(col), _OUTER_WS, "")


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive key: letters to their base letters in folded case, combining marks dropped.

    Composed and decomposed spellings of the same letters fold to the same string.
    """
    src, dst, several = _fold_table()
    single = F.translate(F.regexp_replace(_c(col), _COMBINING, ""), src, dst)

    def expand(letter: Column) -> Column:
        place = F.ascii(letter) - _HANGUL
        parts = (F.substring(F.lit(letters), at.cast("int") + 1, F.lit(1)) for letters, at in (
            (_LEADS, F.floor(place / _PER_LEAD)), (_VOWELS, F.floor(place % _PER_LEAD / _PER_VOWEL))))
        tail = F.when(place % _PER_VOWEL > 0, F.substring(F.lit(_TAILS), place % _PER_VOWEL, F.lit(1))).otherwise("")
        letters = F.create_map(*[F.lit(x) for pair in several.items() for x in pair])
        return F.when(letter.between("\uac00", "\ud7a3"), F.concat(*parts, tail)).otherwise(F.coalesce(letters[letter], letter))

    # Few texts have letters that become several, so only those are taken apart.
    return F.when(single.rlike(f"[{''.join(several)}\uac00-\ud7a3]"),
                  F.array_join(F.transform(F.split(single, ""), expand), "")).otherwise(single)


def fold_literal(text: str) -> str:
    """The same folding applied to a Python string, for parameters."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").casefold()


# Parts of a regular expression whose letters are not text: escapes, and what opens a group.
_SYNTAX = re.compile(r"(\\Q.*?(?:\\E|\Z)|\\[pP]\{[^}]*\}|\\[xu]\{?[0-9A-Fa-f]+\}?|\\k?<[^>]*>|\\.|\(\?(?:<\w+>|[a-zA-Z-]*)|\[(?:\\.|[^\]\\])*\])", re.S)


def fold_pattern(pattern: str) -> str:
    """A regular expression with its literal letters folded, to match against :func:`fold`."""
    def folded(text: str, several: str) -> str:
        letters = (fold_literal(c) for c in unicodedata.normalize("NFC", text))
        return "".join(several.format(c) if len(c) > 1 else c for c in letters)

    parts = _SYNTAX.split(pattern)
    parts[::2] = [folded(text, "(?:{})") for text in parts[::2]]
    return "".join("[" + "".join(p if p.startswith("\\") else folded(p, "{}") for p in re.split(r"(\\.)", part[1:]))
                   if k % 2 and part.startswith("[") else part for k, part in enumerate(parts))


def contains_folded(col: Column | str, needle: str) -> Column:
    """``col`` contains ``needle`` literally, ignoring case and accents. Null never matches."""
    return F.instr(fold(col), F.lit(fold_literal(needle))) > 0


def is_blank(col: Column | str) -> Column:
    """Null, or empty after trimming white space."""
    c = _c(col)
    return c.isNull() | (F.length(trim_ws(c)) == 0)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

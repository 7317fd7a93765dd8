"""String and array expressions over paper text."""

from __future__ import annotations

import sys
import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the jobs understand it: Java regex \s (space, tab, line breaks).
_TRIM_PATTERN = r"^\s+|\s+$"


def trim_ws(c: Column) -> Column:
    """Trim white space, line breaks included, at both ends."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def newlines_to_spaces(c: Column) -> Column:
    """Replace every newline character by one space."""
    return F.translate(c, "\n", " ")


def contains_any(c: Column, codes) -> Column:
    """True when the text contains any of ``codes`` as a case-sensitive substring."""
    return reduce(lambda a, b: a | b, [c.contains(code) for code in codes])


def clean_text(c: Column) -> Column:
    """Lexical cleaning for TF-IDF.

    In order: lower-case; drop ``rt `` at the very start; drop ``http://`` or
    ``https://`` with the following non-space run; delete every character that
    is not an ASCII letter, digit or white space; trim.
    """
    c = F.lower(c)
    c = F.regexp_replace(c, r"^rt ", "")
    c = F.regexp_replace(c, r"https?://\S*", "")
    c = F.regexp_replace(c, r"[^a-zA-Z0-9\s]", "")
    return trim_ws(c)


def whitespace_tokens(c: Column) -> Column:
    """Split on white space and drop empty tokens."""
    return F.filter(F.split(c, r"\s+"), lambda t: t != "")


def split_author_names(c: Column) -> Column:
    """Author text to a list of names.

    Backslashes are removed; the text is split on commas and on the whole
    lower-case word ``and`` (bounded by white space or the ends); each piece is
    trimmed and empty pieces are dropped.  Names such as ``Alexandro`` stay whole.
    """
    text = F.regexp_replace(c, r"\\", "")
    parts = F.split(text, r",|(?<=\s|^)and(?=\s|$)")
    return F.filter(F.transform(parts, trim_ws), lambda t: t != "")


def split_codes_single_space(c: Column) -> Column:
    """Category text split on single spaces, empty pieces dropped."""
    return F.filter(F.split(c, " "), lambda t: t != "")


def split_codes_ws(c: Column) -> Column:
    """Category text split on runs of white space, empty pieces dropped."""
    return F.filter(F.split(c, r"\s+"), lambda t: t != "")


def _accent_table() -> tuple[str, str]:
    """Translation table that removes accents from single characters.

    Built by rule: every character whose canonical decomposition, with the
    combining marks (category Mn) dropped, is one other character maps to it;
    combining marks themselves are deleted.  Hangul syllables, which become
    several letters, are left to ``_split_syllables``.
    """
    mapped_src, mapped_dst, deleted = [], [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.category(ch) == "Mn":
            deleted.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        stripped = "".join(x for x in decomposed if unicodedata.category(x) != "Mn")
        if len(stripped) == 1 and stripped != ch:
            mapped_src.append(ch)
            mapped_dst.append(stripped)
    # translate() deletes matching characters that have no replacement, so the
    # deleted marks go last.
    return "".join(mapped_src + deleted), "".join(mapped_dst)


ACCENT_SOURCE, ACCENT_TARGET = _accent_table()


# The letters that Hangul syllables consist of: 19 leading consonants, 21 vowels, and none or one of 27 final consonants.
LEADS, VOWELS, FINALS = ("".join(map(chr, range(first, first + n))) for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))


def _split_syllables(c: Column) -> Column:
    """Text with each Hangul syllable replaced by its letters; syllables are numbered by lead, vowel and final."""
    def letters(ch):
        at = F.ascii(ch) - ord("가")
        final = at % (len(FINALS) + 1)
        vowel = F.floor(at / (len(FINALS) + 1)).cast("int")
        parts = F.concat(F.substring(F.lit(LEADS), F.floor(vowel / len(VOWELS)).cast("int") + 1, F.lit(1)),
                         F.substring(F.lit(VOWELS), vowel % len(VOWELS) + 1, F.lit(1)),
                         F.when(final > 0, F.substring(F.lit(FINALS), final, F.lit(1))).otherwise(""))
        return F.when(ch.rlike("[가-힣]"), parts).otherwise(ch)

    return F.array_join(F.transform(F.split(c, ""), letters), "")


def remove_accents(c: Column) -> Column:
    """Canonical decomposition with combining marks dropped (café -> cafe)."""
    plain = F.translate(c, ACCENT_SOURCE, ACCENT_TARGET)
    return F.when(c.rlike("[가-힣]"), _split_syllables(plain)).otherwise(plain)


def letter_runs(c: Column) -> Column:
    """Maximal runs of letters, in order."""
    return F.regexp_extract_all(c, F.lit(r"\p{L}+"), 0)


def word_tokens(c: Column, min_len: int = 2, max_len: int = 15) -> Column:
    """Lower-case, accent-free letter tokens of ``min_len``..``max_len`` characters."""
    tokens = letter_runs(remove_accents(F.lower(c)))
    return F.filter(tokens, lambda t: (F.length(t) >= min_len) & (F.length(t) <= max_len))


def drop_listed(tokens: Column, words: list[str]) -> Column:
    """Drop tokens that are in ``words``, keeping order and repeats."""
    if not words:
        return tokens
    listed = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(listed, t))


def code_points(c: Column) -> Column:
    """Number of Unicode code points."""
    return F.length(c)


assert sys.maxunicode > 0xFFFF

"""Text Column expressions: match keys, trimming, blank tests and substring search.

All of these run inside the JVM (``translate`` and ``regexp_replace``), so they stay
in whole-stage code generation. Only ``match_key(..., exact=True)`` uses Python.
"""

from __future__ import annotations

import functools
import json
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_class(code_points: list[int]) -> str:
    """A Java regex character class covering the given code points, as ranges."""
    parts = []
    start = prev = None
    for cp in sorted(code_points):
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append((start, prev))
            start = prev = cp
    if start is not None:
        parts.append((start, prev))
    body = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in parts
    )
    return f"[{body}]"


@functools.lru_cache(maxsize=1)
def _whitespace_class() -> str:
    """Every character Python's ``str.isspace`` accepts (the strip/split rule)."""
    return _regex_class([cp for cp in range(sys.maxunicode + 1) if chr(cp).isspace()])


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """``translate`` arguments folding each character to its base letter.

    Built by rule: a character maps to its compatibility decomposition (NFKD) with
    combining marks removed, when that is a single character; characters whose
    decomposition is only marks (every combining mark among them) are deleted. đ
    and Đ, which have no decomposition, fold to d and D. For decompositions of several
    characters see ``_expansions``.
    """
    src, dst, dropped = ["đ", "Đ"], ["d", "D"], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if ch in "đĐ" or 0xD800 <= cp <= 0xDFFF:
            continue
        folded = "".join(x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x))
        if folded == ch:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif not folded:
            dropped.append(ch)
    # translate() deletes matching characters that have no replacement, so they go last.
    return "".join(src + dropped), "".join(dst)


@functools.lru_cache(maxsize=1)
def _expansions() -> dict[str, str]:
    """Characters that decompose into several, such as ligatures and fractions. For Hangul
    syllables see ``_hangul_letters``."""
    table = {}
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xAC00 <= cp <= 0xD7A3 or 0xD800 <= cp <= 0xDFFF:
            continue
        folded = "".join(x for x in unicodedata.normalize("NFKD", chr(cp)) if not unicodedata.combining(x))
        if len(folded) > 1:
            table[chr(cp)] = folded
    return table


def _expand(c: Column) -> Column:
    """Spell out the characters of ``_expansions``, looked up only in texts that hold one."""
    table = F.from_json(F.lit(json.dumps(_expansions())), "map<string,string>")
    characters = F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
    spelled = F.array_join(F.transform(characters, lambda ch: F.coalesce(table[ch], ch)), "")
    return F.when(c.rlike(_regex_class([ord(ch) for ch in _expansions()])), spelled).otherwise(c)


def _hangul_letters(c: Column) -> Column:
    """Spell Hangul syllables as their two or three letters, which follow from their code points."""
    lead, vowel, tail = ("".join(map(chr, range(start, start + n))) for start, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))

    def letters(ch: Column) -> Column:
        n = F.ascii(ch) - 0xAC00  # the code point, for any character
        spelled = F.concat(F.substring(F.lit(lead), F.floor(n / 588).cast("int") + 1, 1),
                           F.substring(F.lit(vowel), F.floor(n % 588 / 28).cast("int") + 1, 1),
                           F.when(n % 28 > 0, F.substring(F.lit(tail), (n % 28).cast("int"), 1)).otherwise(""))
        return F.when(ch.between(chr(0xAC00), chr(0xD7A3)), spelled).otherwise(ch)

    characters = F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
    return F.when(c.rlike("[\\x{AC00}-\\x{D7A3}]"), F.array_join(F.transform(characters, letters), "")).otherwise(c)


def strip_text(c: ColumnOrName) -> Column:
    """Remove outer white space (any Unicode space, as ``str.strip``); null stays null."""
    ws = _whitespace_class()
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")


def clean_text(c: ColumnOrName) -> Column:
    """Null to '', otherwise stripped of outer white space."""
    return F.coalesce(strip_text(c), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is null, empty or only white space."""
    return F.coalesce(strip_text(c) == F.lit(""), F.lit(True))


def blank_to_null(c: ColumnOrName) -> Column:
    """Null when blank (null, empty or white space), otherwise the value unchanged."""
    return F.when(~is_blank(c), _col(c))


def empty_to_null(c: ColumnOrName) -> Column:
    """Null when the value is exactly ''."""
    return F.nullif(_col(c), F.lit(""))


def match_key(c: ColumnOrName, exact: bool = False) -> Column:
    """Accent-, case- and space-insensitive key used to match names, codes and headers.

    đ/Đ become d/D, characters are decomposed (NFKD) and stripped of combining
    marks, lower-cased, trimmed, and each white-space run becomes one space.
    Null stays null. ``exact=True`` computes the same key in a vectorised pandas UDF.
    """
    if exact:
        return _match_key_udf(_col(c))
    src, dst = _fold_table()
    ws = _whitespace_class()
    # The fold table also deletes every combining mark, so decomposed input folds too.
    lowered = F.lower(F.translate(_expand(_hangul_letters(_col(c))), src, dst))
    collapsed = F.regexp_replace(lowered, f"{ws}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def _match_key_py(value: str | None) -> str | None:
    if value is None:
        return None
    s = value.replace("đ", "d").replace("Đ", "D")
    s = unicodedata.normalize("NFKD", s)
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return " ".join(s.lower().split())


@F.pandas_udf(T.StringType())
def _match_key_udf(values: pd.Series) -> pd.Series:
    return values.map(_match_key_py, na_action="ignore")


def contains_text(c: ColumnOrName, term: str, regex: bool = False) -> Column:
    """Case-insensitive substring test; accents and Unicode form matter; null never matches.

    The term is literal unless ``regex`` is set, so "+84" is plain text.
    """
    lowered = F.lower(_col(c))
    if regex:
        test = lowered.rlike(term.lower())
    else:
        test = F.contains(lowered, F.lower(F.lit(term)))
    return F.coalesce(test, F.lit(False))


def contains_any(cols: list[ColumnOrName], terms: str | list[str] | tuple[str, ...],
                 regex: bool = False) -> Column:
    """True when any column contains any of the terms (see ``contains_text``)."""
    if isinstance(terms, str):
        terms = [terms]
    tests = [contains_text(c, t, regex) for c in cols for t in terms]
    return functools.reduce(lambda a, b: a | b, tests) if tests else F.lit(False)

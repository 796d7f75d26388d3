"""Text column functions: trimming, accent removal, category keys and NFC.

Everything that runs per transaction stays JVM-side (built-in expressions that
whole-stage codegen compiles). Accent removal is "canonical decomposition,
then drop combining marks": a ``translate`` table maps every precomposed
character to its base letter, and a regular expression drops combining marks
that arrive already decomposed. The table is built once from the Unicode
database with a rule, not written by hand.

Unicode composition (NFC) has no built-in expression; it is only needed on
member and card names, so it runs as an Arrow-batched pandas UDF that
normalizes each distinct value of a batch once.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space characters (space, tab, line breaks, no-break spaces...).
_WS = r"\p{IsWhite_Space}"
_EDGES = rf"^{_WS}+|{_WS}+$"


def trim_ws(c: Column) -> Column:
    """Removes leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _EDGES, "")


def has_blank_edges(c: Column) -> Column:
    return c.rlike(rf"^{_WS}|{_WS}$")


def _is_mark(ch: str) -> bool:
    return unicodedata.category(ch).startswith("M")


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """(from, to) for ``translate``: each BMP character whose canonical
    decomposition, with combining marks dropped, is a single other character."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF or _is_mark(ch):
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if not _is_mark(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c: Column) -> Column:
    """Canonical decomposition with combining marks dropped ('Farmácia' -> 'Farmacia')."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{M}+", "")


def category_key(c: Column) -> Column:
    """Normalized spending category: trimmed, accents removed, lower-cased; null stays null."""
    return F.lower(strip_accents(trim_ws(c)))


def account_type_key(c: Column) -> Column:
    """Normalized account type: trimmed, accents removed, upper-cased ('POUPANÇA' -> 'POUPANCA')."""
    return F.upper(strip_accents(trim_ws(c)))


def python_category_key(s: str | None) -> str | None:
    """The same rule in plain Python, for checks on small inputs."""
    if s is None:
        return None
    d = unicodedata.normalize("NFD", s.strip(_PY_WS))
    return "".join(x for x in d if not _is_mark(x)).lower()


# White_Space code points, for the Python twin of trim_ws.
_PY_WS = "".join(
    chr(c)
    for c in (
        list(range(0x09, 0x0E))
        + [0x20, 0x85, 0xA0, 0x1680]
        + list(range(0x2000, 0x200B))
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    )
)


@functools.lru_cache(maxsize=1)
def _nfc_unstable_class() -> str:
    """A regex character class of the characters that NFC changes on their
    own (singleton decompositions), as ranges built from the Unicode database."""
    ranges: list[list[int]] = []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.normalize("NFC", ch) != ch:
            if ranges and ranges[-1][1] == cp - 1:
                ranges[-1][1] = cp
            else:
                ranges.append([cp, cp])
    parts = [f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges]
    return "[" + "".join(parts) + "]"


def may_change_under_nfc(c: Column) -> Column:
    """False when ``c`` is surely in NFC: no combining mark that could compose
    with its predecessor, no Hangul jamo and no character NFC replaces."""
    return c.rlike(r"\p{M}|[\x{1100}-\x{11FF}]|" + _nfc_unstable_class())


def _nfc_series(s: pd.Series) -> pd.Series:
    out = s.copy()
    present = s.notna()
    uniq = {v: unicodedata.normalize("NFC", v) for v in s[present].unique()}
    out[present] = s[present].map(uniq)
    return out


nfc = F.pandas_udf(_nfc_series, T.StringType())
nfc.__doc__ = "Unicode composed form (NFC) of a string column; null stays null."

"""Text expressions used to conform raw feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: Column | str) -> Column:
    """Trim outer Unicode white space, then upper-case; inner spaces stay and null stays null.

    The trim with a character set runs only where the first or last character is white space.
    """
    x = _col(c)
    edge = list(WHITESPACE)
    needs_trim = F.substring(x, 1, 1).isin(edge) | F.substring(x, -1, 1).isin(edge)
    return F.upper(F.when(needs_trim, F.btrim(x, F.lit(WHITESPACE))).otherwise(x))


def alphanumeric(c: Column | str) -> Column:
    """Drop every character outside A-Z and 0-9 (the input is expected upper-cased already)."""
    return F.regexp_replace(_col(c), "[^A-Z0-9]", "")


def airline_key(code: Column | str, name: Column | str) -> Column:
    """Airline business key: the normalised code unless null or empty, else the normalised name
    stripped to A-Z0-9 (null when the name is null)."""
    n_code = normalize(code)
    return F.coalesce(F.nullif(n_code, F.lit("")), alphanumeric(normalize(name)))


def strip_suffix(c: Column | str, marker: str = " - PRE ") -> Column:
    """Remove a historical-name suffix such as ' - PRE 03/01/2011' (case-sensitive)."""
    idx = F.instr(_col(c), marker)
    return F.when(idx > 0, F.substring(_col(c), F.lit(1), idx - 1)).otherwise(_col(c))


def joined_label(*parts: Column | str, sep: str = " - ") -> Column:
    """Join parts with a separator; null when any part is null."""
    cols = [_col(p) for p in parts]
    out = cols[0]
    for c in cols[1:]:
        out = F.concat(out, F.lit(sep), c)
    return out

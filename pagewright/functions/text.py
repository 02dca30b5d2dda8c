"""Text cleaning, whitespace handling and tokenising as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters of Python's ``str.isspace`` / ``re`` ``\s``:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.  Java's ``\s`` knows only six of
# them, so the class is spelled out for the JVM regex engine.
WHITESPACE_CLASS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# The six characters of Java's ``\s``: space, tab, LF, VT, FF, CR.
JAVA_WHITESPACE_CLASS = r" \t\n\x{0b}\f\r"

# The same characters listed one by one, for ``btrim``.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_NOT_KEPT = "[^A-Za-z0-9" + WHITESPACE_CLASS + "]"
_WS_RUN = "[" + WHITESPACE_CLASS + "]+"
_JAVA_WS_RUN = "[" + JAVA_WHITESPACE_CLASS + "]+"

# Line breaks a multi-line text is split on before cleaning.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter, digit or
    whitespace, lower-case, then strip whitespace from both ends.

    Inner whitespace is kept as it is: runs of spaces, tabs and no-break
    spaces survive, so that a later split on U+0020 keeps a tab inside its
    token.  ``'  Don't STOP, now!  '`` becomes ``'dont stop now'``.
    """
    deleted = F.regexp_replace(_col(c), _NOT_KEPT + "+", "")
    return F.btrim(F.lower(deleted), F.lit(WHITESPACE_CHARS))


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse each run of (Python) whitespace to one space and strip."""
    return F.trim(F.regexp_replace(_col(c), _WS_RUN, " "))


def collapse_java_whitespace(c: Column | str) -> Column:
    """Collapse runs of space, tab, LF, VT, FF and CR to one space and strip
    spaces; other whitespace such as U+00A0 is left in place."""
    return F.trim(F.regexp_replace(_col(c), _JAVA_WS_RUN, " "))


def split_tokens(clean: Column | str) -> Column:
    """Split cleaned text on U+0020 only, without empty pieces.

    Splitting on runs of spaces gives exactly the non-empty pieces of a
    single-space split, because cleaned text has no space at either end; the
    one empty piece of an empty line is removed with ``array_remove``.
    """
    return F.array_remove(F.split(_col(clean), " +"), "")


def split_terms(c: Column | str) -> Column:
    """Search terms: clean the text and split on any whitespace run."""
    return F.array_remove(F.split(clean_text(c), _WS_RUN), "")


def split_lines(c: Column | str) -> Column:
    """Split a multi-line text at CR LF, CR or LF."""
    return F.split(_col(c), LINE_BREAK, -1)

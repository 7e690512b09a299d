"""Text helpers shared by extraction, training and serving.

Two cleaning profiles exist because the archive extractor and the live scorer
were written separately and clean text differently:

* ``archive``: split on any Unicode white space, keep ASCII letters, digits
  and underscore, lower-case.
* ``live``: split on ASCII white space only, keep ASCII letters and digits,
  lower-case; URL and empty tokens survive.

All helpers are built-in Column expressions, so they run inside the JVM and
take part in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item written when a post has no value for a modality.
SENTINEL = "None"

# Unicode white space for archive tokens: tab to carriage return, the ASCII
# separators 0x1c-0x1f, space, next-line and every Unicode space separator
# (no-break and ideographic spaces included).
_ARCHIVE_WS_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
ARCHIVE_WS = rf"[{_ARCHIVE_WS_CHARS}]+"

# ASCII white space for live tokens: space, tab, newline, vertical tab,
# form feed and carriage return.
LIVE_WS = r"[ \t\n\x0B\f\r]+"

_ARCHIVE_DROP = r"[^A-Za-z0-9_]"
_LIVE_DROP = r"[^A-Za-z0-9]"


def id_suffix(col: Column) -> Column:
    """Text after the last colon, or all of it when there is none."""
    return F.substring_index(col, ":", -1)


def clean_token(col: Column) -> Column:
    """Delete all but ASCII letters, digits and underscore, then lower-case."""
    return F.lower(F.regexp_replace(col, _ARCHIVE_DROP, ""))


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{ARCHIVE_WS}|{ARCHIVE_WS}$", "")


def archive_tokens(col: Column) -> Column:
    """Split on runs of Unicode white space and clean each piece.

    Empty pieces are kept; callers that write pairs drop them.
    """
    return F.transform(F.split(col, ARCHIVE_WS, -1), clean_token)


def archive_words(col: Column) -> Column:
    """The tokens of ``archive_tokens`` that are not empty, cleaned in one pass over the text.

    An empty piece may remain at either end.
    """
    return F.split(F.lower(F.regexp_replace(col, rf"[^A-Za-z0-9_{_ARCHIVE_WS_CHARS}]+", "")), ARCHIVE_WS, -1)


def live_tokens(col: Column) -> Column:
    """Split on runs of ASCII white space and keep ASCII letters and digits.

    Empty pieces are dropped at the end only, as a Java ``String.split``
    would; a leading separator yields a leading empty token.  An empty text is
    one empty token, a text of white space alone has none.
    """
    stripped = F.regexp_replace(col, rf"{LIVE_WS}\z", "")
    pieces = F.when((stripped == "") & (col != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, LIVE_WS, -1)
    )
    return F.transform(pieces, lambda t: F.lower(F.regexp_replace(t, _LIVE_DROP, "")))


def query_words(col: Column) -> Column:
    """Words of a free-text query: lower-cased and split on single spaces."""
    return F.split(F.lower(col), " ", -1)

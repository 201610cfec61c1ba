"""Column expressions for parsing text: integers, tokens, links and padded numbers.

All parsing goes through ``try_`` functions or regular expressions, so a bad value
becomes null instead of failing an ANSI-mode job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link: 'http://' or 'https://' followed by one or more non-white-space characters.
LINK_PATTERN = r"https?://\S+"
UNSIGNED_DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_unsigned(c: Column | str) -> Column:
    """A text of one or more ASCII digits as a bigint, else null (also on overflow)."""
    c = _col(c)
    return F.when(c.rlike(UNSIGNED_DIGITS), c.try_cast("bigint"))


def read_signed(c: Column | str) -> Column:
    """An optional '-' then ASCII digits as a bigint, else null."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def read_number(c: Column | str) -> Column:
    """A decimal number as a double, else null."""
    return _col(c).try_cast("double")


def links(c: Column | str) -> Column:
    """All non-overlapping link matches of a line, left to right."""
    return F.regexp_extract_all(_col(c), F.lit(LINK_PATTERN), 0)


def ws_tokens(c: Column | str) -> Column:
    """Tokens separated by runs of white space, without empty tokens."""
    return F.filter(F.split(F.trim(_col(c)), r"\s+"), lambda t: t != "")


def token_at(tokens: Column, i: int) -> Column:
    """Token ``i`` (0-based), or null when there are not enough tokens."""
    return F.try_element_at(tokens, F.lit(i + 1))


def drop_last_char(c: Column) -> Column:
    """A text without its last character (a unit such as 'm' or '%')."""
    return c.substr(F.lit(1), F.length(c) - 1)


def pad_number(i: Column | str, width: int) -> Column:
    """Zero-padded decimal text of exactly ``width`` characters.

    Negative ids, and ids wider than ``width``, raise an error at run time
    instead of being truncated.
    """
    i = _col(i)
    text = F.format_string(f"%0{width}d", i.cast("bigint"))
    bad = i.isNotNull() & ((i < 0) | (F.length(text) > width))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"id does not fit in {width} digits: "),
                                              i.cast("string")))).otherwise(text)


def hash_number(i: Column | str, length: int) -> Column:
    """The first ``length`` lowercase hex characters of the SHA-256 of the id's decimal text.

    SHA-256 gives 64 characters; a longer request fails.
    """
    if length > 64:
        raise ValueError("hash codes are at most 64 characters long")
    return F.substring(F.sha2(_col(i).cast("string"), 256), 1, length)

"""Tokenising and extracting fields from host text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """The runs of non-white-space characters of a line, in order."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def token(toks: Column, n: int) -> Column:
    """Token ``n`` (from 1) of a token array, NULL when missing."""
    return F.try_element_at(toks, F.lit(n))


def word_after(line: Column, marker: str, word: str = "[^ ]+") -> Column:
    """The run matching ``word`` right after the first ``marker`` followed by one.

    NULL when no such place exists.
    """
    pattern = re.escape(marker) + "(" + word + ")"
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))


def text_after(line: Column, marker: str) -> Column:
    """Everything after the first ``marker`` up to the end, NULL if absent."""
    pos = F.instr(line, marker)
    return F.when(pos > 0, F.substring(line, pos + F.lit(len(marker)), F.lit(1 << 30)))


def last_colon_suffix(address: Column) -> Column:
    """The text after the last colon of an address; NULL without a colon."""
    return F.when(address.contains(":"), F.substring_index(address, ":", -1))

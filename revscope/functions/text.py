"""Text expressions: Unicode stripping and the two tokenisers.

* Review fields are stripped of every character Python's ``str.isspace``
  accepts (tab, line feed, no-break space, em space, ideographic space, ...);
  Spark's ``trim`` only removes ASCII spaces.
* The sentiment lexicon reads maximal runs of ASCII letters and apostrophes.
* Search reads maximal runs of Unicode letters, numbers and underscore of two
  or more characters; Java's ``\\w`` is ASCII-only, so the classes are spelled
  out.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts, built from that rule.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Sentiment tokens: runs of ASCII letters and apostrophes.
LEXICON_TOKEN_PATTERN = "[A-Za-z']+"

# Search tokens: runs of two or more Unicode letters, numbers or underscores.
SEARCH_TOKEN_PATTERN = "[\\p{L}\\p{N}_]{2,}"


def strip_ws(c: Column) -> Column:
    """Strip Unicode white space from both ends; null stays null."""
    return F.btrim(c.cast("string"), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column) -> Column:
    """True for null or for text made only of white space."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def lexicon_tokens(c: Column) -> Column:
    """Distinct lower-cased ASCII letter/apostrophe tokens; empty for null."""
    tokens = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(LEXICON_TOKEN_PATTERN), 0)
    return F.array_distinct(F.transform(tokens, lambda t: F.lower(t)))


def search_tokens(c: Column) -> Column:
    """Lower-cased search tokens in text order; empty for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(SEARCH_TOKEN_PATTERN), 0)


def with_bigrams(tokens: Column) -> Column:
    """The tokens followed by each consecutive pair joined by one space."""
    n = F.size(tokens)
    pairs = F.zip_with(
        F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.concat(tokens, pairs)

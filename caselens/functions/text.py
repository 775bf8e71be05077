"""Word and blank-text rules as Spark column expressions.

A case text is lower-cased with full Unicode case mapping, split at every
space, comma, full stop, colon, semicolon and question mark, and only tokens
made wholly of the letters a-z are words. Tabs and line breaks do not split,
so a token holding one is dropped, as are tokens with digits, hyphens,
apostrophes, brackets or accented letters, and empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that separate tokens: space , . : ; ?
WORD_DELIMITERS = "[ ,.:;?]"

# A kept token: one or more of a-z and nothing else. ``\A``/``\z`` anchor the
# whole token; ``$`` would also match before a trailing line break.
WORD_SHAPE = r"\A[a-z]+\z"

# The words of a lower-cased text in one pass: a maximal run of a-z that
# starts after a delimiter (or at the start) and ends before one (or at the
# end). Equivalent to splitting at the delimiters and keeping all-a-z tokens.
WORD_RUN = r"(?<![^ ,.:;?])[a-z]++(?![^ ,.:;?])"

# White space for "blank" texts: Java's Unicode-aware \s, i.e. any Unicode
# white space character.
BLANK_SHAPE = r"(?U)\A\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(c: Column | str) -> Column:
    """Array of all tokens of the lower-cased text, kept or not; null text gives null."""
    return F.split(F.lower(_col(c)), WORD_DELIMITERS, -1)


def words_of(c: Column | str) -> Column:
    """Array of the words of a text, in order and with repeats; null text gives null.

    One regular-expression pass over the lower-cased text; tokens that are
    not words never become array elements.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_RUN), F.lit(0))


def is_word(c: Column | str) -> Column:
    """True when a token is made wholly of the letters a-z."""
    return _col(c).rlike(WORD_SHAPE)


def is_blank(c: Column | str) -> Column:
    """True for a text that is empty or only white space (null is not blank)."""
    return _col(c).rlike(BLANK_SHAPE)


def is_blank_not_empty(c: Column | str) -> Column:
    """True for a non-empty text made only of white space."""
    text = _col(c)
    return (text != "") & text.rlike(BLANK_SHAPE)

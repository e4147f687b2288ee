"""Column expressions for cleaning text, filtering tokens, and parsing and formatting keyword lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    expr,
    format_string,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

# A token containing any of these is not a word: ASCII digits, ASCII punctuation except = ` ~,
# and common Chinese punctuation.
BLOCKED_CHARACTERS = (
    "0123456789" + "!\"#$%&'()*+,-./:;<>?@[\\]^_{|}" + "“”、。【】！（），．：；"
)

# Matches an empty token, a single space, or any blocked character. Both Spark and Arrow support the hex escapes.
NON_WORD_PATTERN = (
    r"\A ?\z|["
    + "".join(rf"\x{{{ord(character):x}}}" for character in BLOCKED_CHARACTERS)
    + "]"
)

# Matches every alphanumeric sequence, but captures only those without an ASCII digit.
WORD_PATTERN = r"([\p{L}\p{N}&&[^0-9]]++)(?![0-9])|[\p{L}\p{N}]++"

LINE_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def strip_list_formatting(text: Column | str) -> Column:
    """Strip the crawler's stringified-list formatting by removing the first code point and all ASCII quotes."""
    return replace(replace(substr(text, lit(2)), lit("'")), lit('"'))


def is_word(token: Column) -> Column:
    """Return false if the token is empty, is a single space, or contains a blocked character."""
    return ~token.rlike(NON_WORD_PATTERN)


def drop_empty_tokens(token_column: str) -> Column:
    """Remove null and empty tokens from an array column. A null array becomes an empty array."""
    return expr(f"coalesce(filter({token_column}, token -> token != ''), array())")


def extract_words(text: Column | str) -> Column:
    """Tokenize text without a lexicon by extracting the alphanumeric sequences that contain no ASCII digit."""
    return array_remove(regexp_extract_all(text, lit(WORD_PATTERN)), "")


def char_ngrams(text: Column | str, length: Column) -> Column:
    """Extract overlapping n-grams of ``length`` code points in one scan, avoiding a ``substr`` call per position."""
    return regexp_extract_all(text, format_string("(?s)(?=(.{%d})).", length))


def parse_keyword_list(text: Column | str) -> Column:
    """Parse ``'a', 'b'`` into an array, preserving positions. Empty entries become null."""
    return transform(
        split(translate(text, "' ", ""), ","),
        lambda keyword: when(keyword != "", keyword),
    )


def format_keyword_list(keywords: Column | str) -> Column:
    """Format keywords as ``'a', 'b'`` on one line, escaping tabs and line breaks."""
    line = concat(lit("'"), array_join(keywords, "', '"), lit("'"))
    for character, escape in LINE_ESCAPES.items():
        line = replace(line, lit(character), lit(escape))
    return line

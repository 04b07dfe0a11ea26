"""Column expressions for wiki link extraction.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors. The rules:

* A link token runs from ``[`` to the first ``]`` that follows at least one other
  character on the same line (lazy match; Java's ``.`` stops at LF, CR, U+0085,
  U+2028 and U+2029). ``[[A]]`` therefore gives the token ``[[A]``, and the
  single-bracket ``[note]`` is a token too.
* ``open`` is 2 when the token starts with ``[[``, else 1.
* A token is kept when its length in UTF-16 units is from ``open + 2`` to
  ``max_length``, the character after the brackets is not one of the
  rejected first characters, and the token holds none of the forbidden
  characters anywhere, label included.
* The target runs from after the brackets to the first ``#`` if any, else the
  first ``|``, else the first ``]``; every ASCII white space character becomes
  ``_``; an empty target is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex of one link token (Java syntax, as used by Spark's regexp functions).
LINK_TOKEN_PATTERN = r"\[.+?\]"

# Longest accepted token, in UTF-16 code units, brackets and label included.
DEFAULT_MAX_TOKEN_LENGTH = 100

# Characters that may not follow the opening brackets.
REJECTED_FIRST_CHARS = [".", "-", "&", "#", ",", "{", "'"]

# Characters that reject a token wherever they appear in it.
FORBIDDEN_CHARS = ["&", ",", ":"]

# ASCII white space as matched by Java's \s: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Characters above U+FFFF take two UTF-16 units.
_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"


def open_width(token: Column) -> Column:
    """2 for a token that starts with ``[[``, else 1."""
    return F.when(token.startswith("[["), F.lit(2)).otherwise(F.lit(1))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: code points plus one per supplementary character."""
    return F.length(text) + F.regexp_count(text, F.lit(_SUPPLEMENTARY))


def length_ok(token: Column, max_length: int = DEFAULT_MAX_TOKEN_LENGTH) -> Column:
    n = utf16_length(token)
    return (n >= open_width(token) + 2) & (n <= F.lit(max_length))


def first_char_ok(token: Column) -> Column:
    first = F.substring(token, open_width(token) + 1, 1)
    return ~first.isin(*REJECTED_FIRST_CHARS)


def forbidden_free(token: Column) -> Column:
    ok = F.lit(True)
    for ch in FORBIDDEN_CHARS:
        ok = ok & ~token.contains(ch)
    return ok


def token_accepted(token: Column, max_length: int = DEFAULT_MAX_TOKEN_LENGTH) -> Column:
    """True when the token passes the length, first-character and forbidden-character tests."""
    return length_ok(token, max_length) & first_char_ok(token) & forbidden_free(token)


def link_target(token: Column) -> Column:
    """Page key a token points at (may be empty; callers drop empty targets).

    Positions below are 0-based offsets into the token: a ``#`` wins over a
    ``|``, which wins over the closing bracket, so ``[[A|b#c]]`` gives ``A|b``.
    """
    start = open_width(token)
    pipe = F.instr(token, "|") - 1
    close = F.instr(token, "]") - 1
    hash_ = F.instr(token, "#") - 1
    end = F.when(hash_ > 0, hash_).when(pipe > 0, pipe).otherwise(close)
    raw = F.substring(token, start + 1, F.greatest(end - start, F.lit(0)))
    return F.regexp_replace(raw, ASCII_WHITESPACE_CLASS, "_")


def link_phrase(token: Column) -> Column:
    """The text a reader sees for a link, in lower case with single spaces.

    That is what follows the first ``|``, or else the target up to its ``#``.
    """
    inside = F.substring(token, open_width(token) + 1, F.length(token) - open_width(token) - 1)
    label = F.substring(token, F.instr(token, "|") + 1, F.length(token) - F.instr(token, "|") - 1)
    shown = F.when(token.contains("|"), label).otherwise(F.substring_index(inside, "#", 1))
    return F.lower(F.trim(F.regexp_replace(shown, r"[ \t\n\x0B\f\r_]+", " ")))


def link_tokens_array(body: Column) -> Column:
    """All non-overlapping link tokens of a text, left to right."""
    return F.regexp_extract_all(body, F.lit(LINK_TOKEN_PATTERN), 0)


def links_of_text(text: Column, max_length: int = DEFAULT_MAX_TOKEN_LENGTH) -> Column:
    """Accepted link targets of a text, in order, as an array (empty for null text).

    Uses higher-order functions so a whole revision's links are computed in one
    expression without exploding rows.
    """
    tokens = link_tokens_array(F.coalesce(text, F.lit("")))
    kept = F.filter(tokens, lambda t: token_accepted(t, max_length))
    targets = F.transform(kept, link_target)
    return F.filter(targets, lambda d: d != F.lit(""))

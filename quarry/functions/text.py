"""Tokenizers and text normalizers used by the word and bigram jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of a classic string tokenizer: space, tab, line feed, carriage return, form feed.
TOKENIZER_SPACE = " \t\n\r\f"
# Whitespace of a regular-expression `\s`: space, tab, line feed, vertical tab, form feed, carriage return.
REGEX_SPACE = " \t\n\x0b\f\r"
# The 32 printable ASCII punctuation characters, as a character class (ranges ! to /, : to @, [ to `, { to ~).
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"


def _class(chars: str) -> str:
    escaped = "".join({"\t": r"\t", "\n": r"\n", "\r": r"\r", "\f": r"\f", "\x0b": r"\x0B"}.get(c, c) for c in chars)
    return f"[{escaped}]"


def _not_class(chars: str) -> str:
    return "[^" + _class(chars)[1:]


def whitespace_tokens(text: Column, keep_empty: bool = False, spaces: str = TOKENIZER_SPACE) -> Column:
    """Split on runs of ``spaces``, keeping case and punctuation.

    By default no token is empty. With ``keep_empty`` the split follows the
    usual regular-expression split: a leading whitespace run gives a leading
    empty token, trailing runs give none, an empty line gives one empty token
    and a whitespace-only line gives none.
    """
    tokens = F.regexp_extract_all(text, F.lit(_not_class(spaces) + "+"), 0)
    if not keep_empty:
        return tokens
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(text.rlike("^" + _class(spaces)) & (F.size(tokens) > 0), F.concat(F.array(F.lit("")), tokens))
        .otherwise(tokens)
    )


def word_tokens(text: Column, pattern: str = "[a-z0-9_]+") -> Column:
    """Lower-case, then take maximal runs of ``pattern`` (ASCII word characters by default)."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def strip_punctuation(text: Column) -> Column:
    """Delete every ASCII punctuation character, so ``we'll`` becomes ``well``."""
    return F.regexp_replace(text, ASCII_PUNCTUATION, "")


def normalize_text(text: Column) -> Column:
    """Lower-case and turn every character other than a-z and 0-9 into a space."""
    return F.regexp_replace(F.lower(text), "[^a-z0-9]", " ")


def adjacent_pairs(tokens: Column, sep: str = " ", drop_empty: bool = True) -> Column:
    """Each token joined to the next one in the same array; no pairs for fewer than two tokens.

    With ``drop_empty`` a pair with an empty side is dropped after pairing, so an
    empty token still breaks the chain.
    """
    pairs = F.zip_with(
        tokens,
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda a, b: F.when(b.isNotNull(), F.struct(a.alias("first"), b.alias("second"))),
    )
    pairs = F.filter(pairs, lambda p: p.isNotNull())
    if drop_empty:
        pairs = F.filter(pairs, lambda p: (p["first"] != F.lit("")) & (p["second"] != F.lit("")))
    return F.transform(pairs, lambda p: F.concat_ws(sep, p["first"], p["second"]))


def bigram_tokens(text: Column) -> Column:
    """Case-sensitive tokens for bigram counting: punctuation deleted, split on whitespace runs."""
    return whitespace_tokens(strip_punctuation(text), spaces=REGEX_SPACE)


def normalized_tokens(text: Column) -> Column:
    """Lower-cased tokens split at single spaces after normalization (empty tokens kept)."""
    return F.split(normalize_text(text), " ")


def normalized_bigrams(text: Column) -> Column:
    """Lower-cased bigrams of tokens split at single spaces after normalization."""
    return adjacent_pairs(normalized_tokens(text))

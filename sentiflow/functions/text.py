"""Text cleaners as native Column expressions.

Three cleaners exist because the message stream, the model trainer and the corpus
preparation each define "clean" differently; they must stay separate.  All of them are
chains of ``regexp_replace`` so they run inside whole-stage code generation.

Java regular expressions treat ``\\s`` and ``\\w`` as ASCII, so Unicode whitespace and
word characters are spelled out as explicit character-class bodies below.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the information separators U+001C-U+001F (which Python's
# str.isspace also treats as whitespace).
WS = r"\p{IsWhite_Space}\x{1c}-\x{1f}"
# Unicode White_Space only.
UNICODE_WS = r"\p{IsWhite_Space}"
# Word characters: letters, digits of any script, underscore.
WORD = r"\p{L}\p{N}_"
# The Unicode White_Space characters (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000), for trimming without a regex.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same plus the information separators U+001C-U+001F.
WHITE_SPACE_AND_SEPARATORS = WHITE_SPACE_CHARS + "\x1c\x1d\x1e\x1f"
# Java's ASCII whitespace, as used by the model's tokenizer.
ASCII_WS = r" \t\n\x{0B}\f\r"


def clean_social(text: Column) -> Column:
    """Stream cleaner: strip URLs, mentions, hashtags and everything but ASCII letters.

    Null becomes ''.  ``http``/``www`` start a URL even inside a word.  The result is
    lower-case ASCII letters separated by single spaces, trimmed.
    """
    t = F.coalesce(text, F.lit(""))
    t = F.regexp_replace(t, rf"(?:http|www)[^{WS}]+", "")
    t = F.regexp_replace(t, rf"[@#][{WORD}]+", "")
    t = F.regexp_replace(t, rf"[^a-zA-Z{WS}]", "")
    t = F.regexp_replace(t, rf"[{WS}]+", " ")
    return F.trim(F.lower(t))


def hashtags(text: Column) -> Column:
    """Distinct lower-case hashtags of a text outside URLs, without their #; a null text has none."""
    t = F.regexp_replace(F.coalesce(text, F.lit("")), rf"(?:http|www)[^{WS}]+", "")
    return F.array_distinct(F.regexp_extract_all(F.lower(t), F.lit(rf"#([{WORD}]+)"), 1))


def clean_letters(text: Column) -> Column:
    """Trainer cleaner: lowercase, then delete everything but a-z and ASCII whitespace.

    Spaces are neither collapsed nor trimmed, and the letters of URLs survive.
    """
    return F.regexp_replace(F.lower(text), rf"[^a-z{ASCII_WS}]", "")


def clean_corpus(text: Column) -> Column:
    """Corpus cleaner used to prepare labelled training and test files.

    Removes URLs and user handles, turns punctuation and digits into spaces, collapses
    whitespace runs of two or more, strips, lowercases and finally drops non-ASCII
    characters.  Hashtag words, single newlines and underscores survive.  Null stays null.
    """
    t = F.regexp_replace(text, rf"https?://[^{WS}]+", "")
    t = F.regexp_replace(t, rf" www[^{WS}]+", "")
    t = F.regexp_replace(t, rf"@[^{WS}]+", "")
    t = F.regexp_replace(t, rf"[^{WORD}{WS}]|\p{{Nd}}", " ")
    t = F.regexp_replace(t, rf"[{WS}]{{2,}}", " ")
    t = F.call_function("btrim", t, F.lit(WHITE_SPACE_AND_SEPARATORS))
    t = F.lower(t)
    return F.regexp_replace(t, r"[^\x{00}-\x{7F}]", "")


def normalized_content(text: Column) -> Column:
    """Lower-cased text with Unicode whitespace runs collapsed and trimmed (spam key)."""
    t = F.regexp_replace(F.lower(text), rf"[{UNICODE_WS}]+", " ")
    return F.trim(t)


def split_ascii_words(cleaned: Column) -> Column:
    """Split at each ASCII whitespace character and drop empty words."""
    return F.filter(F.split(cleaned, f"[{ASCII_WS}]"), lambda w: w != "")


def _fold_accents(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s).lower()
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


def _fold_series(texts: pd.Series) -> pd.Series:
    return texts.map(_fold_accents)


def fold_accents(text: Column) -> Column:
    """NFD-decompose, lowercase and drop nonspacing marks (Arrow-batched pandas UDF).

    Spark has no Unicode normalisation function, so this is the one text step that
    runs in Python.
    """
    return F.pandas_udf(_fold_series, "string")(text)


def text_length(cleaned: Column) -> Column:
    """Characters (code points) of a cleaned text."""
    return F.length(cleaned)

"""Text column functions, all JVM-side regular expressions and array functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwright.functions.arrays import bind

# A small default English stopword set for the raw-text statistics.
DEFAULT_STOPWORDS = ("the", "a", "an", "and", "is", "to", "of", "in")

_WS_RUN = r"(?U)\s+"
_TRIM_WS = r"(?U)^\s+|\s+$"


def whitespace_tokens(text: Column) -> Column:
    """Tokens split on runs of white space; leading and trailing space ignored."""
    stripped = F.regexp_replace(text, _TRIM_WS, "")
    return F.filter(F.split(stripped, _WS_RUN), lambda t: t != F.lit(""))


def _count(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, pred)).cast("int")


def text_stats(text: Column, stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> dict[str, Column]:
    """Seven statistics of raw text.

    word_count splits on single spaces (empty pieces count); char_count counts
    code points; the other five use white-space-run tokens: mean token length
    (null when there are none), case-sensitive stopwords, hashtags ('#...'),
    all-digit tokens and upper-case tokens (every letter upper-case, at least one).
    """
    toks = whitespace_tokens(text)
    stop = F.array(*[F.lit(s) for s in stopwords]) if stopwords else F.array().cast("array<string>")
    total_len = F.aggregate(toks, F.lit(0).cast("long"), lambda acc, t: acc + F.length(t))
    n = F.size(toks)
    return {
        "word_count": F.size(F.split(text, " ")).cast("int"),
        "char_count": F.length(text).cast("int"),
        "avg_word_length": F.when(n > 0, total_len / n),
        "stopwords": _count(toks, lambda t: F.array_contains(stop, t)),
        "hashtags": _count(toks, lambda t: t.startswith("#")),
        "numerics": _count(toks, lambda t: t.rlike(r"^[0-9]+$")),
        "upper_case": _count(
            toks, lambda t: t.rlike(r"^[^\p{Ll}\p{Lt}\p{Lm}\p{Lo}]*\p{Lu}[^\p{Ll}\p{Lt}\p{Lm}\p{Lo}]*$")
        ),
    }


def letter_tokens(text: Column) -> Column:
    """Every maximal run of ASCII letters and apostrophes, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit("([A-Za-z']+)"), 1), lambda t: F.lower(t))


def remove_stopwords(tokens: Column, stopwords: Iterable[str]) -> Column:
    """Drop tokens equal to a stopword, keeping order and repeats of the rest."""
    stop = list(stopwords)
    if not stop:
        return tokens
    arr = F.array(*[F.lit(s) for s in stop])
    return F.filter(tokens, lambda t: ~F.array_contains(arr, t))


def _alternation(words: Iterable[str]) -> str:
    import re

    return "|".join(re.escape(w) for w in sorted(set(words), key=lambda w: (-len(w), w)))


def clean_cyrillic_text(text: Column, stopwords: Iterable[str] = ()) -> Column:
    """Clean post text for bag-of-words work.

    In order: Unicode lower-case; drop stopwords as whole words; drop 'http'
    and the non-space run after it; drop runs of [a-z0-9]; drop punctuation
    and digits of any script; squeeze white space; trim.
    """
    t = F.lower(text)
    words = list(stopwords)
    if words:
        t = F.regexp_replace(t, r"(?U)\b(" + _alternation(words) + r")\b", "")
    t = F.regexp_replace(t, r"http\S*", "")
    t = F.regexp_replace(t, r"[a-z0-9]+", "")
    t = F.regexp_replace(t, r"[\p{P}!-/:-@\[-`{-~\p{Nd}]", "")
    t = F.regexp_replace(t, _WS_RUN, " ")
    return F.regexp_replace(t, _TRIM_WS, "")


def word_runs(text: Column, min_len: int = 2) -> Column:
    """Runs of at least ``min_len`` word characters (Unicode), in order."""
    return F.regexp_extract_all(text, F.lit(r"(?U)(\w{" + str(min_len) + r",})"), 1)


def ngrams(tokens: Column, n_min: int = 1, n_max: int = 3) -> Column:
    """All n-grams of consecutive tokens for n in n_min..n_max, joined by spaces.

    The token array is bound once per row, so a token expression (such as
    a regular-expression split) is not re-evaluated for every n-gram.
    """
    def gram_at(t: Column, n: int):
        # A one-parameter lambda: transform passes the element index to a
        # second parameter, so n must not be bound as a default argument.
        return lambda i: F.array_join(F.slice(t, i, n), " ")

    def body(t: Column) -> Column:
        parts = []
        for n in range(n_min, n_max + 1):
            grams = F.transform(F.sequence(F.lit(1), F.greatest(F.size(t) - n + 1, F.lit(1))), gram_at(t, n))
            parts.append(F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>")))
        return F.flatten(F.array(*parts)) if len(parts) > 1 else parts[0]

    return bind(tokens, body)

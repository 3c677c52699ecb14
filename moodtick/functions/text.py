"""Text columns: post text assembly, keyword relevance, tokens, normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of ASCII letters with at most one apostrophe-joined suffix
# ("don't", "fed's").  Applied to lower-cased text, so case never matters.
TOKEN_PATTERN = r"[a-z]+(?:'[a-z]+)?"

# Characters that continue a word for the word-boundary rule: letters, digits
# and the underscore of any script.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def post_text(title: Column, body: Column) -> Column:
    """Title, one space, body.  A missing part reads as ''; nothing is trimmed."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(body, F.lit("")))


def padded(text: Column) -> Column:
    """Lower-cased text with one space added on each side."""
    return F.concat(F.lit(" "), F.lower(text), F.lit(" "))


def contains_phrase(text: Column, phrase: Column, boundary: str = "space") -> Column:
    """Does ``text`` mention ``phrase``?

    ``boundary="space"`` is the collector's rule: the phrase, as written and
    padded with spaces, must occur in the padded lower-cased text, so
    punctuation or a line break next to it hides it.  ``boundary="word"``
    accepts any non-word neighbour and the text ends instead.
    """
    if boundary == "space":
        return padded(text).contains(F.concat(F.lit(" "), phrase, F.lit(" ")))
    if boundary == "word":
        return _contains_word(F.lower(text), phrase)
    raise ValueError(f"unsupported boundary {boundary!r}")


def _contains_word(lowered: Column, phrase: Column) -> Column:
    pattern = F.concat(F.lit(f"(?<!{_WORD_CHAR})\\Q"), phrase, F.lit(f"\\E(?!{_WORD_CHAR})"))
    # The plain substring test is cheap and rules out most rows before the
    # per-row regular expression is compiled.
    return lowered.contains(phrase) & F.regexp(lowered, pattern)


def mentions_any(text: Column, keywords: Column, boundary: str = "space") -> Column:
    """True when the text mentions at least one phrase of the array ``keywords``."""
    if boundary == "space":
        padded_text = padded(text)
        return F.coalesce(
            F.exists(keywords, lambda k: padded_text.contains(F.concat(F.lit(" "), k, F.lit(" ")))),
            F.lit(False))
    lowered = F.lower(text)
    return F.coalesce(F.exists(keywords, lambda k: _contains_word(lowered, k)), F.lit(False))


def matching_phrases(text: Column, keywords: Column) -> Column:
    """The distinct phrases of ``keywords`` that ``text`` mentions (space rule)."""
    padded_text = padded(text)
    return F.array_distinct(
        F.filter(keywords, lambda k: padded_text.contains(F.concat(F.lit(" "), k, F.lit(" ")))))


def tokens(text: Column) -> Column:
    """Maximal matches of the token pattern in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def normalized_text(text: Column) -> Column:
    """Lower case, runs of Unicode white space collapsed to one space, ends trimmed."""
    collapsed = F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " ")
    return F.btrim(collapsed, F.lit(" "))

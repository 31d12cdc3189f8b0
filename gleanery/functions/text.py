"""String expressions. Whitespace always means Unicode whitespace, including non-breaking spaces."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

PLACEHOLDER = "{text}"


def trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trim(text), F.lit(""))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def word_count(text: Column | str) -> Column:
    return F.array_size(words(text))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null. Unlike ``regexp_substr``, this searches only once."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def distinct_lowercase_words(text: Column | str) -> Column:
    """Return the distinct letter sequences in the lowercased text, or an empty array for null."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0)
    )


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the literal ``terms``, ignoring word boundaries."""
    return text.rlike(any_term_pattern(terms))


def any_term_pattern(terms: Iterable[str]) -> str:
    """Build a regex matching any of ``terms``, grouped by first character so most positions need only one check."""
    groups = [
        (first, [term[1:] for term in group])
        for first, group in groupby(sorted(terms), lambda term: term[0])
    ]
    first_chars = "".join(_escape_regex(first) for first, _ in groups)
    branches = "|".join(
        f"{_escape_regex(first)}(?:{'|'.join(map(_escape_regex, suffixes))})"
        for first, suffixes in groups
    )
    return f"(?=[{first_chars}])(?:{branches})" if groups else "(?!)"


def sql_text(text: str | None) -> str:
    """Quote and escape ``text`` as a SQL literal."""
    return (
        "null"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _escape_regex(literal: str) -> str:
    return "".join(
        character if character.isalnum() else f"\\{character}" for character in literal
    )


def single_line(text: Column | str) -> Column:
    """Replace each line break with a space."""
    return F.regexp_replace(text, r"\R", " ")


def short_label(text: Column | str, length: int = 35) -> Column:
    """Truncate the text to ``length`` characters for a chart label, appending an ellipsis if it was longer."""
    return F.concat(
        F.substring(text, 1, length), F.when(F.length(text) > length, "…").otherwise("")
    )


def slugify(text: Column | str, separators: str) -> Column:
    """Lowercase the text and replace each character in ``separators`` with an underscore."""
    return F.translate(F.lower(text), separators, "_" * len(separators))


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension. Leading dots are not treated as extension separators."""
    return F.regexp_replace(
        F.substring_index(path, "/", -1), r"(?s)^(\.*+.+)\.[^.]*\z", "$1"
    )


def fill_template(template: str, text: Column) -> Column:
    """Substitute ``text`` verbatim for each ``{text}`` placeholder. Other braces are left unchanged."""
    if PLACEHOLDER not in template:
        raise ValueError(f"the template has no {PLACEHOLDER}")
    return F.replace(F.lit(template), F.lit(PLACEHOLDER), text)

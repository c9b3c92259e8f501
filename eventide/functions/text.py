"""Splitting and tokenizing text with Java's rules, as column expressions.

Java's ``String.split`` keeps leading and inner empty tokens but drops trailing ones; Spark's SQL
``split`` keeps them all. Removing the trailing empties restores Java's result; a text made of
separators only then gives one empty token, as Java does for an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
JAVA_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def java_split(text: Column, pattern: str) -> Column:
    """``text.split(pattern)`` with Java semantics for a single-character class ``pattern``.

    Trailing separators are stripped first, which drops the trailing empty tokens. An empty text
    gives one empty token; a text of separators only gives an empty array.
    """
    stripped = F.regexp_replace(text, f"{pattern}+\\z", "")
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def whitespace_tokens(text: Column) -> Column:
    """Lower-case, then split at every single whitespace character (Java rules); NULL text gives []."""
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(
        java_split(F.lower(text), JAVA_WHITESPACE))


def word_tokens(text: Column) -> Column:
    """Lower-case, then split on ASCII non-word characters (``\\W``), dropping empty tokens."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), "[^A-Za-z0-9_]", -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def space_words(line: Column) -> Column:
    """Split a line on every single space, Java rules: one event per word, trailing empties dropped."""
    return java_split(line, " ")

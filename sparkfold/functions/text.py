"""Column functions for labelled text lines and word tokens.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Characters deleted by text cleaning: the ten digits and . : , " ' ( ) [ ] | / ? ! ;
CLEAN_PATTERN = "[0-9.:,\"'()\\[\\]|/?!;]"

# A token is a maximal run of characters other than space, tab, newline,
# carriage return and form feed.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_label(line: str | Column) -> Column:
    """The part of a line before its first tab (the whole line when it has none)."""
    return F.substring_index(_col(line), TAB, 1)


def line_text(line: str | Column) -> Column:
    """The part after the first tab, up to the second tab or the end; null without a tab."""
    line = _col(line)
    after = F.substring(line, F.instr(line, TAB) + 1, F.length(line) + 1)
    return F.when(F.instr(line, TAB) > 0, F.substring_index(after, TAB, 1))


def malformed_reason(line: str | Column) -> Column:
    """``no_tab``, ``empty_label`` or ``empty_text`` for a line that cannot be parsed, else null."""
    line = _col(line)
    return (
        F.when(F.instr(line, TAB) == 0, F.lit("no_tab"))
        .when(line_label(line) == "", F.lit("empty_label"))
        .when(line_text(line) == "", F.lit("empty_text"))
    )


def normalize_text(text: str | Column) -> Column:
    """Lower-case by full Unicode rules, then delete digits and common punctuation."""
    return F.regexp_replace(F.lower(_col(text)), CLEAN_PATTERN, "")


def split_tokens(clean: str | Column) -> Column:
    """Ordered list of whitespace-separated tokens; empty for empty or null text."""
    return F.coalesce(
        F.regexp_extract_all(_col(clean), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def tokenize(text: str | Column) -> Column:
    """Clean and split text into its ordered token list."""
    return split_tokens(normalize_text(text))


def remove_words(tokens: str | Column, words) -> Column:
    """Drop tokens equal to one of ``words``, keeping order and repeats of the rest."""
    words = list(words)
    if not words:
        return _col(tokens)
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, t))


def word_ngrams(tokens: str | Column, n: int) -> Column:
    """Tokens, then space-joined n-grams of orders 2..n, each order in position order."""
    tokens = _col(tokens)
    parts = [tokens]
    for order in range(2, n + 1):
        starts = F.when(
            F.size(tokens) >= order, F.sequence(F.lit(1), F.size(tokens) - order + 1)
        ).otherwise(F.array().cast("array<int>"))
        parts.append(F.transform(starts, _joiner(tokens, order)))
    return F.flatten(F.array(*parts)) if len(parts) > 1 else tokens


def _joiner(tokens: Column, order: int):
    def join(start: Column) -> Column:
        return F.array_join(F.slice(tokens, start, order), " ")

    return join

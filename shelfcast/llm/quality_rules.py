"""Evaluate document quality with threshold rules compiled into one projection of built-in functions.

Every measure depends on a single document, so the plan is a scan and a projection, with no shuffle,
Python UDFs or skew.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    WORD_PATTERN,
    bind_once,
    pack_columns,
    text_or_empty,
    unpack_columns,
)

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from an or have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que pour est dans qui par au sur pas avec il
    el y los se las del por con no una su para al es lo como
""".split()

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Measures available to rules, as (numerator, denominator) counts. No denominator means a raw count.
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """A rule that rejects a document whose measure is below ``low`` or above ``high``.

    A ratio is checked only if its denominator is at least ``min_base``, since ratios are
    unreliable for short texts.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_base: int = 1

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {sorted(MEASURES)}"
            )

    def fails(self, counts: Column) -> Column:
        """Return whether a document with these counts violates the rule; never null."""
        numerator, denominator = MEASURES[self.measure]
        value = counts[numerator]
        if denominator:
            value = F.when(
                counts[denominator] >= self.min_base,
                F.try_divide(value, counts[denominator]),
            )
        out_of_range = (value < F.lit(self.low)) | (value > F.lit(self.high))
        return F.coalesce(out_of_range, F.lit(False))


# Always applied, in addition to the caller's thresholds.
BASE_THRESHOLDS = (
    Threshold("too_short", "words", low=20),
    Threshold("repeated_words", "repeat_word_ratio", high=0.3),
)

THRESHOLDS = (
    Threshold("odd_word_length", "mean_word_length", low=2.5, high=15),
    Threshold("symbols", "symbol_ratio", high=0.2),
    Threshold("few_stop_words", "stop_word_ratio", low=0.02, min_base=50),
    Threshold("shouting", "capital_ratio", high=0.5),
    Threshold("repeated_lines", "dup_line_ratio", high=0.5, min_base=4),
    Threshold("bullet_list", "bullet_line_ratio", high=0.9, min_base=4),
    Threshold("cut_off_lines", "ellipsis_line_ratio", high=0.3, min_base=4),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    *,
    stop_words: Iterable[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Compute quality measures over each document's full text and report the rules it fails.

    Adds the columns:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: occurrences of the characters ``# * $ % & | < >``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words in any 8-word window that occurs more than once in the text;
    - ``base_failed``: true if there are under 20 words, or over 30% of them are in such windows;
    - ``kept``: true if all base rules and ``thresholds`` passed;
    - ``failed_rules``: the names of the failed rules, in definition order.

    Null or blank text has no words and fails as too short. Rows are evaluated independently, so
    duplicate rows get the same result and nulls in other columns have no effect. Runtime is
    O(n log n) in text length. Input columns with the names above are overwritten, and empty input
    produces empty output.
    """
    # ``inline`` prevents a downstream filter on the result from making Spark evaluate it twice.
    quality = F.inline(
        F.array(evaluate_text_quality(F.col("text"), thresholds, stop_words))
    )
    evaluated = pack_columns(docs, text=text_or_empty(text_col)).select("*", quality)
    return unpack_columns(
        evaluated, *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def evaluate_text_quality(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Return the results of ``apply_quality_rules`` as one struct. ``text`` must not be null."""

    def evaluate_rules(counts: Column) -> Column:
        rules = (*BASE_THRESHOLDS, *thresholds)
        names = F.array(*[F.when(rule.fails(counts), rule.name) for rule in rules])
        failed_rules = F.array_compact(names)
        base_failures = F.array(*[rule.fails(counts) for rule in BASE_THRESHOLDS])
        return F.struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS],
            F.array_contains(base_failures, True).alias("base_failed"),
            (F.size(failed_rules) == 0).alias("kept"),
            failed_rules.alias("failed_rules"),
        )

    return bind_once(_counts(text, stop_words), evaluate_rules)


def _counts(text: Column, stop_words: Iterable[str]) -> Column:
    """Return a struct of all counts referenced by ``MEASURES``."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(*[value.alias(name) for name, value in counts.items()])

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    content_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(
            content_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(
        ELLIPSIS_LINE_PATTERN
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Only windows that share a hash with another are materialized as strings and compared.
    """

    def key_by_text(at: Column) -> Column:
        return _key_position_struct(
            F.concat_ws(" ", F.slice(words, at + 1, REPEAT_WINDOW)), at
        )

    def count_covered(hashes: Column) -> Column:
        candidates = _duplicate_window_starts(F.transform(hashes, _key_position_struct))
        repeated_starts = _duplicate_window_starts(F.transform(candidates, key_by_text))
        has_dup_hashes = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_dup_hashes, bind_once(repeated_starts, _count_covered_words)
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW, bind_once(_window_hashes(words), count_covered)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining the hashes of its halves."""

    def combine_halves(parts: Column, step: int) -> Column:
        n = F.size(parts) - step
        halves = F.slice(parts, 1, n), F.slice(parts, 1 + step, n)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes = bind_once(hashes, partial(combine_halves, step=step))
        width = width + step
    return hashes


def _key_position_struct(key: Column, at: Column) -> Column:
    return F.struct(key.alias("key"), at.alias("at"))


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of windows whose key is not unique."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            previous = F.get(sorted_windows, index - 1)
            following = F.get(sorted_windows, index + 1)
            return (window["key"] == previous["key"]) | (
                window["key"] == following["key"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    return bind_once(F.sort_array(windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at ``starts``, which must be ascending."""
    increments = F.transform(
        starts,
        lambda at, index: F.least(F.lit(REPEAT_WINDOW), F.get(starts, index + 1) - at),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

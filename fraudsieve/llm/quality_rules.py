"""Quality rules: a table of thresholds, compiled into a single projection of built-in Spark functions.

There are no shuffles or UDFs, so the cost is one scan. Metrics are computed independently for each
document, in O(n log n) time for n words.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    char_length,
    coalesce,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from fraudsieve.llm.words import SYMBOL_PATTERN, WORD_PATTERN, text_or_empty

REPEAT_WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by at this are from have not or an
    der die das und ist in zu den von mit nicht ein eine auf für im dem des sich als auch es
    le la les de des et un une du en est que qui dans pour pas sur par au ce il avec
    el la los las de del y en que un una es por con para no se su al lo como
""".split()

# Maps each metric to its (numerator, denominator) counts. The denominator is None for a raw count.
QUALITY_METRICS = {
    "word_count": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Requires a metric to be within ``[minimum, maximum]`` for texts of at least ``from_words`` words."""

    measure: str
    minimum: float = -inf
    maximum: float = inf
    from_words: int = 0

    def __post_init__(self):
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(QUALITY_METRICS)}"
            )

    def failed(self, counts: Column) -> Column:
        """Return whether the counts violate this rule. A ratio with a zero denominator always passes."""
        numerator, denominator = QUALITY_METRICS[self.measure]
        value = (
            try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        out_of_range = ~value.between(self.minimum, self.maximum)
        return (counts["n_words"] >= self.from_words) & coalesce(
            out_of_range, lit(False)
        )


BASE_RULES = (
    QualityRule("word_count", minimum=20),
    QualityRule("repeated_word_share", maximum=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", minimum=3, maximum=12),
    QualityRule("symbols_per_word", maximum=0.1),
    # A few sentences of good prose can lack stop words by chance.
    QualityRule("stop_word_share", minimum=0.02, from_words=50),
    QualityRule("duplicate_line_share", maximum=0.5),
    QualityRule("words_per_line", minimum=2),
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark otherwise re-evaluates each reference in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given start positions, which must be sorted ascending."""
    increments = transform(
        starts,
        lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW_WORDS)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _find_repeated_window_starts(ordered: Column) -> Column:
    """Return the ascending start positions of windows that occur more than once in sorted (window, start) pairs."""

    def is_repeated(item: Column, i: Column) -> Column:
        return (item["window"] == get(ordered, i - 1)["window"]) | (
            item["window"] == get(ordered, i + 1)["window"]
        )

    return sort_array(F.filter(ordered, is_repeated)["start"])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text."""

    def count_from_windows(windows: Column) -> Column:
        indexed = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        n_covered = _bind_once(
            _bind_once(sort_array(indexed), _find_repeated_window_starts),
            _count_covered_words,
        )
        return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(
            0
        )

    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW_WORDS - 1))
    windows = transform(
        starts,
        lambda start: array_join(F.slice(words, start, REPEAT_WINDOW_WORDS), " "),
    )
    return when(
        size(words) > REPEAT_WINDOW_WORDS, _bind_once(windows, count_from_windows)
    ).otherwise(0)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Iterable[str]
) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": char_length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def compile_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Iterable[str]
) -> Column:
    """Build a struct expression with a text's ``counts`` and its ``failed_rules``, identified by metric name."""

    def apply_rules(counts: Column) -> Column:
        failures = array(
            *(when(rule.failed(counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        return struct(
            counts.alias("counts"), array_compact(failures).alias("failed_rules")
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = _bind_once(
        all_words,
        lambda words: _bind_once(
            all_lines,
            lambda lines: _compute_text_counts(text, words, lines, stop_words),
        ),
    )
    return _bind_once(counts, apply_rules)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``failed_rules`` and a ``kept`` flag that is true if all rules pass.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    containing a word), ``n_dup_lines`` (those that duplicate an earlier line), ``n_repeat_words`` (words in
    eight-word windows that occur more than once) and ``n_stop_words`` (including capitalised forms).

    Null text is treated as empty, so all its counts are 0. Long texts are not truncated. Rows are evaluated
    independently, so duplicate rows and null ids are preserved, and empty input yields empty output.
    Thresholds are inclusive. Other columns are ignored.
    """
    # The generator acts as an optimiser barrier, so the expression is not copied into later filters and projections.
    results = docs.select(
        "doc_id", inline(array(compile_rules(text_or_empty(), rules, stop_words)))
    )
    return results.select(
        "doc_id", "counts.*", "failed_rules", (size("failed_rules") == 0).alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality_rules`` marks as ``kept``, with all columns unchanged."""
    return docs.filter(
        size(
            compile_rules(text_or_empty(), rules, stop_words)["failed_rules"]
        ).eqNullSafe(0)
    )

"""Text quality rules: a table of thresholds compiled into one projection of built-in functions.

No shuffle or Python UDF is needed. The worst-case cost per text is that of sorting its words.
Most default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.llm.columns import WHITE_SPACE, WORD, let, text_or_empty, with_fields

REPEAT_WINDOW = 5

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from or have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y a los del se las por un para con no una su al es lo",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count or, if ``per`` is set, on the ratio of two counts.

    Texts with fewer than ``from_words`` words are exempt because their ratios are too noisy.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def broken_by(self, counts: Column) -> Column:
        """Return a boolean column that is true where the ``counts`` struct violates the rule."""
        violated = F.lit(False)
        if self.at_least is not None:
            violated |= self._excess(counts, self.at_least) < 0
        if self.at_most is not None:
            violated |= self._excess(counts, self.at_most) > 0
        return violated & (counts["n_words"] >= self.from_words)

    def _excess(self, counts: Column, bound: float) -> Column:
        """Return a value that is positive above ``bound`` and negative below it.

        Cross-multiplies integers to avoid rounding errors and division by zero.
        """
        numerator, denominator = (
            Fraction(bound).limit_denominator(10**6).as_integer_ratio()
        )
        return (
            counts[self.count] * denominator
            - (counts[self.per] if self.per else 1) * numerator
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=12, from_words=30),
    Rule("doubled_words", "n_doubled_words", "n_words", at_most=0.4),
    Rule("symbols", "n_symbols", "n_words", at_most=0.25),
    Rule("few_letters", "n_letters", "word_chars", at_least=0.5, from_words=30),
    Rule("capitals", "n_capitals", "n_letters", at_most=0.5),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, from_words=30),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, from_words=30),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text: str = "text",
    language: str | None = None,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add count columns, a ``failed_rules`` array of rule names and a ``kept`` flag to each row.

    Words are delimited by ASCII whitespace, and blank lines are ignored. The counts are:

    - ``n_words``, including ``n_stop_words``, ``n_doubled_words`` (equal to the previous word) and
      ``n_repeat_words`` (inside a word 5-gram that occurs more than once);
    - ``word_chars``, including ``n_letters``, ``n_capitals`` and ``n_symbols`` (``#*$%&|<>``);
    - ``n_lines``, including ``n_dup_lines`` (equal to an earlier line), ``n_bullet_lines``
      (starting with a bullet) and ``n_ellipsis_lines`` (ending in an ellipsis).

    If the ``language`` column names a language with no stop word list, ``n_stop_words`` is null and
    fails no rule; a null language is treated like any supported one. Null text is treated as empty,
    with all counts zero. Every row, including duplicates, is evaluated independently on its full
    text, and empty input gives empty output. Input columns named like an output are overwritten.
    """
    all_stop_words = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )
    is_supported_language = F.lit(True)
    if language is not None:
        is_supported_language = F.col(language).isNull() | F.col(language).isin(
            *stop_words
        )
    counts = let(
        _split_text(text_or_empty(text)),
        lambda parts: _compute_counts(parts, all_stop_words, is_supported_language),
    )
    return with_fields(
        docs, let(counts, lambda counts_struct: _evaluate_rules(counts_struct, rules))
    )


def _split_text(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    return let(
        F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda words: F.struct(
            words.alias("words"),
            F.concat_ws("", words).alias("chars"),
            lines.alias("lines"),
        ),
    )


def _compute_counts(
    parts: Column, stop_words: Sequence[str], is_supported_language: Column
) -> Column:
    words = parts["words"]
    chars = parts["chars"]
    lines = parts["lines"]
    matched_stop_words = F.filter(words, lambda word: F.lower(word).isin(*stop_words))
    doubled_words = F.filter(words, lambda word, i: word == F.get(words, i - 1))
    line_suffixes = F.transform(
        lines, lambda line: F.right(F.rtrim(line, F.lit(WHITE_SPACE)), F.lit(3))
    )
    counts = {
        "n_words": F.size(words),
        "n_stop_words": F.when(is_supported_language, F.size(matched_stop_words)),
        "n_doubled_words": F.size(doubled_words),
        "n_repeat_words": _count_repeated_words(words),
        "word_chars": F.length(chars),
        "n_letters": F.length(F.regexp_replace(chars, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(chars, F.lit(r"\p{Lu}")),
        "n_symbols": F.regexp_count(chars, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"\A\s*[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(line_suffixes, lambda suffix: suffix.rlike(r"(\.\.\.|…)\z"))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Most texts take the fast path, where all window hashes are distinct. The rest fall back to
    comparing the window text.
    """

    def get_window(start: Column) -> list[Column]:
        # Inside a lambda, ``slice`` would copy the whole array for every window.
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    last_start = F.size(words) - REPEAT_WINDOW
    hashes = F.transform(
        F.sequence(F.lit(0), last_start), lambda i: F.xxhash64(*get_window(i))
    )
    windows = F.transform(
        F.sequence(F.lit(0), last_start), lambda i: F.concat_ws(" ", *get_window(i))
    )
    return (
        F.when(last_start <= 0, 0)
        .when(F.size(F.array_distinct(hashes)) > last_start, 0)
        .otherwise(let(_find_repeated_window_starts(windows), _count_covered_words))
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the ascending positions of duplicate windows, found by comparing sorted neighbours."""
    indexed_windows = F.transform(
        windows, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
    )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = F.get(sorted_windows, i - 1)
            next_window = F.get(sorted_windows, i + 1)
            return (window["text"] == prev_window["text"]) | (
                window["text"] == next_window["text"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    return let(F.sort_array(indexed_windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    words_per_window = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(words_per_window, F.lit(0), lambda acc, x: acc + x)


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    rule_names = F.array(*(F.when(rule.broken_by(counts), rule.name) for rule in rules))
    return let(
        F.filter(rule_names.cast("array<string>"), lambda name: name.isNotNull()),
        lambda failed_rules: counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        ),
    )

"""Text quality counts and ratios, computed over each full text with Spark built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from flatledger.llm.frames import let

_WORD_CHAR = r"[^\x20\x09-\x0D]"
_COUNTED_CHARS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_exclamations": r"[!?]",
    "n_stops": r"[.,;:]",
}

# Ratios available to quality rules, as (numerator, denominator) count names.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts and `RATIOS` for a non-null text. All fields are 0 if it has no words.

    Words are delimited by ASCII whitespace. `n_lines` counts non-blank lines, and `n_dup_lines` counts those
    that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs more than once.
    """
    tokenized = struct(
        regexp_extract_all(text, lit(f"{_WORD_CHAR}+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR)).alias("lines"),
    )
    counts = let(
        tokenized, lambda parts: _compute_counts(text, parts["words"], parts["lines"])
    )
    return let(counts, _with_ratios)


def _compute_counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_distinct_words": size(array_distinct(words)),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    counts |= {
        name: regexp_count(text, lit(pattern))
        for name, pattern in _COUNTED_CHARS.items()
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams. Sorting makes duplicates adjacent, keeping the cost at O(n log n)."""

    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("shown"), start.alias("first"))

    def count_covered_words(trigrams: Column) -> Column:
        def get_word_positions(idx: Column) -> Column:
            return array(
                *(
                    trigrams[idx - lag]["first"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            )

        indices = sequence(lit(1), size(trigrams) - 1)
        duplicate_indices = F.filter(
            indices, lambda idx: trigrams[idx]["shown"] == trigrams[idx - 1]["shown"]
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return let(
        sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram)),
        count_covered_words,
    )


def _with_ratios(counts: Column) -> Column:
    statistics = counts
    for name, (numerator, denominator) in RATIOS.items():
        statistics = statistics.withField(
            name, counts[numerator] / greatest(counts[denominator], lit(1))
        )
    return statistics

"""Text statistics computed as row-level column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokeline.llm.corpus import let, text_or_empty

_WHITESPACE = r"\x20\x09-\x0D"
_WORD_PATTERN = rf"[^{_WHITESPACE}]++"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 5


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the following counts, all 0 for null or empty text. Spark prunes any that are unused.

    - ``n_words``, ``n_distinct_words``, ``word_chars``: words delimited by ASCII whitespace,
      distinct words, and total word length in code points.
    - ``n_symbols``, ``n_capitals``, ``n_letters``: characters in ``#*$%&|<>``, uppercase letters,
      and letters of any script.
    - ``n_lines``, ``n_dup_lines``, ``n_ended_lines``: non-blank lines, duplicates of an earlier
      line, and lines ending in terminal punctuation.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once, including its first
      occurrence.
    - ``n_plain_words``, ``n_function_words``: alphabetic words with at most one trailing
      punctuation mark, and words of up to three lowercase letters.
    """
    text = text_or_empty()
    words = col("_words")
    lines = col("_lines")
    temp_columns = {
        "_words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        "_lines": F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        ),
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_characters(text, _SYMBOLS),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeat_words),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_letters": _count_characters(text, r"\p{L}"),
        "n_lines": size(lines),
        "n_ended_lines": size(F.filter(lines, _ends_a_sentence)),
        "n_plain_words": _count_words(text, r"[\p{L}\p{M}'’-]++[.,;:!?]?"),
        "n_function_words": _count_words(text, r"\p{Ll}{1,3}+"),
    }
    bigint_counts = {name: count.cast("bigint") for name, count in counts.items()}
    return docs.withColumns(temp_columns).withColumns(bigint_counts).drop(*temp_columns)


def _count_characters(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]++", ""))


def _count_words(text: Column, pattern: str) -> Column:
    # Matching a leading separator is much faster than a lookbehind at every character.
    whole_word = lit(f"[{_WHITESPACE}]{pattern}(?![^{_WHITESPACE}])")
    return regexp_count(concat(lit(" "), text), whole_word)


def _ends_a_sentence(line: Column) -> Column:
    return right(line, lit(4)).rlike(r"""[.!?。]["'”»)]?\s*$""")


def _count_repeat_words(words: Column) -> Column:
    """Count the words in repeated windows, skipping the sort if all window hashes are distinct."""

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def build_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window(start)).alias("window"), start.alias("start")
        )

    last_start = size(words) - _REPEAT_WINDOW
    starts = sequence(lit(0), last_start)
    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    repeated_starts = let(
        sort_array(transform(starts, build_window_struct)), _duplicate_window_starts
    )
    return (
        when(last_start < 1, 0)
        .when(size(array_distinct(hashes)) > last_start, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_repeated(entry: Column, index: Column) -> Column:
        prev_entry = get(windows, index - 1)
        next_entry = get(windows, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""

    def count_until_next_window(start: Column, index: Column) -> Column:
        return least(get(starts, index + 1) - start, lit(_REPEAT_WINDOW))

    return aggregate(
        transform(starts, count_until_next_window),
        lit(0),
        lambda total, words: total + words,
    )

"""Line-level quality filtering: remove non-prose lines, then flag each document by the fraction of text removed.

All logic uses built-in row-level expressions, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.frames import attach, index_range, let, text_or_empty, split_non_empty

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""(?:[.!?…:;؟।]["'”’»)\]]{0,3}(?!\S)|[。！？][”」』）]?)"""
_REPEATED_PUNCTUATION = r"[!?]{2,}"
_MENU_SEPARATOR = r"[|•·]|\s[>»›/]\s"

# Navigation labels must match a whole line. Boilerplate patterns match phrases within legal and technical notices.
_NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "skip to (?:main )?content",
    "log ?in",
    "log ?out",
    "sign (?:in|up|out)",
    "register",
    "contact us",
    "about us",
    "share(?: this| on \\w+)?",
    "print",
    "add to cart",
    "page \\d+ of \\d+",
)
_BOILERPLATE_PATTERNS = (
    "all rights reserved",
    "copyright (?:©|\\(c\\)|\\d{4})",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "terms of (?:use|service)",
    "terms and conditions",
    "enable javascript",
    "javascript is (?:disabled|required)",
    "subscribe to our",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for removing lines and rejecting documents. Line-level ratios are relative to the word count."""

    short_line_words: int = 12
    max_notice_words: int = 40
    max_separator_share: float = 0.15
    max_symbol_share: float = 0.5
    max_shout_share: float = 0.3
    max_lost_share: float = 0.4


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text"
) -> DataFrame:
    """Add `clean_text`, the number of lines removed per rule, `lost_share` and the `kept` flag to every row.

    A line is removed by the first of these rules that it fails:

    - navigation: it is a list of menu items or a navigation label such as "Back to top";
    - boilerplate: it is a short legal or technical notice;
    - punctuation: it has no terminal punctuation, is short and does not end in terminal punctuation, or has too
      many symbols or runs of `!` and `?`.

    Passing lines are deduplicated, keeping the first occurrence. Blank lines are dropped and not counted.
    `lost_share` is the fraction of characters removed from the non-blank lines, and a document is kept if it is at
    most `max_lost_share`.

    A null or blank text has an empty `clean_text` and a `lost_share` of 1, and is not kept. Texts are never truncated.
    Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """

    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("fault")
        )

    def summarise(classified: Column, valid_lines: Column) -> Column:
        retained_ratio = try_divide(
            _count_chars(array_distinct(valid_lines)), _count_chars(classified["line"])
        )
        removed_counts = [
            size(F.filter(classified["fault"], lit(rule).eqNullSafe)).alias(
                f"{rule}_lines"
            )
            for rule in ("navigation", "boilerplate", "punctuation")
        ]
        return struct(
            concat_ws("\n", array_distinct(valid_lines)).alias("clean_text"),
            *removed_counts,
            F.round(1 - coalesce(retained_ratio, lit(0.0)), 12).alias("lost_share"),
        )

    def get_valid_lines(classified: Column) -> Column:
        return F.filter(classified, lambda x: x["fault"].isNull())["line"]

    lines = transform(_non_blank_lines(text_or_empty(text_col)), classify_line)
    cleaned_df = attach(
        docs,
        let(
            lines,
            lambda classified: let(
                get_valid_lines(classified),
                lambda valid_lines: summarise(classified, valid_lines),
            ),
        ),
    )
    return cleaned_df.withColumn(
        "kept", (col("clean_text") != "") & (col("lost_share") <= rules.max_lost_share)
    )


def add_text_stats(
    docs: DataFrame, ngram_size: int = 8, text_col: str = "text"
) -> DataFrame:
    """Add statistics computed over each full text. Words are split on ASCII whitespace and compared exactly.

    - `n_words` and `word_chars`: the word count and the total number of characters in words;
    - `n_symbols`: occurrences of the characters `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated n-gram of `ngram_size` words, including its first occurrence.

    All are 0 for a null or empty text. Duplicate rows are preserved, and columns with these names are overwritten.
    """
    text = text_or_empty(text_col)

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": _count_chars(words),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(_non_blank_lines(text), _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return attach(docs, let(split_non_empty(text, _SPACE), compute_stats))


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes them all.

    The full word count is only computed when a separator or noise pattern matches more than once, which is rare in
    prose.
    """

    def has_at_most_words(max_words: int) -> Column:
        return (
            regexp_extract(line, rf"\A(?:\s*+\S++){{0,{max_words}}}+\s*+(\S?)", 1) == ""
        )

    def exceeds_ratio(pattern: str, max_ratio: float) -> Column:
        num_matches = regexp_count(line, lit(pattern))
        return (num_matches > 1) & (
            num_matches > max_ratio * regexp_count(line, lit(f"{_NOT_SPACE}+"))
        )

    is_short = has_at_most_words(rules.short_line_words)
    is_nav_label = is_short & line.rlike(
        rf"(?i)^[\s\p{{Punct}}«‹]*+(?:{'|'.join(_NAVIGATION_LABELS)})[\s\p{{Punct}}»›…]*+$"
    )
    is_boilerplate = has_at_most_words(rules.max_notice_words) & lower(line).rlike(
        "|".join(_BOILERPLATE_PATTERNS)
    )
    is_unterminated = when(is_short, ~line.rlike(rf"{_SENTENCE_END}\s*+$")).otherwise(
        ~line.rlike(_SENTENCE_END)
    )
    is_noisy = exceeds_ratio(_SYMBOL, rules.max_symbol_share) | exceeds_ratio(
        _REPEATED_PUNCTUATION, rules.max_shout_share
    )
    return (
        when(
            is_nav_label | exceeds_ratio(_MENU_SEPARATOR, rules.max_separator_share),
            "navigation",
        )
        .when(is_boilerplate, "boilerplate")
        .when(is_unterminated | is_noisy, "punctuation")
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))


def _count_chars(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have none, so hashes are checked first to skip the sort.
    """

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == get(ngrams, i - 1)["words"]) | (
                ngram["words"] == get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, ngram_size)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = index_range(size(words) - ngram_size + 1)
    has_duplicate_hash = (
        let(
            transform(starts, lambda start: xxhash64(get_ngram(start))),
            _count_duplicates,
        )
        > 0
    )
    duplicate_starts = let(
        sort_array(transform(starts, build_ngram_struct)), find_duplicate_starts
    )
    return when(
        has_duplicate_hash, let(duplicate_starts, count_covered_words)
    ).otherwise(0)

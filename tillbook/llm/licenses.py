"""Finding license notices with ordered signature rules, in built-in functions alone."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    first,
    flatten,
    from_json,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.frames import let, text_or_empty, split_non_empty
from tillbook.llm.license_signatures import SIGNATURES, Signature

# Every ASCII character but letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSITION_MARKER_PATTERN = r"(?:<\d++>)"
_RULE_SCHEMA = "label string, keywords array<string>, regex string, priority int, confidence double, binding boolean"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document its id, `n_words`, all `detections`, the sorted `labels` that stand, and their best `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, and the case of A to Z is ignored. A detection
    has a `start` and an `end` in words from 0, the end left out. It is `suppressed` if it lies inside another one, as
    "General Public License" does in "Lesser General Public License". Where the others overlap, only the signature that
    comes first in `signatures` stands, and that also settles equal spans.

    Whole texts are scanned. A null or empty one has no detections and scores 0. Rows with the same id and text, null
    ids included, give one row. Other columns are ignored. Texts are never shuffled, only their detections, once.
    """
    text = text_or_empty(text_col)

    def scan(lowered: Column) -> Column:
        found = let(
            _filter_rules_by_keyword(lowered, signatures),
            lambda rules: when(size(rules) > 0, _detect(text, rules)),
        )
        return struct(size(lowered).cast("long").alias("n_words"), found.alias("found"))

    scanned = docs.select(
        col(id_col).alias("id"),
        xxhash64(text).alias("text_hash"),
        let(split_non_empty(lower(text), _SEPARATORS), scan).alias("scan"),
    )
    document = ["id", "text_hash"]
    once = scanned.groupBy(*document).agg(first("scan").alias("scan"))
    resolved = _suppress_overlaps(
        once.select(*document, "scan.n_words", inline_outer("scan.found")), document
    )

    detection = struct(
        "start", "end", "priority", "label", "confidence", "binding", "suppressed"
    )
    stands = col("binding") | ~col("suppressed")
    summary = resolved.groupBy(*document, "n_words").agg(
        sort_array(collect_list(when(col("label").isNotNull(), detection))).alias(
            "detections"
        ),
        sort_array(collect_set(when(stands, col("label")))).alias("labels"),
        coalesce(F.max(when(stands, col("confidence"))), lit(0.0)).alias("score"),
    )
    return summary.drop("text_hash").withColumnRenamed("id", id_col)


def _filter_rules_by_keyword(words: Column, signatures: Sequence[Signature]) -> Column:
    """The rules of which a keyword is among the words. Their patterns are made to fit `_numbered` text."""
    rules = [
        {
            "label": signature.label,
            "keywords": signature.keywords.split(),
            "regex": f"(?i){_POSITION_MARKER_PATTERN}(?:{signature.pattern.replace(' ', _POSITION_MARKER_PATTERN)})(?![^<])",
            "priority": priority,
            "confidence": signature.confidence,
            "binding": signature.binding,
        }
        for priority, signature in enumerate(signatures)
    ]
    keywords = split(
        lit(" ".join(sorted({word for rule in rules for word in rule["keywords"]}))),
        " ",
    )
    table = from_json(lit(json.dumps(rules)), f"array<struct<{_RULE_SCHEMA}>>")

    def select(present: Column) -> Column:
        return when(
            size(present) > 0,
            F.filter(table, lambda rule: arrays_overlap(rule["keywords"], present)),
        )

    return let(array_intersect(words, keywords), select)


def _add_position_markers(text: Column) -> Column:
    """The words as `<0>Under<1>the<2>MIT`, so that a match tells where it lies."""
    words = split_non_empty(text, _SEPARATORS)
    return concat_ws(
        "", transform(words, lambda word, at: concat(lit("<"), at, lit(">"), word))
    )


def _detect(text: Column, rules: Column) -> Column:
    def detection(rule: Column, match: Column) -> Column:
        def place(which: int) -> Column:
            return substring_index(
                substring_index(substr(match, lit(2)), "<", which), ">", 1
            ).cast("long")

        about = [
            rule[name].alias(name)
            for name in ("priority", "label", "confidence", "binding")
        ]
        return struct(place(1).alias("start"), (place(-1) + 1).alias("end"), *about)

    def matches(numbered: Column, rule: Column) -> Column:
        return transform(
            regexp_extract_all(numbered, rule["regex"], 0),
            lambda match: detection(rule, match),
        )

    return let(
        _add_position_markers(text),
        lambda numbered: flatten(
            transform(rules, lambda rule: matches(numbered, rule))
        ),
    )


def _suppress_overlaps(detections: DataFrame, document: list[str]) -> DataFrame:
    """Sweep each document from left to right, tracking how far earlier detections reach."""
    in_order = Window.partitionBy(*document).orderBy("start", desc("end"), "priority")
    reach = coalesce(
        F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    swept = detections.withColumns(
        {"contained": col("end") <= reach, "opens": col("start") >= reach}
    )
    runs = swept.withColumn(
        "run",
        count_if("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
    )
    best_first = Window.partitionBy(*document, "run").orderBy(
        "contained", "priority", "start"
    )
    return runs.withColumn("suppressed", row_number().over(best_first) > 1)

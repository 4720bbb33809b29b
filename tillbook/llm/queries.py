"""Queries that run the corpus operators on a directory's `documents`, `labels`, `benchmark` and `pages` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tillbook.llm import (
    decontamination,
    jaccard_join,
    language,
    licenses,
    packing,
    pii,
    quality,
    toxicity,
    url_filter,
)
from tillbook.llm.pii_examples import generate_synthetic_examples
from tillbook.llm.tokenizing import ByteLevelTokenizer

SITE_POLICY = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents. The rest are `held_out` for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _fold_id(4) == 2
    predictions_df = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of those detected by format alone."""

    def serialise_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    counts = [
        size(F.filter(certain_spans["kind"], lit(kind).eqNullSafe))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    pii_df = pii.find_pii(
        read_table(spark, sf_dir, "documents"),
        pii.fit_pii(generate_synthetic_examples(spark)),
    )
    digest = sha2(serialise_spans(certain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, serialise_spans(pii_df.spans).alias("spans")
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document. The `base` columns cover only `binding` detections."""
    base = F.filter("detections", lambda detection: detection["binding"])
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base["start"]).alias("first_word"),
        array_max(base["start"]).alias("last_word"),
        concat_ws(",", sort_array(array_distinct(base["label"]))).alias("base_labels"),
        concat_ws(",", "labels").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity and nearest example, training on 80% of the labels. The rest are `held_out`."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _fold_id(5) == 0
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    nearest = get("evidence", 0)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        nearest["example_id"].alias("nearest_example"),
        nearest["similarity"].alias("similarity"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return jaccard_join.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where it occurs."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page, reporting a site policy match as `rule`, or else a blocklist match as `reason`."""
    policy_rules = url_filter.build_site_rules(SITE_POLICY)
    classified_df = url_filter.classify_urls(
        read_table(spark, sf_dir, "pages"), [*policy_rules, *url_filter.BLOCKLIST_RULES]
    )
    is_policy_match = col("rule").isin([rule.name for rule in policy_rules])
    return classified_df.select(
        "page_id",
        "host",
        "path",
        when(is_policy_match, col("rule")).alias("rule"),
        "verdict",
        when(~is_policy_match, col("rule")).alias("reason"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return packing.packing_manifest(
        read_table(spark, sf_dir, "documents"), ByteLevelTokenizer()
    )


def document_quality(
    spark: SparkSession, sf_dir: str, min_words: int = 20, max_repeated_pct: int = 30
) -> DataFrame:
    """Return quality metrics, marking documents as `kept` if they pass the length, repetition and line filters."""
    metrics_df = quality.clean_lines(
        quality.add_text_stats(read_table(spark, sf_dir, "documents"))
    )
    num_words = col("n_words")
    base_failed = (num_words < min_words) | (
        100 * col("n_repeat_words") > max_repeated_pct * num_words
    )
    return metrics_df.select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        *["lost_share", "navigation_lines", "boilerplate_lines", "punctuation_lines"],
    )

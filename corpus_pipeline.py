"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the `labels` and `benchmark` tables. All
stages except the last preserve their input columns. Null and empty texts pass every filter, and an empty input table
produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm import decontamination, jaccard_join, packing, pii, toxicity
from tillbook.llm.pii_examples import generate_synthetic_examples
from tillbook.llm.queries import read_table
from tillbook.llm.tokenizing import ByteLevelTokenizer
from tillbook.storage.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model fitted on the labelled documents in `sf_dir`. Rows are classified independently."""
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per group. All null-ID rows are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows are checked independently."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` if present. No rows are dropped."""
    redacted = pii.redact_pii(docs, pii.fit_pii(generate_synthetic_examples(spark)))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 1024-token sequence. Reads only the ID and text columns."""
    return packing.packing_manifest(docs, ByteLevelTokenizer())


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in PIPELINE_STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs

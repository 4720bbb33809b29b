"""Predict a bank transaction's category from its description, type and amount."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    lower,
    regexp_replace,
    split,
    trim,
    when,
)

from tillbook.rules import DEFAULT_RULES, OTHER, Rules
from tillbook.storage.scratch import stage


def suggest_categories(
    main_account: DataFrame,
    rules: Rules = DEFAULT_RULES,
    train_before: date = date(2023, 7, 1),
    hash_bits: int = 17,
) -> DataFrame:
    """Train on the cleaned main account's categorised transactions before `train_before`, and predict all others.

    The model is naive Bayes over hashed features. It trains in one pass, and `hash_bits` fixes its size regardless of
    the number of payees. Categories missing from the chart of accounts are labelled `Other`, which is also the
    prediction for every transaction when there is no training data.
    """
    category = col("category")
    label = when(category.isin(list(rules.category_keys)), category).when(
        category.isNotNull(), OTHER
    )
    is_training_row = coalesce(
        category.isNotNull() & (col("date") < train_before), lit(False)
    )
    passthrough_cols = ["transaction_id", "business_id", "label"]
    transactions_df = stage(
        main_account.withColumns(
            {"label": label, "is_example": is_training_row}
        ).select(
            *passthrough_cols,
            "is_example",
            _payee().alias("payee"),
            "type",
            _amount_band().alias("band"),
        )
    )
    train_df = stage(
        transactions_df.filter("is_example")
        .groupBy("label", "payee", "type", "band")
        .count()
    )
    inference_df = transactions_df.filter(~col("is_example"))

    labels = sorted(row.label for row in train_df.select("label").distinct().collect())
    if not labels:
        return inference_df.select(
            *passthrough_cols,
            lit(OTHER).alias("predicted_category"),
            lit(0.0).alias("confidence"),
        )

    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=2**hash_bits, binary=True
    )
    indexed_df = train_df.withColumns(
        {
            "clues": _feature_tokens(),
            "class": array_position(lit(labels), col("label")) - 1,
        }
    )
    model = NaiveBayes(labelCol="class", weightCol="count", smoothing=0.01).fit(
        hashing_tf.transform(indexed_df)
    )
    return model.transform(
        hashing_tf.transform(inference_df.withColumn("clues", _feature_tokens()))
    ).select(
        *passthrough_cols,
        lit(labels)[col("prediction").cast("int")].alias("predicted_category"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _payee() -> Column:
    """Normalize the full description to lowercase words, so invoice and cheque numbers don't make each one unique."""
    return trim(regexp_replace(lower(coalesce("description", lit(""))), r"\P{L}+", " "))


def _amount_band() -> Column:
    """Bin the absolute amount in log2 steps of 0.5 and flag whole numbers, which are typical of transfers and draws."""
    amount = col("amount")
    return concat_ws(":", floor(2 * log2(F.abs(amount) + 1)), amount == floor(amount))


def _feature_tokens() -> Column:
    """Build unigrams, which generalize to unseen payees, and amount feature crosses, which resolve ambiguous ones."""
    feature_crosses = (["payee"], ["type"], ["type", "band"], ["payee", "band"])
    cross_tokens = [
        concat_ws("|", lit("+".join(cols)), *cols) for cols in feature_crosses
    ]
    return concat(split("payee", " "), array(*cross_tokens))

"""Score toxicity with a k-nearest-neighbour classifier, returning the labelled neighbours as evidence.

Abuse is typically a few words in a text on any topic, so with a full vocabulary the nearest neighbours would simply
match on topic. The vocabulary is therefore limited to terms associated with the label by a likelihood-ratio test, as is
standard for kNN text classifiers (Yang and Pedersen, 1997). The rest of a text goes into a private dimension that only
adds to the vector norm, so one such term in a long text has little weight. Cosine search in this space is exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, log, when, xxhash64

from tillbook.llm.arrays import (
    hash_strings,
    split_letter_words,
    mix64,
    counts_to_offsets,
)
from tillbook.llm.block_max import BlockMaxIndex, SparseRows
from tillbook.llm.calibration import Calibration, fit_calibration
from tillbook.llm.frames import attach, flat_map_texts, map_texts, text_or_empty
from tillbook.storage.scratch import temporary_stages

# Word prefixes also count as terms, providing language-independent stemming for rare inflections.
_STEM_LENGTHS = range(3, 9)
# Per-word weight in a text's private dimension: roughly the inverse document frequency of a common word.
_BASELINE_TERM_WEIGHT = 3.0

_NEIGHBOUR = pa.struct(
    {"example_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.float64()}
)
_RESULT = pa.struct({"score": pa.float64(), "evidence": pa.list_(_NEIGHBOUR)})


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes with their inverse document frequencies."""

    keys: pa.Array
    idf: np.ndarray

    def vectors(self, counts: SparseRows) -> SparseRows:
        """Return the in-vocabulary components of L2-normalized TF-IDF vectors, using logarithmic term frequency."""
        in_vocab = counts.term < len(self.keys)
        weight = _BASELINE_TERM_WEIGHT * np.sqrt(counts.weight)
        weight[in_vocab] = (1 + np.log(counts.weight[in_vocab])) * self.idf[
            counts.term[in_vocab]
        ]
        row = counts.row[in_vocab]
        norms = np.sqrt(np.bincount(counts.row, weight**2))
        return SparseRows(
            counts.count, row, counts.term[in_vocab], weight[in_vocab] / norms[row]
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    calibration: Calibration

    def vote(self, neighbour_idx: np.ndarray, similarities: np.ndarray) -> float:
        return similarities @ self.toxic[neighbour_idx] / self.neighbours

    def score(self, texts: pa.Array) -> pa.Array:
        vectors = self.vocabulary.vectors(count_terms(texts, self.vocabulary.keys)[0])
        search_results = [
            self.index.search(terms, weights, self.neighbours)
            for terms, weights in vectors
        ]
        scores = self.calibration(
            np.array([self.vote(*result) for result in search_results])
        )

        neighbour_idx, similarities = map(np.concatenate, zip(*search_results))
        fields = [
            self.example_ids[neighbour_idx],
            similarities,
            self.toxic[neighbour_idx],
        ]
        offsets = counts_to_offsets([len(rows) for rows, _ in search_results]).astype(
            np.int32
        )
        evidence = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, _NEIGHBOUR.names)
        )
        return pa.StructArray.from_arrays([scores, evidence], _RESULT.names)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    min_evidence: float = 10.83,
    min_precision: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a kNN model on the documents labelled 0 or 1 in `labels`, joined on their integer id.

    Model size is capped by `max_examples` (sampled by id hash) and `max_terms`. A term is selected if its G statistic
    reaches `min_evidence` (p = 0.001 by default) and at least `min_precision` of its examples are toxic. Document
    frequencies are computed over all of `docs`. Scores are calibrated on leave-one-out votes.

    Null labels and labels with no matching document are ignored. Identical texts are deduplicated into one example
    with their mean label, so each gets a single vote. If there are no examples, every score is 0.
    """
    texts_df = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    typed_labels_df = labels.select(
        col(id_col).cast("long").alias("id"),
        col(label_col).cast("double").alias("toxic"),
    )
    matched_labels_df = (
        typed_labels_df.dropna()
        .groupBy("id")
        .agg(avg("toxic").alias("toxic"))
        .join(texts_df.select("id").distinct(), "id")
    )
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("id")).limit(max_examples)

    with temporary_stages(docs.sparkSession) as materialize:
        grouped_by_text = texts_df.join(broadcast(sampled_labels_df), "id").groupBy(
            "text"
        )
        deduplicated_df = grouped_by_text.agg(
            F.min("id").alias("id"), avg("toxic").alias("toxic")
        )
        examples_df = materialize(deduplicated_df.withColumn("key", xxhash64("text")))
        example_metadata = (
            examples_df.drop("text")
            .toArrow()
            .sort_by([("id", "ascending"), ("key", "ascending")])
        )
        toxic_labels = example_metadata["toxic"].to_numpy()
        keys = _select_terms(
            examples_df, toxic_labels, max_terms, min_evidence, min_precision
        )
        counts = _count_example_terms(
            examples_df, example_metadata["key"].combine_chunks(), keys
        )

    vocabulary = Vocabulary(keys, _compute_idf(texts_df, keys))
    vectors = vocabulary.vectors(counts)
    index = BlockMaxIndex(vectors, len(keys))
    zero_calibration = Calibration(0.0, -np.inf)
    model = ToxicityModel(
        vocabulary,
        index,
        example_metadata["id"].to_numpy(),
        toxic_labels,
        neighbours,
        zero_calibration,
    )
    return (
        replace(model, calibration=_calibrate(model, vectors))
        if len(toxic_labels)
        else model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `evidence`, its neighbours, nearest first.

    Similarity ties are broken by lowest example id. Texts with no vocabulary terms, including null and empty ones,
    get no evidence and the score for zero toxic votes. Duplicate rows are preserved, and existing `score` and
    `evidence` columns are overwritten. Runs in a single scan with no shuffle.
    """
    return attach(docs, map_texts(text_or_empty(text_col), model.score, _RESULT))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, leaving their columns unchanged."""
    return docs.filter(
        map_texts(text_or_empty(text_col), model.score, _RESULT)["score"] < threshold
    )


def count_terms(
    texts: pa.Array, keys: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return per-text counts of the terms in `keys` (all observed terms by default), along with the keys used.

    Every text gets an extra term at index `len(keys)` that holds its word count.
    """
    words, text_idx = split_letter_words(texts)
    dict_encoded = words.dictionary_encode()
    word_lengths = pc.utf8_length(dict_encoded.dictionary).to_numpy()
    word_indices = [np.arange(len(word_lengths))]
    hashes = [hash_strings(dict_encoded.dictionary)]
    for prefix_length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(word_lengths > prefix_length))
        hashes.append(
            mix64(
                hash_strings(
                    pc.utf8_slice_codeunits(
                        dict_encoded.dictionary.take(word_indices[-1]), 0, prefix_length
                    )
                )
            )
        )
    hashes = pa.array(np.concatenate(hashes).view(np.int64))
    keys = hashes.unique() if keys is None else keys

    word_terms = (
        pa.table(
            {"word": np.concatenate(word_indices), "term": pc.index_in(hashes, keys)}
        )
        .drop_null()
        .sort_by("word")
    )
    offsets = counts_to_offsets(
        np.bincount(word_terms["word"].to_numpy(), minlength=len(word_lengths))
    )
    terms = pa.LargeListArray.from_arrays(
        offsets, word_terms["term"].combine_chunks()
    ).take(dict_encoded.indices)
    num_cols = len(keys) + 1
    flat_idx = (
        text_idx[pc.list_parent_indices(terms).to_numpy()] * num_cols
        + terms.flatten().to_numpy()
    )
    flat_idx, counts = np.unique(
        np.append(flat_idx, np.arange(len(texts)) * num_cols + len(keys)),
        return_counts=True,
    )
    row, term = np.divmod(flat_idx, num_cols)
    counts[term == len(keys)] = np.bincount(text_idx, minlength=len(texts))
    return SparseRows(len(texts), row, term, counts), keys


def _select_terms(
    examples_df: DataFrame,
    toxic_labels: np.ndarray,
    max_terms: int,
    min_evidence: float,
    min_precision: float,
) -> pa.Array:
    """Select the terms that are significantly overrepresented in toxic examples, using a G-test."""

    def count_batch(batch: pa.RecordBatch) -> Iterable:
        counts, keys = count_terms(batch["text"])
        toxic_freq = np.bincount(counts.term, batch["toxic"].to_numpy()[counts.row])
        return keys, np.bincount(counts.term)[:-1], toxic_freq[:-1]

    def entropy(positives: Column, total: Column) -> Column:
        return sum(
            when(count > 0, -count * log(count / total)).otherwise(0)
            for count in (positives, total - positives)
        )

    partial_counts_df = flat_map_texts(
        examples_df, count_batch, "key long, used long, toxic double"
    )
    term_counts_df = partial_counts_df.groupBy("key").agg(
        F.sum("used").alias("used"), F.sum("toxic").alias("toxic")
    )
    doc_freq = col("used")
    toxic_freq = col("toxic")
    num_examples = lit(len(toxic_labels))
    num_toxic = lit(float(toxic_labels.sum()))
    conditional_entropy = entropy(toxic_freq, doc_freq) + when(
        doc_freq < num_examples,
        entropy(num_toxic - toxic_freq, num_examples - doc_freq),
    )
    g_statistic = F.round(
        2 * (entropy(num_toxic, num_examples) - conditional_entropy), 6
    )
    predicts_toxic = (toxic_freq >= min_precision * doc_freq) & (
        toxic_freq * num_examples > num_toxic * doc_freq
    )
    significant_df = term_counts_df.filter(
        predicts_toxic & (g_statistic >= min_evidence)
    )
    return (
        significant_df.orderBy(g_statistic.desc(), "key")
        .limit(max_terms)
        .toArrow()["key"]
        .combine_chunks()
    )


def _count_example_terms(
    examples_df: DataFrame, ordered_example_keys: pa.Array, keys: pa.Array
) -> SparseRows:
    def count_batch(batch: pa.RecordBatch) -> Iterable:
        counts, _ = count_terms(batch["text"], keys)
        return (
            pc.index_in(batch["key"], ordered_example_keys).take(counts.row),
            counts.term,
            counts.weight,
        )

    entries = flat_map_texts(
        examples_df, count_batch, "row int, term long, uses long"
    ).toArrow()
    sorted_entries = entries.sort_by([("row", "ascending"), ("term", "ascending")])
    return SparseRows(
        len(ordered_example_keys),
        *(column.to_numpy() for column in sorted_entries.columns),
    )


def _compute_idf(texts_df: DataFrame, keys: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all texts, counting texts in the same pass via an extra term present in each."""

    def count_batch(batch: pa.RecordBatch) -> Iterable:
        terms, doc_freq = np.unique(
            count_terms(batch["text"], keys)[0].term, return_counts=True
        )
        return np.append(terms, len(keys)), np.append(doc_freq, len(batch))

    totals = (
        flat_map_texts(texts_df.select("text"), count_batch, "term long, used long")
        .groupBy("term")
        .sum("used")
        .toArrow()
    )
    doc_freq = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(keys) + 1)
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def _calibrate(model: ToxicityModel, vectors: SparseRows) -> Calibration:
    votes = []
    for held_out_idx, (terms, weights) in enumerate(vectors):
        neighbour_idx, similarities = model.index.search(
            terms, weights, model.neighbours + 1
        )
        non_self_idx = np.flatnonzero(neighbour_idx != held_out_idx)[: model.neighbours]
        votes.append(
            model.vote(neighbour_idx[non_self_idx], similarities[non_self_idx])
        )
    return fit_calibration(np.array(votes), model.toxic >= 0.5)

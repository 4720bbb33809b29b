"""Word-based language identification with backoff to progressively shorter character n-grams.

Follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification", 2016.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tillbook.llm.arrays import (
    hash_strings,
    hash_windows,
    split_letter_words,
    mix64,
    concat_ranges,
    run_starts,
)
from tillbook.llm.frames import (
    BATCH_BYTES,
    attach,
    flat_map_texts,
    map_texts,
    text_or_empty,
)
from tillbook.storage.scratch import temporary_stages

UNDETERMINED = "und"

_WHOLE_WORD_LEVEL = 0
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
# Assumed frequency of an unseen feature, as a fraction of the minimum retained frequency.
_UNSEEN_FEATURE_SMOOTHING = 0.2
# Large text chunks improve aggregation before the shuffle. Word chunks are small because each letter starts many n-grams.
_TEXT_CHUNK_BYTES = BATCH_BYTES
_WORD_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Sparse frequency table keyed by sorted word and n-gram hashes. Key `i` has entries `offsets[i]:offsets[i + 1]`.

    Each entry holds a language and the feature's log frequency in that language, relative to an unseen feature.
    `languages` is ordered by amount of training text, largest first.
    """

    languages: list[str]
    longest_gram: int
    keys: np.ndarray
    offsets: np.ndarray
    language: np.ndarray
    log_frequency: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), _PREDICTION_TYPE)
        words, text_idx = split_letter_words(texts)
        encoded = words.dictionary_encode()
        word_idx = encoded.indices.to_numpy()
        totals = np.array(
            [
                np.bincount(text_idx, row[word_idx], len(texts))
                for row in self._score_words(encoded.dictionary)
            ]
        )

        # Words are not independent, so scale by the square root of the word count to avoid overconfidence.
        odds = np.exp(
            (totals - totals.max(axis=0))
            / np.sqrt(np.bincount(text_idx, minlength=len(texts)).clip(1))
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predicted = pc.if_else(
            has_letter,
            pa.array(self.languages).take(totals.argmax(axis=0)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [predicted, pc.if_else(has_letter, 1 / odds.sum(axis=0), 0.0)],
            _PREDICTION_TYPE.names,
        )

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word score matrix, averaging known features at the first backoff level that has any."""
        scores = np.zeros((len(self.languages), len(words)))
        pending = np.arange(len(words))
        for level in (_WHOLE_WORD_LEVEL, *range(self.longest_gram, 0, -1)):
            keys, word_idx = _extract_features(words.take(pending), level)
            feature_idx = self.keys.searchsorted(keys).clip(max=len(self.keys) - 1)
            is_known = self.keys[feature_idx] == keys
            feature_idx = feature_idx[is_known]
            word_idx = word_idx[is_known]
            match_counts = np.bincount(word_idx, minlength=len(pending))

            entry_counts = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
            entry_idx = concat_ranges(self.offsets[feature_idx], entry_counts)
            word_idx = np.repeat(word_idx, entry_counts)
            np.add.at(
                scores,
                (self.language[entry_idx], pending[word_idx]),
                self.log_frequency[entry_idx] / match_counts[word_idx],
            )
            pending = pending[match_counts == 0]
        return scores


def fit_languages(
    docs: DataFrame,
    longest_gram: int = 5,
    min_frequency: float = 5e-6,
    max_languages: int = 500,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model from word and n-gram counts over the full text of labelled rows. Rows are not deduplicated.

    Each language retains the features that make up at least `min_frequency` of its words, or of its n-grams of a given
    length. This bounds the model at `1 / min_frequency` entries per language and level, regardless of corpus size.
    Raises `ValueError` if there are more than `max_languages` labels.
    """

    def count_features(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        tables = []
        for level in range(longest_gram + 1):
            keys, word_idx = _extract_features(batch["text"], level)
            word_columns = {
                name: batch[name].take(word_idx) for name in ("lang", "uses")
            }
            tables.append(
                pa.table(
                    {
                        "level": np.full(len(keys), level, np.int32),
                        "key": keys,
                        **word_columns,
                    }
                )
            )
        return _sum_counts(pa.concat_tables(tables), ["lang", "level", "key"])

    labelled = docs.select(
        col(label_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).dropna()
    partial_counts = flat_map_texts(
        labelled, _count_words, "lang string, text string, uses long", _TEXT_CHUNK_BYTES
    )
    word_counts = partial_counts.groupBy("lang", "text").agg(
        F.sum("uses").alias("uses")
    )
    features = flat_map_texts(
        word_counts,
        count_features,
        "lang string, level int, key long, uses long",
        _WORD_CHUNK_BYTES,
    )

    with temporary_stages(docs.sparkSession) as temp_stage:
        counts = temp_stage(
            features.groupBy("lang", "level", "key").agg(F.sum("uses").alias("uses"))
        )
        totals = temp_stage(
            counts.groupBy("lang", "level").agg(F.sum("uses").alias("total"))
        )
        languages_by_size = totals.filter(col("level") == _WHOLE_WORD_LEVEL).orderBy(
            desc("total"), "lang"
        )
        languages = [row.lang for row in languages_by_size.take(max_languages + 1)]
        if len(languages) > max_languages:
            raise ValueError(f"{label_col} has more than {max_languages} values")
        frequencies = counts.join(broadcast(totals), ["lang", "level"]).selectExpr(
            "key", "lang", "uses / total AS share"
        )
        frequent_features = (
            frequencies.filter(col("share") >= min_frequency).toArrow().sort_by("key")
        )

    keys = frequent_features["key"].to_numpy()
    key_starts = run_starts(keys)
    return LanguageModel(
        languages=languages if len(keys) else [],
        longest_gram=longest_gram,
        keys=keys[key_starts],
        offsets=np.append(key_starts, len(keys)),
        language=pc.index_in(
            frequent_features["lang"], pa.array(languages, pa.string())
        ).to_numpy(),
        log_frequency=np.log(
            frequent_features["share"].to_numpy()
            / (_UNSEEN_FEATURE_SMOOTHING * min_frequency)
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, predicted from the full text only, and a confidence `score` from 0 to 1.

    Null texts and texts without letters get `und` and 0, as do all texts if the model is empty. An unknown script gets
    a known language with a low score, and ties go to the language with the most training text. Duplicate rows are
    preserved, and existing `lang_pred` and `score` columns are replaced. Runs in a single scan with no shuffle.
    """
    return attach(
        docs, map_texts(text_or_empty(text_col), model.predict, _PREDICTION_TYPE)
    )


def _count_words(docs: pa.RecordBatch) -> Iterator[pa.Array]:
    words, doc_idx = split_letter_words(docs["text"])
    occurrences = pa.table(
        {
            "lang": docs["lang"].take(doc_idx),
            "text": words,
            "uses": np.ones(len(doc_idx), np.int64),
        }
    )
    return _sum_counts(occurrences, ["lang", "text"])


def _sum_counts(counts: pa.Table, keys: list[str]) -> Iterator[pa.Array]:
    sums = counts.group_by(keys, use_threads=False).aggregate([("uses", "sum")])
    return (sums[name].combine_chunks() for name in (*keys, "uses_sum"))


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of whole words or their `level`-character n-grams, and the word index for each hash.

    Words are padded with a space on each side so that n-grams capture prefixes and suffixes.
    """
    if level == _WHOLE_WORD_LEVEL:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    code_points = np.frombuffer(
        f" {'  '.join(words.to_numpy(False))} ".encode("utf-32-le"), "<u4"
    )[: len(word_idx)]
    keys = hash_windows(mix64(code_points), level).view(np.int64)
    within_word = np.flatnonzero(word_idx[: len(keys)] == word_idx[level - 1 :])
    return keys[within_word], word_idx[within_word]

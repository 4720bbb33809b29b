"""Build an inverted index of the word shingles in a corpus.

Shingles are 64-bit hashes. For a pair of 20,000-word texts, the probability of a collision is about 1 in 10^10.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from tillbook.llm.arrays import (
    to_binary_array,
    hash_strings,
    hash_windows,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    split_words,
)
from tillbook.llm.frames import flat_map_texts

POSTINGS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 128

# Sample one in `PROBE_EVERY` texts to detect posting lists too long for one task. This only affects partitioning.
PROBE_EVERY = 64
MIN_PROBE_HITS = 16
_MAX_FREQUENT = 1_000_000

_POSTINGS_SCHEMA = "doc long, key long, length long, anchor long, weight long"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, along with the text index of each shingle.

    Words are split on ASCII whitespace, ignoring ASCII case. A non-empty text under `width` words yields one shingle.
    """
    words, text_idx = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_idx, minlength=len(texts))
    padded_offsets = counts_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_strings(words)

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = hash_windows(padded, width)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ].view(np.int64)
    for start, end in pairwise(counts_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    distinct_idx = run_starts(text_idx, shingles)
    return shingles[distinct_idx], text_idx[distinct_idx]


def fingerprint_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the `size` and 128-bit `fingerprint` of the shingle set for each (`doc`, `text`) row."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterable:
        shingles, text_idx = compute_shingle_sets(batch["text"], width)
        sizes = np.bincount(text_idx, minlength=len(batch))
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(counts_to_offsets(sizes).tolist())
        ]
        return batch["doc"], sizes, pa.array(digests, pa.binary())

    return flat_map_texts(
        texts, fingerprint_batch, "doc long, size long, fingerprint binary"
    )


def build_shared_postings(
    texts: DataFrame, width: int, total_postings: int
) -> DataFrame:
    """Return each `doc`'s postings for the shingles it shares with others. `total_postings` is the sum of set sizes.

    Shingles that occur in exactly the same documents are merged into one posting list, identified by `key`, so a shared
    passage of any length needs only one list. Summing `weight` per document and key gives the number of merged
    shingles. `length` is the number of documents in the list and `anchor` is one of those documents.

    Postings are bucketed by shingle and packed for the shuffle. To avoid skew, frequent shingles are bucketed by
    document instead. Their lists are never materialized, so `length` is an estimate, consistent across documents.
    """
    frequent_shingles = _find_frequent_shingles(texts, width)
    num_buckets = max(MIN_BUCKETS, total_postings // POSTINGS_PER_BUCKET)

    def pack_postings(batch: pa.RecordBatch) -> Iterable:
        shingles, text_idx = compute_shingle_sets(batch["text"], width)
        doc_ids = batch["doc"].to_numpy()
        bucket_ids = (
            np.where(
                _find_sorted_indices(shingles, frequent_shingles["key"]) >= 0,
                mix64(doc_ids)[text_idx],
                shingles.view(np.uint64),
            )
            % num_buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        bucket_starts = run_starts(bucket_ids[order])
        offsets = np.append(bucket_starts, len(order))
        deltas = np.diff(doc_ids[text_idx[order]], prepend=0)
        deltas[bucket_starts] = doc_ids[text_idx[order[bucket_starts]]]
        packed_docs = pa.array(
            [_compress_deltas(deltas[start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )
        return (
            bucket_ids[order[bucket_starts]].astype(np.int64),
            to_binary_array(shingles[order], offsets),
            packed_docs,
        )

    packed_df = flat_map_texts(
        texts, pack_postings, "bucket long, shingles binary, docs binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(
        lambda bucket: _build_inverted_index(bucket, frequent_shingles),
        _POSTINGS_SCHEMA,
    )


def _compress_deltas(deltas: np.ndarray) -> bytes:
    """Compress delta-encoded document ids. Most deltas are 0 or small, so they take only a few bits each."""
    return pa.compress(deltas, "zstd", asbytes=True)


def _decompress_doc_ids(compressed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, size, "zstd"), np.int64).cumsum()


def _find_frequent_shingles(texts: DataFrame, width: int) -> dict[str, np.ndarray]:
    """Find up to `_MAX_FREQUENT` frequent shingles by sampling. Any cut off has under 1/`_MAX_FREQUENT` of postings."""

    def emit_postings(batch: pa.RecordBatch) -> Iterable:
        shingles, text_idx = compute_shingle_sets(batch["text"], width)
        return shingles, batch["doc"].take(text_idx)

    sampled_df = flat_map_texts(
        texts.filter(xxhash64("doc") % PROBE_EVERY == 0),
        emit_postings,
        "key long, doc long",
    )
    stats_df = sampled_df.groupBy("key").agg(
        (count("*") * PROBE_EVERY).alias("length"), F.min("doc").alias("anchor")
    )
    frequent_df = stats_df.filter(
        col("length") >= MIN_PROBE_HITS * PROBE_EVERY
    ).orderBy(desc("length"), "key")
    table = frequent_df.limit(_MAX_FREQUENT).toArrow().sort_by("key")
    return {name: table[name].to_numpy() for name in table.column_names}


def _find_sorted_indices(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = sorted_keys.searchsorted(values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def _build_inverted_index(
    bucket: pa.Table, frequent_shingles: dict[str, np.ndarray]
) -> pa.Table:
    chunks = bucket["shingles"].to_pylist()
    shingles = np.frombuffer(b"".join(chunks), np.int64)
    doc_ids = np.concatenate(
        [
            _decompress_doc_ids(compressed, len(chunk))
            for compressed, chunk in zip(bucket["docs"].to_pylist(), chunks)
        ]
    )
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]

    starts = run_starts(shingles)
    doc_counts, frequent_idx = np.diff(
        starts, append=len(doc_ids)
    ), _find_sorted_indices(shingles[starts], frequent_shingles["key"])
    is_shared = (doc_counts > 1) | (frequent_idx >= 0)
    doc_ids, doc_counts, frequent_idx = (
        doc_ids[np.repeat(is_shared, doc_counts)],
        doc_counts[is_shared],
        frequent_idx[is_shared],
    )

    starts = counts_to_offsets(doc_counts)[:-1]
    list_metadata = {
        "key": np.add.reduceat(mix64(doc_ids), starts).view(np.int64),
        "length": doc_counts.copy(),
        "anchor": np.minimum.reduceat(doc_ids, starts),
    }
    for name, values in list_metadata.items():
        values[frequent_idx >= 0] = frequent_shingles[name][
            frequent_idx[frequent_idx >= 0]
        ]
    postings = pa.table(
        {
            "doc": doc_ids,
            **{
                name: np.repeat(values, doc_counts)
                for name, values in list_metadata.items()
            },
        }
    )
    posting_counts = postings.group_by(
        postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return posting_counts.rename_columns({"count_all": "weight"})

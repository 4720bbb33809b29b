"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from tillbook.llm.arrays import to_binary_array, counts_to_offsets, concat_ranges
from tillbook.llm.frames import BATCH_BYTES, flat_map_texts, text_or_empty
from tillbook.llm.packing_plan import Layout, plan_layouts
from tillbook.llm.tokenizing import ByteLevelTokenizer
from tillbook.storage.scratch import stage

PIECES_PER_BLOCK = 2**16

# Larger chunks have a lower proportion of distinct words.
_CHUNK_BYTES = BATCH_BYTES
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "ranks",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id` and split into pieces of `capacity` tokens. The first may be shorter.

    Each output row has the document id, the zero-based `piece` index, its `start` and `length` in tokens, and its `ids`
    as little-endian 32-bit integers. A null or empty text produces one piece containing only `end_id`. All input rows
    are processed, including duplicates and rows with a null id. Other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterable:
        token_ids, offsets = tokenizer.encode(batch["text"])
        n_full, remainder = np.divmod(np.diff(offsets), capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_full + 1)
        piece_idx = concat_ranges(0, n_full + 1)
        length = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
        start = remainder[doc_idx] + 1 + piece_idx * capacity - length
        piece_tokens = to_binary_array(
            np.insert(token_ids, offsets[1:], end_id), counts_to_offsets(length)
        )
        return (
            batch["id"].take(doc_idx),
            piece_idx.astype(np.int32),
            start,
            length,
            piece_tokens,
        )

    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return flat_map_texts(texts, split_batch, schema, _CHUNK_BYTES).withColumnRenamed(
        "id", id_col
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and an `offset` with no gaps between pieces.

    The packing plan is built from a length histogram of at most `capacity` bins. Pieces of each length are then ranked,
    and each rank maps to a slot in the plan. Ranks are computed within blocks of consecutive rows to avoid skew from
    the many full-length pieces.

    Pieces of equal length are assigned in storage order. Duplicate rows each get their own slot, and existing
    `sequence_id` and `offset` columns are replaced. A length that is null, 0 or above `capacity` raises an error.
    """
    staged = stage(
        pieces.select(
            struct("*").alias("row"),
            "length",
            monotonically_increasing_id().alias("number"),
        )
    )
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(staged.groupBy(length_bin).count().collect())
    slots = np.array(
        list(_iter_slots(plan_layouts(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    plan = pieces.sparkSession.createDataFrame(pa.table(list(slots.T), _SLOT_COLUMNS))

    with_block = staged.withColumn("block", expr(f"number div {PIECES_PER_BLOCK}"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - col("count")
    block_offsets = (
        with_block.groupBy("length", "block")
        .count()
        .select("length", "block", preceding_count.alias("earlier"))
    )
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy("length", "block").orderBy("number"))
        - 1
    )
    ranked = with_block.join(block_offsets, ["length", "block"]).withColumn(
        "rank", rank
    )

    assigned = ranked.join(broadcast(plan), "length").filter(
        "rank - first_rank BETWEEN 0 AND ranks - 1"
    )
    return assigned.select(
        *[
            col("row")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ],
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def packing_manifest(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, capacity: int = 1024
) -> DataFrame:
    """Split and pack documents, replacing each piece's `ids` with `ids_crc32` to avoid storing or shuffling tokens."""
    pieces = tokenize_and_split(docs, tokenizer, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and the piece `lengths` for an attention mask."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["length"].alias("lengths"),
    )


def _iter_slots(layouts: Counter[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement for each piece length in each layout, with fields in `_SLOT_COLUMNS` order."""
    sequence_id, next_rank = 0, Counter()
    for layout, n_sequences in sorted(layouts.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(layout).items():
            yield length, next_rank[
                length
            ], n_sequences * per_sequence, sequence_id, per_sequence, offset
            next_rank[length] += n_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += n_sequences

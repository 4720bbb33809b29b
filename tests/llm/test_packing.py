import os
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import packing, queries, tokenizing
from tillbook.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillbook.llm.packing_plan import plan_layouts
from tillbook.llm.tokenizing import ByteLevelTokenizer


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer()


def assert_gapless(packed, capacity):
    for _, pieces in groupby(
        sorted(collect_tuples(packed, "sequence_id", "offset", "length")),
        lambda piece: piece[0],
    ):
        next_offset = 0
        for _, offset, length in pieces:
            assert offset == next_offset
            next_offset += length
        assert next_offset <= capacity


TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　",
    " ",
    "  ",
    "a",
    "the",
    "'s",
    "é",
    "漢",
    "🙂",
    "12",
    ".",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(tokenizer, ids_of, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_retokenizes_words_when_cache_is_full(ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 5)
    small_cache_tokenizer = ByteLevelTokenizer()
    for text in (
        random_text(3, 1),
        random_text(9, 1),
        random_text(9, 2),
        random_text(12, 1),
    ):
        assert small_cache_tokenizer.encode(pa.array([text]))[0].tolist() == ids_of(
            text
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for layout, repeats in plan_layouts(histogram, 40).items():
        assert sum(layout) <= 40
        assigned_counts += Counter(
            {length: count * repeats for length, count in Counter(layout).items()}
        )
    assert assigned_counts == Counter(histogram)


def test_plan_prefers_exact_fit_over_best_fit():
    assert plan_layouts({44: 2, 28: 4}, 100) == {(44, 28, 28): 2}
    assert plan_layouts({51: 6, 27: 6, 26: 6, 23: 12}, 100) == {
        (51, 26, 23): 6,
        (27, 27, 23, 23): 3,
    }
    assert plan_layouts({60: 1, 55: 1, 38: 1, 50: 3}, 100) == {
        (60, 38): 1,
        (55,): 1,
        (50, 50): 1,
        (50,): 1,
    }


def test_short_pieces_do_not_displace_medium_piece_from_its_only_slot():
    assert plan_layouts({55: 1, 70: 2, 44: 1, 25: 1, 20: 1}, 100) == {
        (55, 44): 1,
        (70, 25): 1,
        (70, 20): 1,
    }


def test_splits_and_packs_sample_corpus(spark, odd_folder, ids_of):
    expected = []
    for doc in pq.read_table(f"{odd_folder}/documents.parquet").to_pylist():
        ids = np.array([*ids_of(doc["text"]), 2], "<u4")
        ends = sorted(range(len(ids), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = queries.packed_pieces(spark, odd_folder)
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert_gapless(packed, 1024)
    assert (
        packed.select("sequence_id").distinct().count()
        <= 1.05 * sum(row[3] for row in expected) / 1024
    )


def test_assembled_sequences_preserve_tokens_of_edge_case_rows(
    spark, tokenizer, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_BLOCK", 5)
    texts = [random_text(40_000, 1), *[None, "", "<|endoftext|> again"] * 15]
    docs = documents(spark, texts, [None] * len(texts), length=[0] * len(texts))
    packed = pack_pieces(
        tokenize_and_split(docs, tokenizer, 64).selectExpr(
            "*", "'own' AS offset", "1 AS rank"
        ),
        64,
    )
    assert_gapless(packed, 64)
    sequences = collect_tuples(assemble_sequences(packed), "ids", "lengths")
    assert all(len(ids) == 4 * sum(lengths) for ids, lengths in sequences)
    actual_tokens = np.frombuffer(b"".join(ids for ids, _ in sequences), "<u4").tolist()
    assert Counter(actual_tokens) == Counter(
        token for text in texts for token in [*ids_of(text), 2]
    )


@pytest.mark.parametrize("length", ["NULL", "65"])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(spark.sql(f"SELECT bigint({length}) AS length"), 64)

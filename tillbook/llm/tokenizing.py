"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.arrays import counts_to_offsets, to_utf8_buffer

REMEMBERED_WORDS = 500_000

_WORDS_PER_CALL = 256


class ByteLevelTokenizer:
    """Caching tokenizer that matches `tokenizers` output on full texts. Special tokens are encoded as plain text.

    The byte-level pre-tokenizer always splits before a space that follows a visible character, and merges never cross
    a split. Texts can therefore be pre-split at those boundaries and each distinct word looked up. The first
    `REMEMBERED_WORDS` distinct words, which include the frequent ones, are cached across batches.
    """

    def __init__(self, path: str | None = None) -> None:
        """Load a local tokenizer file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        self._definition = file.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            not is_plain_byte_level
            or config["normalizer"]
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{file} is not a plain byte-level tokenizer")

        vocabulary = config["model"]["vocab"]
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def __getstate__(self) -> dict:
        """Exclude the `Tokenizer`, which loses its special-token setting when pickled. Each task rebuilds it."""
        return self.__dict__ | {"_tokenizer": None}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_utf8_buffer(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self._ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        self._words, self._ids = (
            dict_encoded.dictionary[:REMEMBERED_WORDS],
            ids_by_word[:REMEMBERED_WORDS],
        )

        token_ids = ids_by_word.take(dict_encoded.indices[num_cached:])
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenize words in concatenated chunks where safe, then recover word boundaries from token byte lengths."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

        data, offsets = to_utf8_buffer(words)
        is_chunk_boundary = ~_safe_split_mask(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = (
            str(data[start:end], "utf-8")
            for start, end in pairwise(offsets[is_chunk_boundary].tolist())
        )
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(self._token_bytes[token_ids]).searchsorted(offsets),
            token_ids,
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag the byte offsets of spaces that follow a visible ASCII character or one in U+00C0 to U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    return split_mask

"""Batch tokenization of texts using a Hugging Face `tokenizers` file."""

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barmill.llm.batches import (
    build_binary_column,
    flatten_binary_column,
    gather_slices,
    lengths_to_offsets,
)

WORDS_PER_LINE = 256
LINE_BATCH_SIZE = 64
BLANKS, STOPS = " \n", ".,"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class BatchEncoder:
    """Encodes texts to the same ids as tokenizing each full text, without adding special tokens.

    Byte-level BPE never merges a visible character with a following space or newline, nor a letter
    with a following period or comma. For such tokenizers, texts are split at these boundaries and
    each distinct word in a batch is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_words:
            return self._encode_each(texts)
        data, text_offsets = flatten_binary_column(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_column(data, boundaries).dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        word_ids = words.indices.to_numpy()
        ids, offsets = gather_slices(ids, offsets[word_ids], offsets[word_ids + 1])
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like `_encode_each`, but save calls by concatenating words that can't merge."""
        data, offsets = flatten_binary_column(words)
        is_line_boundary = ~_word_start_mask(data)[offsets]
        is_line_boundary[::WORDS_PER_LINE] = True
        ids, _ = self._encode_each(
            build_binary_column(data, offsets[is_line_boundary]).cast(pa.string())
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            for lines in batched(texts.to_pylist(), LINE_BATCH_SIZE)
        )
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate([np.empty(0, "<u4"), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over all byte offsets, including the end offset.

    Only visible ASCII characters and code points from U+00C0 to U+07FF are treated as visible.
    """
    previous, current = data[:-1], data[1:]
    follows_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    follows_visible = (previous > 0x20) & (previous < 0x7F)
    follows_visible[1:] |= (previous[:-1] >= 0xC3) & (previous[:-1] <= 0xDF)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = follows_visible & _character_mask(
        current, BLANKS
    ) | follows_letter & _character_mask(current, STOPS)
    return is_start


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == code for code in characters.encode()])


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(BLANKS + STOPS)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )

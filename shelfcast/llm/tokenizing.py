"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    get_byte_buffers,
    lengths_to_offsets,
    pack_binary,
    slice_by_size,
    unpack_binary,
)

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BYTES_PER_CALL = 2048

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, defaulting to the byte-level BPE tokenizer in $TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file or set TOKENIZER_DIR.")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class Encoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode`` without special tokens, truncation or padding.

    A plain byte-level BPE never merges across the space before a word, and its tokens reproduce the text byte for byte.
    The distinct words of a batch can therefore be encoded together, and the ids split back into words by token length.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._by_word = _is_plain_byte_level(settings)
        if not self._by_word:
            return

        vocabulary = settings["model"]["vocab"]
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[_SPACE_LEAD_BYTES] = False
        for token in settings["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]], self._starts_word[content[0]] = (
                len(content),
                False,
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                np.array([len(ids) for ids in encoded])
            )

        data, offsets = get_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary(data, boundaries).dictionary_encode()
        ids, counts = unpack_binary(
            self._encode_words(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        return ids, lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed into one binary value per word."""
        data, offsets = get_byte_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # The first word of a text has no leading space, so it cannot be appended to another word in a tokenizer call.
        can_append = (
            (lengths > 1)
            & (data[starts] == ord(" "))
            & self._starts_word[data.take(starts + 1, mode="clip")]
        )
        can_append[
            [chunk.start for chunk in slice_by_size(lengths, _BYTES_PER_CALL)]
        ] = False
        chunks = pack_binary(data, np.append(starts[~can_append], len(data))).cast(
            pa.string()
        )
        ids = np.concatenate(
            [np.empty(0, TOKEN_DTYPE), *map(self._ids, chunks.to_pylist())]
        )
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )


def _is_plain_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )

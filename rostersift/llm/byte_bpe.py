"""Byte-level BPE tokenization with the ``tokenizers`` library, encoding each distinct word once."""

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rostersift.llm import arrays
from rostersift.llm.arrays import WordCache, Words

_WORDS_PER_CALL = 64


class ByteBpe:
    """Produces the same token IDs as running the library on full texts, several times faster."""

    def __init__(self, tokenizer_file: bytes):
        _require_plain_byte_level(json.loads(tokenizer_file))
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.specials = sorted(
            (token.content for token in added.values()), key=len, reverse=True
        )

        vocab = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, token_id in vocab.items():
            self._token_bytes[token_id] = len(
                token.encode() if token_id in added else token
            )
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of each text."""
        words = self.cut(texts)
        return words.join(self._memo(words.distinct), np.uint32)

    def cut(self, texts: pa.Array) -> Words:
        """Split texts into words that tokenize the same in isolation as in context."""
        data, offsets = arrays.flat_bytes(texts)
        return Words.cut(data, offsets, self._sure_boundaries(data))

    def _sure_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes after which the pre-tokenizer splits, regardless of context.

        It always splits where whitespace begins, and between an ASCII letter and a following
        ASCII non-letter.
        """
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        # In UTF-8, non-ASCII whitespace is C2 plus one continuation byte, or E1 to E3 plus two.
        may_end_space = data <= ord(" ")
        may_end_space[1:] |= data[:-1] == 0xC2
        may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)

        next_bytes = data[1:]
        split_after = is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
        split_after |= ~may_end_space[:-1] & (
            (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
        )
        for special_token in self.specials:
            for match in re.finditer(re.escape(special_token.encode()), data.data):
                split_after[match.start() : match.end() - 1] = False
        return split_after

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return each word's packed token IDs, using token lengths to recover word boundaries."""
        data, offsets = arrays.flat_bytes(words)
        # Tokenizer calls are expensive, so concatenate words that it is guaranteed to split again.
        is_text_start = np.ones(len(offsets), bool)
        is_text_start[1:-1] = ~self._sure_boundaries(data)[offsets[1:-1] - 1]
        is_text_start[::_WORDS_PER_CALL] = True
        encoded = []
        for text in (
            arrays.binary_array(data, offsets[is_text_start])
            .cast(pa.string())
            .to_pylist()
        ):
            encoded += self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        token_ids = np.array(encoded, np.uint32)
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[token_ids])
        return arrays.binary_array(token_ids, np.searchsorted(token_offsets, offsets))


@functools.lru_cache(maxsize=1)
def load_byte_bpe(tokenizer_file: bytes) -> ByteBpe:
    """Load the tokenizer, sharing it and its word cache across all tasks in a Python worker."""
    return ByteBpe(tokenizer_file)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, ["dropout", "ignore_merges", "end_of_word_suffix"]))
        and not model.get("continuing_subword_prefix")
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Need a byte-level BPE tokenizer without normalizer or prefix space."
        )

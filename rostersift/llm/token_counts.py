"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating token ids is not equivalent to encoding truncated text, and a longer prefix can even have
fewer tokens. A table of all prefix counts supports exact token budgeting and truncation without
rerunning the tokenizer.

The algorithm relies on a property of BPE: dropping the last token of an encoding gives the encoding
of the remaining text. The last token of a prefix is therefore the one that ends there and can
validly follow the preceding token, and the prefix count is the count at its start plus one.
"""

import array
import functools
import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.llm import arrays
from rostersift.llm.arrays import WordCache
from rostersift.llm.byte_bpe import load_byte_bpe
from rostersift.llm.tasks import make_arrow_udf, map_texts, struct_array, sanitize_text
from rostersift.llm.tokenizer_files import read_tokenizer_file

# The pre-tokenizer matches each of these as a single unit, but only when it is complete.
_LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add n_bytes, n_tokens and prefix_steps, the lookup table for this module's other functions.

    prefix_steps holds one signed byte per character: the token count delta at that character.
    Counts match the tokenizers library's encoding of each prefix in isolation. No special tokens
    are added, and those already in the text count as one token each.

    Null text is treated as empty and has no tokens. Texts are never truncated, and duplicate rows
    are counted independently. Other columns are preserved unless they share a name with an output
    column. Empty input returns no rows.
    """
    tokenizer_file = read_tokenizer_file(tokenizer_path)

    def count_batch(texts: pa.Array) -> pa.Array:
        steps, offsets = load_counter(tokenizer_file).steps(texts)
        return struct_array(
            {
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": arrays.sum_runs(steps, offsets).astype(np.int64),
                "prefix_steps": arrays.binary_array(steps, offsets),
            }
        )

    stats = map_texts(count_batch, "n_bytes long, n_tokens long, prefix_steps binary")
    return docs.withColumns(
        {name: stats[name] for name in ("n_bytes", "n_tokens", "prefix_steps")}
    )


def count_prefix_tokens(num_chars: Column) -> Column:
    """Return the token count of the first ``num_chars`` characters, or null if that is null.

    Requires the prefix_steps column from ``count_tokens``.
    """

    def lookup_counts(tables: pa.Array, lengths: pa.Array) -> pa.Array:
        counts = [
            None if length is None else int(_steps(table)[: max(length, 0)].sum())
            for table, length in zip(tables, lengths.to_pylist())
        ]
        return pa.array(counts, pa.int64())

    return make_arrow_udf(lookup_counts, "long")("prefix_steps", num_chars)


def max_prefix_length(budget: Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    A null budget means no limit. Requires the prefix_steps column from ``count_tokens``.
    """

    def lookup_lengths(tables: pa.Array, budgets: pa.Array) -> pa.Array:
        lengths = []
        for table, limit in zip(tables, budgets.to_pylist()):
            in_budget = np.flatnonzero(
                _steps(table).cumsum() <= (np.inf if limit is None else limit)
            )
            lengths.append(in_budget[-1] + 1 if in_budget.size else 0)
        return pa.array(lengths, pa.int32())

    return make_arrow_udf(lookup_lengths, "int")("prefix_steps", budget)


def truncate_text(budget: Column) -> Column:
    """Truncate the text to ``max_prefix_length(budget)`` characters."""
    return F.substring(sanitize_text(), 1, max_prefix_length(budget))


class PrefixCounter:
    """Builds prefix_steps tables by caching the deltas of each word and concatenating them."""

    def __init__(self, tokenizer_file: bytes):
        self._bpe = load_byte_bpe(tokenizer_file)
        self._split = self._bpe.tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = self._bpe.tokenizer.model.tokenize
        self._tokens = set(self._bpe.tokenizer.get_vocab(with_added_tokens=False))
        self._token_starts = {
            token[:i] for token in self._tokens for i in range(len(token) + 1)
        }
        self._special = re.compile(
            "|".join(map(re.escape, self._bpe.specials)) or "(?!)"
        )
        self._may_follow = functools.lru_cache(maxsize=2**17)(self._stay_apart)
        self._memo = WordCache(self._steps_of_words)

    def steps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token count deltas of all texts and the per-text offsets."""
        words = self._bpe.cut(texts)
        return words.join(self._memo(words.distinct), np.int8)

    def _steps_of_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        return pa.array(map(self._word_steps, strings), pa.binary())

    def _word_steps(self, word: str) -> bytes:
        counts = [0]
        for special in self._special.finditer(word):
            # An incomplete special token is tokenized as ordinary text.
            self._count_plain(word[len(counts) - 1 : special.end() - 1], counts)
            counts.append(counts[special.start()] + 1)
        self._count_plain(word[len(counts) - 1 :], counts)
        return array.array(
            "b", [b - a for a, b in itertools.pairwise(counts)]
        ).tobytes()

    def _count_plain(self, text: str, counts: list[int]) -> None:
        """Append to ``counts`` the count after each character of a text with no special tokens."""
        base_index = len(counts) - 1
        base_count = counts[-1]
        prev_symbols = ""
        prev_start = 0
        for symbols, (start, end) in self._split(text):
            counts_by_byte = self._count_bytes(symbols, base_count)
            if symbols in _LONG_CONTRACTIONS:
                counts_by_byte[2] = base_count + 2
            if len(symbols) == end - start:
                counts += counts_by_byte[1:]
            else:
                byte_widths = map(len, map(str.encode, text[start:end]))
                counts += [
                    counts_by_byte[stop] for stop in itertools.accumulate(byte_widths)
                ]
            if prev_symbols and _WHITE_SPACE.fullmatch(text, prev_start, start + 1):
                # The last character of a whitespace run is split off only if other text follows.
                whitespace_run = prev_symbols + symbols[: len(text[start].encode())]
                start_count = counts[base_index + prev_start]
                counts[base_index + start + 1] = self._count_bytes(
                    whitespace_run, start_count
                )[-1]
            base_count = counts_by_byte[-1]
            prev_symbols = symbols
            prev_start = start

    def _count_bytes(self, symbols: str, base_count: int) -> list[int]:
        """Return the running token count at each byte offset of a pre-token, including offset 0."""
        tokens = self._tokens
        prefixes = self._token_starts
        may_follow = self._may_follow
        counts = [base_count]
        last_token = [""]
        min_start = 0
        for end in range(1, len(symbols) + 1):
            while (token := symbols[min_start:end]) not in prefixes:
                min_start += 1
            start = min_start
            while len(token) > 1 and not (
                token in tokens and may_follow(last_token[start], token)
            ):
                start, token = start + 1, token[1:]
            counts.append(counts[start] + 1)
            last_token.append(token)
        return counts

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._merge(left + right)[-1].value == right


@functools.lru_cache(maxsize=1)
def load_counter(tokenizer_file: bytes) -> PrefixCounter:
    """Return a counter that is shared, along with its cache, by all tasks in a Python worker."""
    return PrefixCounter(tokenizer_file)


def _steps(table: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(table.as_py() or b"", np.int8)

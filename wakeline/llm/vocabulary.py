"""A byte-level BPE vocabulary that encodes and decodes whole Arrow arrays."""

import json
import os
import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from wakeline.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    flat_bytes,
    to_python_list,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenizer's pattern, modified to treat NUL as the end of a text.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\x00|\s+(?![^\s\x00])|\s+"

# Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul: blocks that are stable across recent Unicode versions.
_STABLE_UNICODE_RANGES = (
    r"\x01-\x{052F}\x{2000}-\x{206F}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
)
_LONG_WORD_BYTES = 500

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Vocabulary:
    """BPE encoder and decoder that matches the `tokenizers` library, without adding or skipping special tokens.

    Each distinct word is encoded once per call. Most words use `tiktoken`, which applies the same merges several
    times faster; the rest fall back to `tokenizers`.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        _validate_byte_level_bpe(config)
        self.special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _build_byte_alphabet()
        bytes_by_id = {
            token_id: token.translate(alphabet).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id.update(
            {
                token_id: token.encode()
                for token, token_id in self.special_tokens.items()
            }
        )
        self.size = max(bytes_by_id) + 1
        self.token_bytes = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(self.size)],
            pa.large_binary(),
        )
        self.token_lengths = pc.binary_length(self.token_bytes).to_numpy()

    @staticmethod
    def load(path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        return _parse_vocabulary(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                encoding="utf-8"
            )
        )

    def __reduce__(self):
        """Unpickle through the cache so lookup tables are built once per worker rather than once per task."""
        return _parse_vocabulary, (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Nulls are treated as empty strings."""
        data, text_offsets = flat_bytes(texts)
        word_offsets = find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary.cast(pa.string())).take(words.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size)),
            flat_ids,
            None,
        )
        data, token_offsets = flat_bytes(self.token_bytes.take(valid_ids))
        raw_texts = to_binary_array(
            data,
            token_offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in to_python_list(raw_texts)],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        fallback_pattern = "|".join(
            [f"[^{_STABLE_UNICODE_RANGES}]", *map(re.escape, self.special_tokens)]
        )
        needs_fallback = pc.or_(
            pc.match_substring_regex(words, fallback_pattern),
            pc.greater(pc.binary_length(words), _LONG_WORD_BYTES),
        ).to_numpy(zero_copy_only=False)
        ids = self._fast.encode_to_numpy(
            "\0".join([*to_python_list(words.filter(~needs_fallback)), ""]),
            disallowed_special=(),
        )
        is_separator = ids == self._fast.encode_single_token(b"\0")
        word_ends = np.flatnonzero(is_separator)
        fast_ids = to_list_array(
            ids[~is_separator].astype(np.int32),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
        fallback_ids = [
            self._general.encode(word, add_special_tokens=False).ids
            for word in to_python_list(words.filter(needs_fallback))
        ]
        indices = (
            np.where(
                needs_fallback,
                len(fast_ids) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, pa.array(fallback_ids, fast_ids.type)]).take(
            indices
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special_ids = set(self.special_tokens.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(to_python_list(self.token_bytes))
            if token and token_id not in special_ids
        }
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokenization.

    These are `text_offsets`, plus every position where ASCII whitespace follows a known non-whitespace character.
    """
    is_whitespace = (data == 32) | (data - np.uint8(9) <= 4)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=2)
def _parse_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 up to the bytes they stand for. Visible Latin-1 bytes are stored unchanged."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 256))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_supported:
        raise ValueError(
            "need a byte-level BPE vocabulary with the usual pre-tokenizer and no normalizer"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError(
            "need a vocabulary that numbers its tokens in the order of its merges"
        )

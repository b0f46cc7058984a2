"""Tokenize texts using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slatewise.llm.arrays import (
    flatten_string_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_ranges,
    to_binary_array,
)
from slatewise.llm.texts import Chunks

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 64
_BYTES_PER_CALL = 2**17


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(folder, name)


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens never cross a ``find_word_ends`` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_supported = all(
        re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
        and not any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and added_tokens_supported
    )


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to end a token.

    These are visible characters followed by a space or newline, and ASCII letters followed by a period or comma.
    """
    is_letter = (data | 32) - ord("a") < 26
    is_visible = data - ord("!") < 94
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_visible[1:] |= data[:-1] - 0xC3 < 29
    next_byte = data[1:]
    next_is_space = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    next_is_punct = (next_byte == ord(".")) | (next_byte == ord(","))
    return is_visible[:-1] & next_is_space | is_letter[:-1] & next_is_punct


class TextEncoder:
    """Encode whole texts to the same token ids as the ``tokenizers`` library, without adding special tokens.

    Most words in a corpus repeat, so when the tokenizer supports it, each task encodes a distinct word once and keeps
    the result in a bounded cache. This produces identical ids several times faster.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer, self._token_bytes = None, None
        if supports_wordwise_encoding(json.loads(self._definition)):
            vocabulary = Tokenizer.from_str(self._definition).get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            if self._token_bytes is not None:
                # This class caches words itself. Disable the library's cache, which outlives the task in a worker
                # that is reused for thousands of tasks.
                self._tokenizer.model._resize_cache(0)
        ids, lengths = [np.zeros(0, np.uint32)], []
        for start, end in iter_row_ranges(
            flatten_string_array(texts)[1], _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:end].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _learn(self, words: pa.Array) -> None:
        """Encode new words and add them to the cache.

        A word that starts with a space can share an input string with a previous word ending in visible ASCII.
        """
        data, offsets = flatten_string_array(words)
        starts = offsets[:-1]
        merge_with_previous = (data[starts] == ord(" ")) & (
            data[starts - 1] - ord("!") < 94
        )
        merge_with_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._ask_library(
            to_binary_array(
                data, np.append(starts[~merge_with_previous], len(data))
            ).cast(pa.string())
        )
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.append(
            self._ids, ids
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the text offsets."""
        if self._token_bytes is None:
            return self._ask_library(texts)
        data, offsets = flatten_string_array(texts)
        words = Chunks.of(data, offsets, find_word_ends(data))
        cache_indices = self._entries(words.distinct)
        starts = self._offsets[cache_indices]
        ends = self._offsets[cache_indices + 1]
        lengths = (ends - starts)[words.which]
        ids = self._ids[concat_ranges(starts[words.which], lengths)]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(words.bounds, offsets)]

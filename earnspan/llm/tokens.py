"""Byte-level BPE tokenization with a cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from earnspan.llm.batches import lengths_to_offsets, concat_ranges, get_string_buffers

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAY_PRECEDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class CachingEncoder:
    """Produces the same ids as the tokenizer, without special tokens, several times faster.

    The byte-level pre-tokenizer always splits before whitespace that follows non-whitespace, so
    the segments between those splits can be encoded independently and cached. Each worker caches
    the first ``remembered`` distinct segments it sees, which soon include all the frequent ones.
    """

    def __init__(self, path: str, remembered: int = 500_000) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._remembered = remembered
        self._stretches = pa.array([], pa.large_string())
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_starts = get_string_buffers(texts)
        split_offsets = _find_safe_split_offsets(data, text_starts)
        segments = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        )
        n_cached = len(self._stretches)
        # The default memory pool would retain each call's large hash table after it is freed.
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._stretches, segments]),
            memory_pool=pa.system_memory_pool(),
        )
        ids, offsets = self._extended_by(dict_encoded.dictionary[n_cached:])

        self._stretches = dict_encoded.dictionary[: self._remembered]
        self._offsets = offsets[: len(self._stretches) + 1]
        self._ids = ids[: self._offsets[-1]]

        indices = dict_encoded.indices.to_numpy()[n_cached:]
        lengths = np.diff(offsets)[indices]
        text_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_offsets, text_starts)
        ]
        return ids[concat_ranges(offsets[indices], lengths)], text_offsets

    def _extended_by(
        self, segments: pa.Array, batch_size: int = 256
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode new segments and return the cached ids and offsets with theirs appended."""
        id_batches = [self._ids[:0]]
        for start in range(0, len(segments), batch_size):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [
                    segments[start : start + batch_size]
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                ],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_batches.append(np.array(encoding.ids, "<u4"))
        ids = np.concatenate(id_batches)
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            get_string_buffers(segments)[1][1:],
        )
        return np.append(self._ids, ids), np.append(
            self._offsets, len(self._ids) + ends
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary uses one character per byte."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array([len(token or "") for token in tokens])


def _find_safe_split_offsets(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans, including the start and end of the data."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[2:-1] = ((data[2:] == 0x20) | (data[2:] == 0x0A)) & (data[1:-1] > 0x20)
    after_non_ascii = np.flatnonzero(is_split[2:-1] & (data[1:-1] >= 0x80))
    is_split[after_non_ascii[_MAY_PRECEDE_SPACE[data[after_non_ascii]]] + 2] = False
    is_split[text_starts] = True
    return np.flatnonzero(is_split)

"""Encode text with ``tokenizers``, storing token ids as little-endian unsigned 32-bit integers."""

import re
import struct
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tagtide.llm.tasks import BoundedCache, BroadcastModel

ID_TYPE = np.dtype("<u4")

# The word cache has 2 ** 21 entries of 64 bytes: a padded word, its token ids and the token count.
_TABLE_BITS = 21
_WORD_BYTES, _WORD_IDS = 24, 9
_CACHE_ENTRY_DTYPE = np.dtype(
    [("word", "u8", _WORD_BYTES // 8), ("ids", ID_TYPE, _WORD_IDS), ("count", "u4")]
)
# Odd multipliers used to hash words to cache slots.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

_PUNCTUATION = b".,;:!?#$%&*)"
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_PROBE_TEXT = " It's One  two,\tTHRÉE.\r\n\n4 5\x0b!\x0c? größer?! of: a; naïve... b#$%&*) ".encode()


class TextEncoder:
    """Encode UTF-8 text exactly as the tokenizer would, without truncation or special tokens.

    Two fast paths greatly speed up encoding, each enabled only if the tokenizer passes a
    compatibility check. If it discards whitespace, a word's token ids do not depend on context, so
    they are cached per word. If it normalises each character independently, plain words are passed
    directly to its underlying model.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = self._letter_spellings()
        self._is_plain = re.compile(
            f"[ {''.join(map(chr, self._spellings))}]+"
        ).fullmatch
        self._marks = BoundedCache(self._encode_directly, 10_000)

        for encode_word in (self._encode_word, self._encode_directly):
            per_word_ids = b"".join(map(encode_word, _PROBE_TEXT.split()))
            self.is_word_wise = per_word_ids == self._encode_directly(_PROBE_TEXT)
            if self.is_word_wise:
                self._words = _WordCache(encode_word)
                break

    def encode(self, texts: pa.Array, eos_id: int) -> list[bytes]:
        """Return the packed token ids of each text, with ``eos_id`` appended."""
        eos = _pack([eos_id])
        if not self.is_word_wise:
            return [
                self._encode_directly(text.as_buffer().to_pybytes()) + eos
                for text in texts
            ]
        words = pc.ascii_split_whitespace(texts)
        _, offsets, data = self._words.ids_of(words.flatten()).buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        return [data[start:stop].to_pybytes() + eos for start, stop in pairwise(bounds)]

    def _encode_word(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        decoded = stripped.decode("utf-8", "replace")
        if not self._is_plain(decoded):
            return self._encode_directly(word)
        tokens = self._model.tokenize(decoded.translate(self._spellings))
        return (
            _pack([token.id for token in tokens]) + self._marks[word[len(stripped) :]]
        )

    def _encode_directly(self, text: bytes) -> bytes:
        text = text.decode(errors="replace")
        return _pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table from letters to their normalised, pre-tokenized forms.

        Letters that split a word or are preprocessed differently inside one are excluded.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if not pre_tokenizer or any(
            re.fullmatch(rf"[\w{_PUNCTUATION.decode()}]+", text) for text in added
        ):
            return {}

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            return " ".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

        return {
            ord(letter): mapped
            for letter, mapped in zip(
                _LATIN_LETTERS, map(preprocess, _LATIN_LETTERS), strict=True
            )
            if " " not in mapped and preprocess(f"a{letter}a") == f"a{mapped}a"
        }


class _WordCache:
    """Fixed-size, direct-mapped token id cache for short words. Collisions evict the old entry."""

    def __init__(self, encode_word: Callable[[bytes], bytes]):
        self._encode_word = encode_word
        self._rows = np.zeros(2**_TABLE_BITS, _CACHE_ENTRY_DTYPE)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word as a ``large_binary`` array."""
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.binary())
        padded = pc.ascii_rpad(dict_encoded.dictionary, _WORD_BYTES).cast(pa.binary())
        key_buffer = pc.binary_slice(padded, 0, _WORD_BYTES).buffers()[2]
        keys = np.frombuffer(key_buffer, _CACHE_ENTRY_DTYPE["word"], len(distinct))
        slots = (keys @ _HASH_MULTIPLIERS >> np.uint64(64 - _TABLE_BITS)).astype(
            np.intp
        )
        is_short = pc.binary_length(distinct).to_numpy() < _WORD_BYTES

        entries = self._rows.take(slots)
        misses = np.flatnonzero(~is_short | (entries["word"] != keys).any(axis=1))
        new_ids = list(
            map(self._encode_word, distinct.take(misses).to_numpy(zero_copy_only=False))
        )
        self._remember(slots[misses], keys[misses], new_ids, is_short[misses])

        offsets = (
            np.concatenate([[0], np.cumsum(entries["count"], dtype=np.int64)])
            * ID_TYPE.itemsize
        )
        data = entries["ids"][
            np.arange(_WORD_IDS, dtype=np.uint32) < entries["count"][:, None]
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        cached_ids = pa.Array.from_buffers(pa.large_binary(), len(entries), buffers)
        indices = np.arange(len(entries))
        indices[misses] = len(entries) + np.arange(len(misses))
        all_ids = pa.concat_arrays([cached_ids, pa.array(new_ids, pa.large_binary())])
        return all_ids.take(indices.take(dict_encoded.indices.to_numpy()))

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        ids: list[bytes],
        is_short: np.ndarray,
    ) -> None:
        entries = np.empty(len(ids), _CACHE_ENTRY_DTYPE)
        entries["word"] = keys
        entries["ids"] = np.array(ids, f"S{_CACHE_ENTRY_DTYPE['ids'].itemsize}").view(
            _CACHE_ENTRY_DTYPE["ids"]
        )
        entries["count"] = np.fromiter(map(len, ids), np.int64) // ID_TYPE.itemsize
        is_cacheable = is_short & (entries["count"] <= _WORD_IDS)
        self._rows[slots[is_cacheable]] = entries[is_cacheable]


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> BroadcastModel:
    """Broadcast a tokenizer JSON file for each worker to load as a :class:`TextEncoder`."""
    return BroadcastModel(spark, tokenizer_file, TextEncoder)


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)

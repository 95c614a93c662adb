"""SentencePiece encoding (a single Viterbi pass over an Aho-Corasick automaton) and decoding.

The automaton scans the text once. At each position its output links list the pieces that end there,
and each match relaxes the best score for the prefix ending at that position.

For a unigram model the best path is the encoding. A BPE model defines its encoding by merges
instead, but this equals the unique path on which BPE merging reproduces every pair of adjacent
pieces. Disallowing all other transitions therefore lets the same pass produce the model's ids.
"""

import re
import struct
from collections.abc import Iterable, Iterator
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from tagtide.llm.documents import doc_id, text_or_empty
from tagtide.llm.tasks import BoundedCache, BroadcastModel, slice_batches

# SentencePiece's whitespace marker and the decoded form of its unknown token.
SPACE = "▁"
UNKNOWN = " ⁇ "

# The caches use about 350 MB when full.
WORD_CACHE_SIZE = 1_390_000
PAIR_CACHE_SIZE = 690_000

# Word split patterns, finest first. Each is usable only if no piece matches its paired pattern.
_NO_SPLIT_PATTERN = "(?s).+"
_WORD_SPLIT_PATTERNS = (
    (r"▁*+(?:[^▁\n.,]++(?:(?<=\w)|[^▁\n]*+)|[^▁\n]++)|▁+|\n", r"[^▁\0]▁|\n|\w[.,]"),
    (r"▁*+[^▁\n]++|▁+|\n", r"[^▁\0]▁|\n"),
    (_NO_SPLIT_PATTERN, "(?!)"),
)


def encode_pieces(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Encode each input row into ``doc_id``, ``n_pieces`` and ``ids``, without BOS or EOS tokens.

    Null or empty text yields no ids. With ``verify``, the ids are decoded and ``round_trip``
    indicates whether the result matches the input. It is false if the model normalises or lacks a
    character, or if the text contains "▁", which SentencePiece treats as a space.
    """
    codec_broadcast = BroadcastModel(docs.sparkSession, model_file, PieceCodec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            codec, texts = codec_broadcast.get(), batch["text"].to_pylist()
            encoded = [codec.encode(text) for text in texts]
            columns = {
                "doc_id": batch["doc_id"],
                "n_pieces": [len(ids) for ids in encoded],
                "ids": pa.array(encoded, pa.list_(pa.int32())),
            }
            if verify:
                pairs = zip(encoded, texts, strict=True)
                columns["round_trip"] = [
                    codec.decode(ids.tolist()) == text for ids, text in pairs
                ]
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, n_pieces long, ids array<int>" + ", round_trip boolean" * verify
    )
    return docs.select(doc_id(), text_or_empty()).mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null array decodes to an empty string. Control ids are skipped, null and out-of-vocabulary
    ids are treated as unknown, and invalid UTF-8 bytes become replacement characters.
    """
    codec_broadcast = BroadcastModel(encoded.sparkSession, model_file, PieceCodec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists = (
                row.values.fill_null(-1).to_numpy().tolist() for row in batch["ids"]
            )
            texts = pa.array(map(codec_broadcast.get().decode, id_lists), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class PieceCodec:
    """Encodes and decodes individual texts, using the library only to load the model and normalise.

    User-defined symbols in a BPE model do not take precedence over ordinary pieces.
    """

    def __init__(self, content: bytes):
        model = self._model = SentencePieceProcessor(model_proto=content)
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._surfaces = BoundedCache(lambda _: UNKNOWN.encode(), 4 * len(model))
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(map(model.id_to_piece, range(len(model)))):
            if model.is_byte(piece_id):
                self._surfaces[piece_id] = bytes.fromhex(piece[3:-1])
                self._byte_ids[self._surfaces[piece_id][0]] = piece_id
            elif model.is_control(piece_id):
                self._surfaces[piece_id] = b""
            elif not (model.is_unknown(piece_id) or model.is_unused(piece_id)):
                self._surfaces[piece_id] = piece.replace(SPACE, " ").encode()
                self._scores[piece] = model.get_score(piece_id)
                self._automaton.add_word(
                    piece, (piece_id, len(piece), self._scores[piece])
                )
        self._automaton.make_automaton()

        # The first id past the vocabulary is a start-of-word sentinel.
        self._pieces = [*map(model.id_to_piece, range(len(model))), ""]
        pair_cache = BoundedCache(self._survives_merging, PAIR_CACHE_SIZE)
        self._may_follow = None if _is_unigram(model) else pair_cache
        self._adds_space = model.normalize("a").startswith(SPACE)
        known_chars = re.escape(
            "".join(piece for piece in self._scores if len(piece) == 1)
        )
        self._split_at_unknown = re.compile(f"([^{known_chars}]+)").split
        vocabulary = "\0".join(self._scores)
        word_pattern = next(
            pattern
            for pattern, conflict in _WORD_SPLIT_PATTERNS
            if not re.search(conflict, vocabulary)
        )
        self._find_words = re.compile(word_pattern).findall
        self._words = BoundedCache(
            self._encode_word,
            1 if word_pattern == _NO_SPLIT_PATTERN else WORD_CACHE_SIZE,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids, caching each word's best path if no piece spans words."""
        words = self._find_words(self._model.normalize(text))
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4")

    def decode(self, ids: list[int]) -> str:
        """Decode ``ids`` to text, removing any leading space added by encoding."""
        text = b"".join(map(self._surfaces.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ") if self._adds_space else text

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for index, segment in enumerate(self._split_at_unknown(word)):
            ids += (
                self._spell_unknown(segment) if index % 2 else self._best_path(segment)
            )
        return struct.pack(f"<{len(ids)}i", *ids)

    def _spell_unknown(self, segment: str) -> Iterable[int]:
        return (
            map(self._byte_ids.get, segment.encode())
            if self._byte_ids
            else [self._model.unk_id()]
        )

    def _best_path(self, text: str) -> list[int]:
        is_valid_pair = self._may_follow
        stride = len(self._pieces)

        # Index n holds the prefix ending at character n; index -1 holds the empty prefix.
        best_scores = [-inf] * len(text) + [0.0]
        last_ids = [stride - 1] * len(best_scores)
        for end, (piece_id, length, score) in self._automaton.iter(text):
            score += best_scores[end - length]
            if score > best_scores[end] and (
                is_valid_pair is None
                or is_valid_pair[last_ids[end - length] * stride + piece_id]
            ):
                best_scores[end], last_ids[end] = score, piece_id

        path, end = [], len(text) - 1
        while end >= 0:
            path.append(last_ids[end])
            end -= len(self._pieces[last_ids[end]])
        return path[::-1]

    def _survives_merging(self, pair_key: int) -> bool:
        """Check whether BPE merging of two pieces' characters, best score first, reproduces them."""
        left, right = (
            self._pieces[piece_id] for piece_id in divmod(pair_key, len(self._pieces))
        )
        symbols = list(left + right)
        get_score = self._scores.get
        while len(symbols) > 1:
            scores = [
                get_score(symbols[i] + symbols[i + 1], -inf)
                for i in range(len(symbols) - 1)
            ]
            if (best_score := max(scores)) == -inf:
                break
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
        return symbols == ([left, right] if left else [right])


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, since the library does not expose the type."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True

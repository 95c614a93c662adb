"""Test encoders against reference libraries, and exact round trips of token files and grammars."""

import struct
import zlib
from collections import Counter
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagtide.llm import grammar, jobs, tasks, tokens
from tagtide.llm.grammar import Grammar
from tagtide.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tagtide.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tagtide.llm.tokens import TextEncoder
from tests.llm.corpus import ids_of, make_edge_case_rows, prose, rows_of
from tests.rows import make_df

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0́̇'.,!#)aAsİΣßǅµªé1中😀",
    "  ",
    "'re",
    "the",
    "<|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)
thorough_settings = settings(max_examples=400, deadline=None, database=None)

# These protobuf fields override a SentencePiece model's settings when appended to it.
AS_UNIGRAM = b"\x12\x02\x18\x01"


@cache
def encoders(path: str):
    return TextEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


@cache
def codecs(path: str, override: bytes):
    model_bytes = Path(path).read_bytes() + override
    return PieceCodec(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return jobs.tokenizer_path(jobs.PIECE_MODEL, tokenizer_dir)


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
@thorough_settings
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example(["x" * 23, "x" * 24, "x" * 25, "\0" * 24, "12345678901", "", " "])
def test_encoder_fast_paths_match_reference_tokenizer(tokenizer_dir, name, texts):
    encoder, reference = encoders(f"{tokenizer_dir}/{name}")
    assert encoder.is_word_wise == (name == jobs.WORD_TOKENIZER)
    expected = [
        (*reference.encode(text, add_special_tokens=False).ids, 7) for text in texts
    ]
    for _ in range(2):
        assert (
            list(map(ids_of, encoder.encode(pa.array(["skipped", *texts])[1:], 7)))
            == expected
        )


def test_word_cache_eviction_preserves_token_ids(
    tokenizer_file, library_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_TABLE_BITS", 3)
    encoder = TextEncoder(Path(tokenizer_file).read_bytes())
    for text in map(prose, [1, 2, 1]):
        assert ids_of(*encoder.encode(pa.array([text]), 7)) == (*library_ids(text), 7)


def test_bounded_cache_respects_capacity_and_retains_earliest_keys():
    bounded_cache = tasks.BoundedCache(str, 10)
    assert [bounded_cache[n] for n in range(100)] == [str(n) for n in range(100)]
    assert len(bounded_cache) <= 10 and set(range(5)) <= set(bounded_cache)


def test_slice_batches_preserves_all_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4)
    batch = pa.record_batch({"text": ["", "abc", "a long text", "", "d", "efgh"]})
    slices = list(tasks.slice_batches([batch.slice(0, 0), batch]))
    assert len(slices) > 2 and pa.concat_batches(slices) == batch


@thorough_settings
@given(TEXTS)
@example(" " * 50 + "a" * 50 + "=" * 50)
def test_viterbi_matches_sentencepiece_for_bpe_model(model_file, text):
    codec, reference = codecs(model_file, b"")
    ids = codec.encode(text).tolist()
    assert ids == reference.encode(text)
    assert codec.decode(ids) == text.replace("▁", " ")


@thorough_settings
@given(st.text("aehinorst", min_size=1, max_size=12))
def test_viterbi_finds_best_score_for_unigram_model(model_file, word):
    codec, reference = codecs(model_file, AS_UNIGRAM)

    def find_best_score(suffix: str) -> float:
        prefixes = [
            (n, reference.piece_to_id(suffix[:n])) for n in range(1, len(suffix) + 1)
        ]
        scores = [
            reference.get_score(token_id) + find_best_score(suffix[n:])
            for n, token_id in prefixes
            if token_id
        ]
        return max(scores, default=0.0)

    assert sum(
        map(reference.get_score, codec.encode(word).tolist())
    ) == find_best_score(f"▁{word}")


def test_encode_decode_round_trips_edge_case_rows(odd_docs, no_docs, model_file):
    decoded_df = decode_pieces(encode_pieces(odd_docs, model_file), model_file)
    assert rows_of(decoded_df, "*") == rows_of(
        odd_docs.fillna({"text": ""}), "doc_id", "text"
    )
    assert decode_pieces(encode_pieces(no_docs, model_file), model_file).collect() == []


def test_invalid_id_lists_decode_to_placeholders(spark, model_file):
    id_lists = [None, [1, 2], [0, None, 10**6], [3 + 0xFF]]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id long, ids array<long>", enumerate(id_lists)), model_file
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "⁇  ⁇  ⁇ ", "�"]


def test_sentencepiece_job_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, model_file
):
    reference = codecs(model_file, b"")[1]
    actual = jobs.sentence_piece_ids(spark, sample_dir).collect()
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in actual)
    expected = {
        doc_id: reference.encode(text or "") for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: row.ids for row in actual} == expected


@thorough_settings
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40)),
        max_size=8,
    ),
    st.integers(0, 300),
    st.integers(0, 300),
)
def test_grammar_round_trips_any_token_range(phrases, start, stop):
    ids = np.array(
        [
            token_id * 30_000
            for phrase, repeats in phrases
            for token_id in phrase * repeats
        ],
        "<u4",
    )
    restored = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert restored.expand().tolist() == ids.tolist()
    assert restored.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("table_bits", [8, 22])
def test_repeats_compress_to_nested_rules_despite_hash_collisions(
    monkeypatch, table_bits
):
    monkeypatch.setattr(grammar, "_MAX_TABLE_BITS", table_bits)
    ids = np.tile(np.random.default_rng(1).integers(0, 5000, 600), 64).astype("<u4")
    compressed = Grammar.compress(ids)
    assert np.array_equal(compressed.expand(), ids)
    assert len(compressed.symbols) < 64 and compressed.lengths.max() >= 600


def test_token_files_round_trip_edge_case_rows(
    spark, odd_docs, tokenizer_file, library_ids, tmp_path
):
    write_token_files(odd_docs, str(tmp_path), tokenizer_file, 2, shard_tokens=900)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        row.doc_id for row in actual[3:]
    )
    expected = [(row[0], (*library_ids(row[1]), 2)) for row in make_edge_case_rows()]
    assert Counter((row.doc_id, ids_of(row.ids)) for row in actual) == Counter(expected)

    stream = list(chain.from_iterable(ids_of(row.ids) for row in actual))
    for start, stop in [(5, 2000), (50_000, 50_003), (len(stream) - 1, 10**9), (9, 9)]:
        chunks = read_token_range(spark, str(tmp_path), start, stop).collect()
        assert [
            token_id for _, ids in sorted(chunks) for token_id in ids_of(ids)
        ] == stream[start:stop]


def test_token_files_handle_empty_input(spark, no_docs, tokenizer_file, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_file, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 5).collect() == []


def test_token_index_job_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, library_ids
):
    expected, start = set(), 0
    for doc_id, text in sample_texts.items():
        ids = (*library_ids(text), 2)
        expected.add(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert rows_of(jobs.token_stream_index(spark, sample_dir), "*") == dict.fromkeys(
        expected, 1
    )

"""Predefined corpus jobs over a directory with ``documents``, ``labels`` and ``pages`` tables.

Each job applies one operator to a full table and reports per document, replacing large outputs
with checksums so that runs are cheap to compare. Tokenizer files are looked up in
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tagtide.llm.exact_dedup import find_exact_duplicates
from tagtide.llm.html_text import extract_main_text
from tagtide.llm.packing import pack_pieces, tokenize_into_pieces
from tagtide.llm.quality_classifier import score_quality
from tagtide.llm.quality_rules import QualityRules
from tagtide.llm.secret_scan import BASE_KINDS, find_secrets
from tagtide.llm.sentence_pieces import encode_pieces
from tagtide.llm.simhash import find_near_duplicates
from tagtide.llm.token_files import read_token_files, write_token_files
from tagtide.llm.toxicity import fit_toxicity
from tagtide.runtime import new_shared_path, spread
from tagtide.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
DEDUP_KEEP_POLICY = "largest"
SEQUENCE_TOKENS = 4096
PACKED_END_ID = 1
STREAM_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB query equivalent to exact_copy_groups.
EXACT_COPY_GROUPS_SQL = """
WITH normalised AS (
  SELECT doc_id,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS content
  FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source thresholds."""
    return (
        QualityRules()
        .judge(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            array_join("broken_rules", ",").alias("broken_rules"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path.

    Labels of ``held_out`` documents are excluded from training so they can be used for evaluation.
    """
    labels = _read_training_labels(spark, data_dir)
    scores = score_quality(
        _read_documents(spark, data_dir), labels, col("source"), col("lang")
    )
    return scores.select(
        "doc_id",
        _is_held_out(),
        "score",
        "kept",
        "text_score",
        "host_prior",
        "site_prior",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after best-fit packing into training sequences."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir), tokenizer, PACKED_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(_read_documents(spark, data_dir), model_file, verify=True)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest for base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(entries, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), DEDUP_KEEP_POLICY
    ).drop("row_key")


def token_stream_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files and read them back to list their documents."""
    out_dir = out_dir or new_shared_path(spark, "tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), out_dir, tokenizer, STREAM_END_ID
    )
    return (
        read_token_files(spark, out_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of ``held_out`` documents are not used."""
    _, scores = fit_toxicity(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )
    return scores.select("doc_id", _is_held_out(), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(spread(read_table(spark, data_dir, "pages")))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file on the machine that submits the job."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    """Flag a deterministic 20% of documents as the holdout set."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())

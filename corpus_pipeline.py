"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Each result is written to Parquet and read back, so losing an executor only reruns a few tasks of
one stage. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tagtide.llm import jobs
from tagtide.llm.exact_dedup import drop_exact_duplicates
from tagtide.llm.packing import pack_pieces, tokenize_into_pieces
from tagtide.llm.quality_rules import QualityRules
from tagtide.llm.secret_scan import redact_secrets
from tagtide.llm.simhash import drop_near_duplicates
from tagtide.runtime import new_shared_path, save, spread
from tagtide.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A null language or source forms its own group. Duplicate rows are all kept or all dropped.
    """
    return QualityRules().filter(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Null and empty texts are treated as equal. Identical rows collapse to one; null ids rank last.
    """
    return drop_exact_duplicates(docs, jobs.DEDUP_KEEP_POLICY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    Texts without words form one cluster. Identical rows collapse to one; null ids rank last.
    """
    return drop_near_duplicates(
        spread(docs), jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Rows with no secrets or no text are unchanged."""
    return redact_secrets(spread(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ``ids`` and pack them into training sequences.

    Null or empty text yields one piece containing the end token id. Duplicate rows and rows with
    null ids are also packed.
    """
    tokenizer = jobs.tokenizer_path(jobs.WORD_TOKENIZER)
    pieces = tokenize_into_pieces(
        spread(docs), tokenizer, jobs.PACKED_END_ID, jobs.SEQUENCE_TOKENS
    )
    packed = pack_pieces(pieces, jobs.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, saving each under ``out_dir``."""
    out_dir = out_dir or new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs

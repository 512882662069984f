"""The corpus operators over whole tables of a folder, with production settings.

Each function takes a session and a folder holding ``documents.parquet`` and,
where it needs them, ``pages.parquet`` or ``benchmark.parquet``. Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import alignment, decontamination, language, near_duplicates, packed_ids, quality, secrets, sentencepieces, token_counts, warc
from starling.session import scratch_root
from starling.sources.tables import read_given

PIECES = "piece_bpe_32k.model"
BYTE_PAIRS = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and near-duplicate component."""
    return near_duplicates.near_duplicates(read_given(spark, folder, "documents")).drop("component")


def longest_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of each document."""
    return token_counts.count_tokens(read_given(spark, folder, "documents"), vocabulary(PIECES))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled ones."""
    docs = read_given(spark, folder, "documents").withColumn("held_out", language.in_fold("doc_id", 0))
    model = language.learn(docs.where("not held_out"), vocabulary(PIECES))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model, vocabulary(PIECES))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a trip through WARC archives, from its record's last chunk."""
    files = warc.write_archives(read_given(spark, folder, "pages"), scratch_root(spark, "warc"))
    last = warc.read_archives(files).where("is_last")
    return last.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = sentencepieces.encode_and_decode(read_given(spark, folder, "documents").select("doc_id", "text"), vocabulary(PIECES))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in the packed token files."""
    docs = read_given(spark, folder, "documents")
    files = packed_ids.write_token_files(docs, vocabulary(BYTE_PAIRS), scratch_root(spark, "token-ids"), END_OF_DOCUMENT)
    return packed_ids.read_token_files(files).withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the rules and its group keep it."""
    judged = quality.judge(read_given(spark, folder, "documents").select("doc_id", "lang", "source", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each confirmed secret stands in its document."""
    return secrets.find_secrets(read_given(spark, folder, "documents"), vocabulary(PIECES)).drop("text_key")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, and the share of its words found."""
    docs = read_given(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_given(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document."""
    return alignment.alignment_report(read_given(spark, folder, "documents"), vocabulary(BYTE_PAIRS), vocabulary(PIECES))

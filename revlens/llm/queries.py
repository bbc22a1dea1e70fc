"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (bpe_codec, centroids, decontamination, embedding_dedup, html_text, line_dedup, personal_data, quality,
                         secret_scan, sentencepiece_codec, sharding, simhash, spelling)
from revlens.llm.spans import span_digest
from revlens.llm.tables import read
from revlens.session import new_work_path

MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of documents with nearly equal bytes."""
    return sharding.assign_shards(read(spark, tables_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough and free enough of insults to keep."""
    return quality.score_quality(read(spark, tables_dir, "documents"), reject_insults=True)


def tokenizer_model(spark: SparkSession, folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return sentencepiece_codec.read_model(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them again."""
    return sentencepiece_codec.encode(read(spark, tables_dir, "documents"), tokenizer_model(spark))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of one label that nearly coincide, as components with one vector kept of each."""
    return embedding_dedup.near_duplicate_vectors(read(spark, tables_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    return span_digest(personal_data.find_personal_data(read(spark, tables_dir, "documents")), personal_data.KINDS)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens, found with a new ledger."""
    ledger = secret_scan.Ledger(spark, new_work_path(spark, "secret-ledger"))
    found = secret_scan.scan(read(spark, tables_dir, "documents"), ledger)
    return span_digest(found, [r.kind for r in secret_scan.RULES])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item that they hold."""
    return decontamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints nearly coincide, as components."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text after runs of lines that repeat earlier ones are removed."""
    return line_dedup.remove_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "text", "removed_lines")


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many byte-level BPE ids every document has, with hashes of the ids and of the text decoded from them."""
    vocabulary = sentencepiece_codec.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)).decode("utf-8")
    encoded = bpe_codec.encode(read(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = bpe_codec.decode(encoded, vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long words of the documents, some with a letter lost, and the frequent words that they are variants of."""
    return spelling.spelling_variants(read(spark, tables_dir, "documents"), slip=31)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster after ten rounds of k-means in exact integers."""
    return centroids.cluster_vectors(read(spark, tables_dir, "embeddings"))

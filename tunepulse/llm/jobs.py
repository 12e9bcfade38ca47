"""The training-data operators applied to the landed tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.llm import (byte_bpe, embedding_dedup, exact_dedup, license_scan, packing, phrases, quality,
                           secret_scan, sharding, simhash, token_counts, url_filter, whitening)

#: Documents of this fold (CRC-32 of the key as text, modulo 4) never train a classifier.
HELD_OUT_FOLD = 2
#: Least score at which a document counts as good.
GOOD = 0.7

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT_FOLD


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_ranks() -> dict[bytes, int]:
    with open(_tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return byte_bpe.read_ranks(lines.readlines())


def quality_score(spark: SparkSession, folder: str) -> Column:
    """The quality of a ``text`` column, by a model that has not seen the held-out fold."""
    labels = _table(spark, folder, "labels").where(~_held_out())
    return quality.probability(F.col("text"), quality.train(_table(spark, folder, "documents"), labels))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fold, the probability of good quality, and the decision."""
    return (_table(spark, folder, "documents")
            .select("doc_id", _held_out().alias("held_out"), quality_score(spark, folder).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: pre-tokens and tokens of its most probable unigram segmentation."""
    return token_counts.token_counts(_table(spark, folder, "documents"),
                                     token_counts.rank_scores(_byte_ranks()))


def packed_documents(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Per piece of a document: its place in the training sequences of 2048 tokens."""
    docs = _table(spark, folder, "documents") if docs is None else docs
    return packing.packed(docs, _tokenizer_file("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number and digest of its byte-level BPE ids, and of their decoding."""
    return byte_bpe.encoded(_table(spark, folder, "documents"), _byte_ranks())


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the longest url rule that fits, and its verdict."""
    return url_filter.judged(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: links at a cosine of 0.9 or more, and its component."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: license phrases and notices."""
    return license_scan.scanned(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard of eight with nearly equal bytes, and its slot there."""
    return (sharding.sharded(_table(spark, folder, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the row that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and each of its eight strongest components: the coordinate at unit variance."""
    return (whitening.whitened(_table(spark, folder, "embeddings"))
            .withColumn("deviation", F.expr("try_cast(deviation AS bigint)")))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the 2000 phrases of two to five words that attract each other most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and places of known and suspected secrets."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.scanned(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        secret_scan.digest(F.col("base")).alias("base_sha256"), "spans")

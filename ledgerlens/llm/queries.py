"""The corpus operators over one folder of tables, each with its production parameters.

Every function takes (spark, folder) and reads ``documents``, ``pages``, ``benchmark``,
``labels`` or ``embeddings`` from it as Parquet, whole.
"""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import packing, shards, token_store
from ledgerlens.llm.chosen_paths import link_similar
from ledgerlens.llm.decontaminate import find_contamination
from ledgerlens.llm.neighbours import nearest
from ledgerlens.llm.pseudonyms import pseudonymise
from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.tokens import read_tokenizer
from ledgerlens.llm.toxicity import score_toxicity
from ledgerlens.llm.url_filter import Rule, judge_urls
from ledgerlens.llm.whitening import whiten
from ledgerlens.session import run_folder

URL_RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
             Rule("com/fr/", "allow"), Rule("com/de/", "block"))
QUALITY_CUT, TOXICITY_CUT = 0.3, 0.7
SHARDS = 24
SEQUENCE_TOKENS, PACKING_END_ID = 2048, 0
STORE_END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names, on the machine that starts the job."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def pseudonym_key() -> str:
    """The secret in PSEUDONYM_KEY. Without one a key is drawn, and values stay linked within this run alone."""
    if "PSEUDONYM_KEY" not in os.environ:
        logging.getLogger(__name__).warning("PSEUDONYM_KEY is not set: pseudonyms of this run match those of no other")
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def fold(parts: int) -> Column:
    """Remainder of the CRC-32 of doc_id's digits; keeps rows apart for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _scored(spark: SparkSession, folder: str, scorer, label: str, parts: int, held: int, cut: float) -> DataFrame:
    teaching = _table(spark, folder, "labels").select("doc_id", label).filter(fold(parts) != held)
    return scorer(_table(spark, folder, "documents"), teaching, label_col=label).select(
        "doc_id", (fold(parts) == held).alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with host, path, deciding rule and verdict."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id it is linked with."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality; a fifth of the labels is never learned from."""
    return _scored(spark, folder, score_quality, "quality", 5, 0, QUALITY_CUT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; a third of the labels is never learned from."""
    return _scored(spark, folder, score_toxicity, "toxic", 3, 1, TOXICITY_CUT)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot after shuffling, and its shard if there were one more."""
    path = run_folder(spark, "shards")
    schema = shards.write_shards(_table(spark, folder, "documents"), path, SHARDS)
    text = F.coalesce("text", F.lit(""))
    return shards.read_shards(spark, path, schema).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        shards.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in a token store that is written and read back."""
    path = run_folder(spark, "tokens")
    token_store.write_store(_table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), STORE_END_ID)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in passages of benchmark items, and which items they are."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values were."""
    return pseudonymise(_table(spark, folder, "documents"), pseudonym_key(), count_col="n_replaced")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), PACKING_END_ID,
                                  SEQUENCE_TOKENS, content=F.crc32("ids")).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), F.col("content").alias("ids_crc32"), "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first four whitened components, and how well the components describe all vectors."""
    rows = whiten(_table(spark, folder, "embeddings"))
    return rows.select("vec_id", "component", "n", F.col("deviation").cast("long").alias("deviation"), "whitened", "explained",
                       "identity_error")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's set of three-word shingles and the smallest doc_id it is linked with, at 85% similarity."""
    return link_similar(_table(spark, folder, "documents"), shingle_words=3, percent=85)

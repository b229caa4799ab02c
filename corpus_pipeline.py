"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages of ``STAGES`` in order. Each takes (spark, docs, folder),
works on all documents that the stage before it kept, and its result is written as
Parquet and read again as the next one's input, so a lost executor repeats one stage
at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import queries as Q
from ledgerlens.llm.decontaminate import find_contamination
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.pseudonyms import pseudonymise
from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import materialize, run_folder


# Words whose token ids a packing task remembers: fewer than alone, as earlier stages' workers hold memory too.
KEPT_WORDS = 400_000


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows apart, and its name: ids can be missing or repeated.

    Rows of files are named by file and place, which stay the same however often they are read.
    Other rows are numbered and stored.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    try:
        file = F.hex(F.xxhash64("_metadata.file_path"))
        return docs.select("*", F.concat_ws("-", file, "_metadata.row_index").alias(key)), key
    except AnalysisException:
        path = run_folder(docs.sparkSession, "keyed")
        docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
        return docs.sparkSession.read.parquet(path), key


def _without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` but those named in ``dropped``; texts aren't shuffled unless very many are dropped."""
    dropped = materialize(dropped.select(key))
    return rows.join(broadcast_if_small(dropped, dropped.count()), key, "left_anti").drop(key)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, taught by the folder's labels, doesn't reject."""
    rows, key = _keyed(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").filter(Q.fold(5) != 0)
    scores = score_quality(rows, labels.join(rows.select("doc_id", key), "doc_id"), id_col=key)
    return _without(rows, scores.filter(F.col("score") < Q.QUALITY_CUT), key)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one without an id only if none has one."""
    rows, key = _keyed(docs)
    groups = materialize(near_duplicates(rows, id_col=key, shingle_words=3).join(rows.select("doc_id", key), key))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    return _without(rows, groups.join(kept, key, "left_anti"), key)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of ten words with a benchmark item."""
    rows, key = _keyed(docs)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(rows, find_contamination(rows, benchmark, id_col=key).filter("n_hit > 0"), key)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; ``n_chars`` follows the text."""
    return pseudonymise(docs, Q.pseudonym_key()).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, seated in training sequences."""
    packed = pack_documents(docs, Q.tokenizer("byte_bpe_50k.json"), Q.PACKING_END_ID, Q.SEQUENCE_TOKENS, kept_words=KEPT_WORDS)
    return packed.withColumnRenamed("content", "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs

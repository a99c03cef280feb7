"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder of tables). All but the last return
documents: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.language import UNKNOWN, identify_languages
from logweave.llm.mixing import mix_sources
from logweave.llm.near_duplicates import near_duplicate_groups
from logweave.llm.packing import pack_documents
from logweave.llm.quality import score_quality
from logweave.session import new_output_dir, prepare
from logweave.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter in them, whatever their language; texts without one go."""
    return identify_languages(docs, F.lit(True), keep=COLUMNS).where(F.col("lang_pred") != UNKNOWN).select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality classifier."""
    scored = score_quality(docs, read_table(spark, folder, "labels"), F.lit(True), keep=COLUMNS)
    return scored.where("predicted = 1").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id.

    Different texts under one doc_id, or without any, are documents of their own.
    """
    groups = near_duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    kept = docs.join(groups, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(*COLUMNS)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The parts of documents that a weighted mix of their sources takes, repeats included."""
    mix = mix_sources(docs, block_words=1024, shard_blocks=256, texts=True, carry=("lang",))
    return mix.where("epoch is not null and words > 0").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every token of the mix in sequences of 2048, as pieces with their ids."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents; each writes Parquet to the shared folder for the next."""
    docs = read_table(prepare(spark), folder, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

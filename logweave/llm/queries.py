"""Ready-to-run corpus jobs, each taking a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.html_text import extract_text
from logweave.llm.language import identify_languages
from logweave.llm.lexical_search import search_documents
from logweave.llm.merkle import compare_edits
from logweave.llm.mixing import mix_sources, words_taken
from logweave.llm.near_duplicates import near_duplicate_groups
from logweave.llm.neighbours import search_neighbours
from logweave.llm.packing import pack_documents
from logweave.llm.quality import score_quality
from logweave.llm.sharding import shard_documents
from logweave.llm.suffix_tree import score_texts
from logweave.llm.url_filter import judge_urls
from logweave.session import prepare
from logweave.sources.tables import read_table

# Which sites the URL filter lets through or turns away, whatever its model says.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, for a session with the settings that the operators need."""
    return read_table(prepare(spark), folder, name)


def id_remainder(divisor: int) -> Column:
    """The remainder of a CRC of doc_id, which deals documents into fixed folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every document, packed into sequences of 2048."""
    return pack_documents(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return words_taken(mix_sources(table(spark, folder, "documents")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_edits(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards of near equal bytes, with words and rows in balance."""
    return shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = id_remainder(4) == 2
    found = identify_languages(table(spark, folder, "documents"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return search_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL passes, by site rules and a character model."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that nearly repeat each other."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    held_out = id_remainder(5) == 0
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where a benchmark has leaked."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds each document, learned from six sevenths of them."""
    held_out = id_remainder(7) == 2
    scored = score_texts(table(spark, folder, "documents"), learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

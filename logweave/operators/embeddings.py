"""Vector embeddings of stations learned from the lists they appear in.

Random indexing: every token has a fixed pseudorandom signature of plus and
minus ones, a list's context is the sum of its tokens' signatures, and a
token's vector is the sum of the contexts of all lists that hold it. Tokens
that are listed together, or with the same others, so get nearby vectors. This
projects the rows of the co-occurrence matrix to few dimensions without ever
building it, in one aggregation, and no task or driver holds the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.tokens import distinct_tokens

# One for each bit of a token's 64-bit hash, which is its signature.
DIMENSIONS = 64


def station_embeddings(log: DataFrame) -> DataFrame:
    """(trace_id, embedding array<double>) for every token of a list with two or more distinct tokens.

    Embeddings have length one, so their dot product is their cosine
    similarity. A list counts as often as it is stored, and long and short
    lists weigh the same.
    """
    lists = log.select(distinct_tokens(F.col("trace_ids")).alias("tokens")).where(F.size("tokens") >= 2)
    lists = lists.groupBy("tokens").agg(F.count(F.lit(1)).alias("n"))
    hashes = lists.select("tokens", "n", F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes"))
    places = F.sequence(F.lit(0), F.lit(DIMENSIONS - 1))
    ones = F.transform(places, lambda d: F.aggregate("hashes", F.lit(0), lambda s, h: s + F.getbit(h, d)))
    contexts = hashes.select("tokens", "n", F.transform(ones, lambda k: 2 * k - F.size("hashes")).alias("context"))
    contexts = contexts.withColumn("weight", F.col("n") / F.greatest(_length("context"), F.lit(1.0)))
    rows = contexts.select(F.explode("tokens").alias("trace_id"), "context", "weight")
    sums = rows.groupBy("trace_id").agg(
        F.array(*[F.sum(F.col("context")[d] * F.col("weight")) for d in range(DIMENSIONS)]).alias("sums")
    )
    sums = sums.withColumn("length", _length("sums"))
    return sums.select(
        "trace_id", F.transform("sums", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0)).alias("embedding")
    )


def _length(vector: str):
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))

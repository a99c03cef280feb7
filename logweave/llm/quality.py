"""Document quality from random-indexing word vectors and a small network."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.arrow_text import SPACE_BYTES, span_hashes, text_slices, with_text_columns, word_starts
from logweave.llm.network import TwoLayerNetwork

# A multiple of 8: a word's index vector is made of so many bits of its hash.
DIMENSIONS = 48
# Words on either side that shape a word's vector.
REACH = 2

# Bytes of text read at once, words looked at together, distinct words that a task
# counts before it passes them on, and common words that are added up in one task.
READ_BYTES, PLACES, TASK_WORDS, PART_WORDS = 2_000_000, 200_000, 500_000, 4096

# A word is common if it is used at least once in so many bytes of the corpus. Of any
# corpus, however large, fewer words than this can be common.
COMMON_BYTES = 500_000

# Runs of letters and digits are words, and so are runs of other signs.
_CLASSES = np.full(256, 2, np.uint8)
_CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASSES[list(SPACE_BYTES)] = 0


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash, and each document's first word among them."""
    starts, ends = word_starts(_CLASSES[data], offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def index_vectors(words: np.ndarray) -> np.ndarray:
    """One fixed random vector of 1 and -1 per word, made of the bits of its hash."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8)[:, : DIMENSIONS // 8], axis=1)
    return bits.view(np.int8) * np.int8(2) - np.int8(1)


def add_contexts(words: np.ndarray, first: np.ndarray, row: np.ndarray, sums: np.ndarray) -> None:
    """Add the index vectors of all words near each word to its ``row`` of ``sums``; a negative row is left out."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for begin in range(0, len(words), PLACES):
        end = min(begin + PLACES, len(words))
        at = begin + np.flatnonzero(row[begin:end] >= 0)
        if not len(at):
            continue
        low, high = max(0, begin - REACH), min(len(words), end + REACH)
        vectors, near = index_vectors(words[low:high]), np.zeros((high - low, DIMENSIONS), np.int8)
        for gap in range(1, REACH + 1):
            near[gap:] += vectors[:-gap]
            near[:-gap] += vectors[gap:]
            apart = np.flatnonzero(doc[low + gap : high] != doc[low : high - gap])  # words of two documents
            near[apart + gap] -= vectors[apart]
            near[apart] -= vectors[apart + gap]
        at = at[np.argsort(row[at], kind="stable")]
        own = row[at]
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        sums[own[starts]] += np.add.reduceat(near[at - low], starts, axis=0, dtype=np.int32)


def places_among(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted array ``known``, or -1."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, -1)


def common_words(docs: DataFrame) -> np.ndarray:
    """The hashes of all words that are common in ``docs``, in order."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, uses = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, "text", READ_BYTES):
                found, n = np.unique(word_hashes(data, offsets)[0], return_counts=True)
                both, row = np.unique(np.concatenate([known, found]), return_inverse=True)
                known, uses = both, np.bincount(row, np.concatenate([uses, n]), len(both)).astype(np.int64)
                if len(known) > TASK_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(uses)], ["word", "uses"])
                    known, uses = known[:0], uses[:0]
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(uses)], ["word", "uses"])

    counted = docs.select("text").mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    found = counted.where(F.col("uses") >= max(2, size // COMMON_BYTES)).select("word").toArrow()
    return np.sort(found.column("word").to_numpy().view(np.uint64))


def learn_vectors(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(words, vectors) over all ``docs``, for every word that is common in them, in order of the words' hashes.

    A word's vector is the sum of the index vectors of all words seen nearby, to
    the nearest 127th of its largest element. Any other word gets its vector from
    its neighbours in the document that is being scored, and needs no place here.
    So the table has a bound that doesn't depend on the corpus.
    """
    known = common_words(docs)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(shared.value), DIMENSIONS), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, "text", READ_BYTES):
                words, first = word_hashes(data, offsets)
                add_contexts(words, first, places_among(words, shared.value), sums)
        for part in range(0, len(sums), PART_WORDS):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sums[part : part + PART_WORDS].tobytes()], pa.binary())], ["part", "sums"])

    def finish(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.int64) for part in table.column("sums")).reshape(-1, DIMENSIONS)
        vectors = np.rint(total * (127 / np.maximum(np.abs(total).max(axis=1, keepdims=True), 1))).astype(np.int8)
        return pa.table({"part": table.column("part")[:1], "vectors": pa.array([vectors.tobytes()], pa.binary())})

    found = docs.select("text").mapInArrow(add, "part int, sums binary").groupBy("part").applyInArrow(finish, "part int, vectors binary").toArrow()
    vectors = b"".join(v.as_py() for v in found.sort_by("part").column("vectors"))
    return known, np.frombuffer(vectors, np.int8).reshape(-1, DIMENSIONS)


def slice_vectors(words: np.ndarray, first: np.ndarray, learned: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(vectors of length one, each word's place among them) for the words of some documents."""
    known, vectors = learned
    own, place = np.unique(words, return_inverse=True)
    at = places_among(own, known)
    sums = np.zeros((len(own), DIMENSIONS), np.int32)
    sums[at >= 0] = vectors[at[at >= 0]]
    add_contexts(words, first, np.where(at[place] < 0, place, -1), sums)
    out = sums.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9), place


def pooled(words: np.ndarray, first: np.ndarray, learned: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per document: the mean word vector, its length, how often a word comes again at once or after one other, and log of the words."""
    n = len(first) - 1
    out = np.zeros((n, DIMENSIONS + 4), np.float32)
    vectors, place = slice_vectors(words, first, learned)
    for d in range(n):
        own = place[first[d] : first[d + 1]]
        if len(own):
            total = np.zeros(DIMENSIONS)
            for i in range(0, len(own), 50_000):
                total += vectors[own[i : i + 50_000]].sum(axis=0)
            out[d, :DIMENSIONS] = total / len(own)
            out[d, DIMENSIONS] = np.linalg.norm(out[d, :DIMENSIONS])
            out[d, DIMENSIONS + 1] = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
            out[d, DIMENSIONS + 2] = (own[2:] == own[:-2]).mean() if len(own) > 2 else 0
            out[d, DIMENSIONS + 3] = np.log1p(len(own))
    return out


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, keep: Sequence[str] = ("doc_id",), sample: int = 6000, passing: float = 0.3) -> DataFrame:
    """score and predicted, beside the columns ``keep``, for each of ``docs`` (doc_id, text).

    Quality is what ``labels`` (doc_id, quality) mark as 1 rather than 0.

    Word vectors are learned from all of ``docs``, and the network from at most
    ``sample`` labelled rows where ``learn``, a condition on doc_id, holds.
    ``score`` is the calibrated probability of quality 1, and ``predicted`` is 1
    from ``passing`` on.

    Null and empty texts are scored as texts of no words. If only one label, or
    none, is there to learn from, every score is that label, or else 1.
    Repeated rows are scored each; other columns are ignored.
    """
    marked = labels.where(learn & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    learned = docs.sparkSession.sparkContext.broadcast(learn_vectors(docs))

    def inputs(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        return [[x.tobytes() for x in pooled(*word_hashes(data, offsets), learned.value)]]

    rows = with_text_columns(known.withColumn("quality", F.col("quality").cast("int")), ("doc_id", "quality"), "inputs binary", inputs, READ_BYTES).collect()
    rows = sorted((r.doc_id, r.quality, bytes(r.inputs)) for r in rows)
    seen = {q for _, q, _ in rows}
    network = None
    if len(seen) == 2:
        x = np.frombuffer(b"".join(r[2] for r in rows), np.float32).reshape(len(rows), -1)
        network = TwoLayerNetwork(x.shape[1], 32, 2)
        network.fit(x, np.array([q for _, q, _ in rows]))
    only = float(max(seen, default=1))

    def score(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        if network is None:
            scores = np.full(len(rows), only)
        else:
            scores = network.probabilities(pooled(*word_hashes(data, offsets), learned.value))[:, 1]
        return [scores, (scores >= passing).astype(np.int32)]

    return with_text_columns(docs, keep, "score double, predicted int", score, READ_BYTES)

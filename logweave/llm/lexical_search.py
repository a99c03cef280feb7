"""Ranked lexical search: each query's best documents by term rarity, frequency and length.

Documents are read twice. The first reading counts what the ranking needs from
the whole corpus: documents, terms, and the documents that hold each query term.
The second scores in the task that reads the documents, many of them at a time:
a bitmap per term says which documents hold it, and the bitmaps of a query's terms
group the documents by the *mask* of terms they hold. Masks are taken by the
highest score that any document with them could reach, until no mask left can
change the query's best. Only each task's best rows are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.arrow_text import lower_ascii, span_hashes, text_slices, word_starts

# Query text searched for in one pair of readings; more queries take more of them.
QUERY_BYTES = 8_000_000

# Documents grouped by mask at once, bits of masks held at once, and documents scored at once from the best masks.
GROUPED, MASK_BITS, SCORED = 20_000, 50_000_000, 256

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_IS_TERM = np.zeros(256, np.uint8)
_IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, A to Z in lower case, and each document's first term among them."""
    starts, ends = word_starts(_IS_TERM[data], offsets)
    return span_hashes(lower_ascii(data), starts, ends), np.searchsorted(starts, offsets)


def known_terms(found: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are in the sorted ``vocabulary``, and their places in it."""
    place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[place] == found)
    return at, place[at]


class Query:
    """One query: its distinct terms as places in the vocabulary, and how often it repeats each."""

    def __init__(self, item: int, places: list[int]):
        counted = sorted(Counter(places).items())
        self.item = item
        self.places = np.array([p for p, _ in counted], np.int64)
        self.times = np.array([n for _, n in counted], np.int64)


def query_blocks(items: DataFrame) -> Iterator[tuple[np.ndarray, list[Query]]]:
    """(vocabulary, queries) for as many queries at a time as :data:`QUERY_BYTES` holds."""

    def block(rows: list[tuple]) -> tuple[np.ndarray, list[Query]]:
        texts = [text.encode() for _, text in rows]
        offsets = np.cumsum([0, *map(len, texts)])
        found, first = terms(np.frombuffer(b"".join(texts), np.uint8), offsets)
        vocabulary, place = np.unique(found, return_inverse=True)
        return vocabulary, [Query(item, place[a:b].tolist()) for (item, _), a, b in zip(rows, first[:-1], first[1:]) if b > a]

    rows, size = [], 0
    for row in items.select("item_id", "text").where("text != ''").toLocalIterator():
        rows.append((row.item_id, row.text))
        size += len(row.text)
        if size > QUERY_BYTES:
            yield block(rows)
            rows, size = [], 0
    if rows:
        yield block(rows)


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and the documents that hold each term of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(shared.value), np.int64)
        documents = length = 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, "text"):
                found, first = terms(data, offsets)
                documents += int((np.diff(first) > 0).sum())
                length += len(found)
                at, place = known_terms(found, shared.value)
                doc = np.searchsorted(first, at, side="right") - 1
                pairs = np.unique(doc * len(holders) + place)
                holders += np.bincount(pairs % len(holders), minlength=len(holders))
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, [-2, -1])), pa.array(np.append(holders[held], [documents, length]))], ["term", "n"]
        )

    totals = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r.term: r.n for r in totals}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(t, 0) for t in range(len(vocabulary))], np.int64)


class Documents:
    """The query terms of some documents, by term: who holds it and how often."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, vocabulary: int, documents: int, length: int):
        self.ids = ids
        # In Python's integers: in a vast corpus the product outgrows 64 bits.
        self.norm = np.array([8 * (25 + 75 * n * documents // length) for n in lengths.tolist()], np.int64)
        pairs, self.times = np.unique(term * len(ids) + doc, return_counts=True)
        term, self.doc = np.divmod(pairs, len(ids))
        self.first = np.searchsorted(term, np.arange(vocabulary + 1))

    def best(self, query: Query, weights: np.ndarray, k: int, before: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best (-score, doc_id) among ``before`` and these documents."""
        step = max(64, MASK_BITS // len(query.places))
        for begin in range(0, len(self.ids), step):
            postings, worth = [], []
            for term, times in zip(query.places, query.times):
                a, b = self.first[term], self.first[term + 1]
                a, b = a + np.searchsorted(self.doc[a:b], [begin, begin + step])
                if a < b:
                    postings.append((self.doc[a:b], self.times[a:b]))
                    worth.append(int(times * weights[term]))
            if postings:
                before = self.best_of(postings, worth, begin, min(step, len(self.ids) - begin), k, before)
        return before

    def best_of(self, postings: list, worth: list[int], begin: int, size: int, k: int, before: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """:meth:`best` over ``size`` documents from ``begin`` on, given each term's holders and its weight."""
        held = np.zeros((len(postings), size), bool)
        for row, (holders, _) in zip(held, postings):
            row[holders - begin] = True
        bits = np.packbits(held, axis=0)
        docs = np.flatnonzero(bits.any(axis=0))
        masks = np.ascontiguousarray(bits[:, docs].T)
        kinds, kind = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_inverse=True)
        docs += begin
        # No document scores higher for a term than the most frequent use in the shortest text would.
        least = int(self.norm[docs].min())
        highest = np.array([w * (10**9 * int(n.max()) // (1000 * int(n.max()) + least)) for w, (_, n) in zip(worth, postings)])
        bound = np.unpackbits(kinds.view(np.uint8).reshape(len(kinds), -1), axis=1)[:, : len(worth)].astype(np.int64) @ highest
        order = np.argsort(-bound[kind], kind="stable")
        for i in range(0, len(order), SCORED):
            if len(before) == k and bound[kind[order[i]]] < -before[-1][0]:
                break
            chosen = np.sort(docs[order[i : i + SCORED]])
            scores = np.zeros(len(chosen), np.int64)
            for w, (holders, times) in zip(worth, postings):
                at = np.minimum(np.searchsorted(holders, chosen), len(holders) - 1)
                here = np.flatnonzero(holders[at] == chosen)
                n = times[at[here]]
                scores[here] += w * (10**9 * n // (1000 * n + self.norm[chosen[here]]))
            good = scores > 0
            before = sorted([*before, *zip((-scores[good]).tolist(), self.ids[chosen[good]].tolist())])[:k]
        return before


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text), as item_id, rank, doc_id, score.

    With N documents that have terms, L terms in all of them, n in this one, df
    documents holding a term and tf its occurrences here, a document scores
    ``w * (10**9 * tf // (1000 * tf + 8 * m))`` for each term of the query, repeats
    included, where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
    ``m = 25 + 75 * n * N // L``. Equal scores rank by doc_id, and scores of 0 don't.

    Null texts have no terms and are neither found nor searched for, nor are rows
    without a doc_id found. Repeated documents are found each. Repeated items
    are searched for once; different texts under one item_id share its ranks. An empty table on either side gives no rows; other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for vocabulary, queries in query_blocks(items.dropDuplicates(["item_id", "text"])):
        if not queries:
            continue
        documents, length, holders = corpus_counts(docs, vocabulary)
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, queries, weights, documents, length))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, queries, weights, documents, length = shared.value
            best: list[list[tuple[int, int]]] = [[] for _ in queries]
            waiting, held = [], 0

            def take() -> None:
                ids, lengths, doc, term = map(np.concatenate, zip(*waiting))
                these = Documents(ids, lengths, doc, term, len(vocabulary), documents, length)
                for i, query in enumerate(queries):
                    best[i] = these.best(query, weights, k, best[i])

            for batch in batches:
                for row, end, data, offsets in text_slices(batch, "text"):
                    found, first = terms(data, offsets)
                    at, place = known_terms(found, vocabulary)
                    doc = np.searchsorted(first, at, side="right") - 1
                    waiting.append((batch.column(0)[row:end].to_numpy(zero_copy_only=False), np.diff(first), doc + held, place))
                    held += end - row
                    if held >= GROUPED:
                        take()
                        waiting, held = [], 0
            if waiting:
                take()
            rows = [(q.item, doc, -score) for q, own in zip(queries, best) for score, doc in own]
            columns = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

        found = found.unionByName(docs.where("doc_id is not null").mapInArrow(search, "item_id long, doc_id long, score long"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

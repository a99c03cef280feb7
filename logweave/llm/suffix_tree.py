"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts: runs of up to ``depth`` words. A context is kept if
its next words differ enough from those after the same context without its first
word, and a word is predicted by the longest kept context that ends before it.

The tree grows with the corpus, so no task ever holds it. Documents are first cut
into *blocks* of a few megabytes, as numbered words. Then, for runs of one word, of
two words and so on, each block sends its distinct runs, packed by hash range, to the
tasks that add them up, and gets back the totals of its own runs alone. Only runs
whose context was seen more than once are looked at, and a last exchange adds up
what each context gained over the shorter one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.arrow_text import lower_ascii, mixed, text_slices, words
from logweave.session import FREE_SHUFFLES, settings, shared_dir

# Bytes of text to a partition of blocks, and words whose runs one task adds up.
PARTITION_BYTES, RANGE_WORDS = 24_000_000, 3_000_000

# Stands for the end of a text.
END = np.uint64(0x5EED)

# A context counts from so many uses on, and is kept if its predictions gained so many nats in all.
LEAST_USES, LEAST_GAIN = 2, 3.0
# Gains are added up as whole numbers, so that their order doesn't matter.
GAIN_UNIT = 1 / 128

# How many uses of a context weigh as much as the next shorter one, by the context's words.
WEIGHTS = (500.0, 10.0)


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences with equal bytes side by side, which Spark then compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_keys(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def packed_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers, mostly small, without signs and again with equal bytes side by side; the first byte says how many each has."""
    unsigned = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    size = np.min_scalar_type(unsigned.max(initial=0)).itemsize
    return bytes([size]) + unsigned.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T.tobytes()


def unpacked_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    unsigned = np.ascontiguousarray(planes.T).view(f"<u{data[0]}").ravel().astype(np.int64)
    return (unsigned >> 1) ^ -(unsigned & 1)


def dealt_by_block(rows: DataFrame, partitions: int) -> DataFrame:
    """``rows`` stored in partitions by block, so that later steps bring them together without moving them again."""
    shared_dir(rows.sparkSession)
    # A plan that may still change when it runs doesn't say how its result is dealt.
    with settings(rows.sparkSession, FREE_SHUFFLES | {"spark.sql.adaptive.enabled": "false"}):
        return rows.repartition(partitions, "block").checkpoint()


BLOCK = "block long, docs array<long>, learn array<boolean>, sizes array<long>, vocabulary binary, words binary, learned long, total long"


def word_blocks(docs: DataFrame, partitions: int) -> DataFrame:
    """``docs`` (doc_id, text, learn) as blocks of numbered words, dealt by block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, end, data, offsets in text_slices(batch, "text"):
                found, first = words(lower_ascii(data), offsets)
                found = np.insert(found, first[1:], END)
                sizes = np.diff(first) + 1
                vocabulary, place = np.unique(found, return_inverse=True)
                learn = batch.column(2)[row:end]
                learned = int(sizes[learn.to_numpy(zero_copy_only=False)].sum())
                values = [[block], [batch.column(0)[row:end].to_pylist()], [learn.to_pylist()], [sizes.tolist()], [packed_keys(vocabulary)]]
                values += [[pa.compress(place.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)], [learned], [len(found)]]
                types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], [c.split()[0] for c in BLOCK.split(", ")])
                block += 1

    return dealt_by_block(docs.mapInArrow(cut, BLOCK), partitions)


class Block:
    """One block's words, and the uses in the corpus of every run of one word, two words and so on that ends at each."""

    def __init__(self, row: dict, totals: dict[int, np.ndarray], longest: int):
        self.id, self.docs, self.sizes = row["block"], row["docs"], np.array(row["sizes"], np.int64)
        planes = np.frombuffer(pa.decompress(row["words"], 4 * row["total"], "zstd", asbytes=True), np.uint8).reshape(4, -1)
        self.word = unpacked_keys(row["vocabulary"])[np.ascontiguousarray(planes.T).view("<u4").ravel()]
        self.learn = np.repeat(np.array(row["learn"], bool), self.sizes)
        self.first = np.append(0, np.cumsum(self.sizes))[:-1]
        self.before = np.arange(len(self.word)) - np.repeat(self.first, self.sizes)  # words before each in its text
        # By length less one: the run that ends at each word, where runs with a known context end, and their uses.
        self.runs: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        self.uses: list[np.ndarray] = []
        for length in range(1, longest + 1):
            _, which = self.lengthen()
            self.uses.append(np.zeros(len(self.word), np.int64))
            if len(which):
                self.uses[-1][self.ends[-1]] = totals[length][which]

    def lengthen(self) -> tuple[np.ndarray, np.ndarray]:
        """(distinct runs one word longer than those so far, each end's place among them)."""
        if self.runs:
            known = (self.before >= len(self.runs)) & (np.roll(self.uses[-1], 1) >= LEAST_USES)
            self.ends.append(np.flatnonzero(known))
            # Single words are told apart by 64 bits, longer runs by 48, which take a third less to send.
            self.runs.append(mixed(np.roll(self.runs[-1], 1) * np.uint64(0x9E3779B97F4A7C15) + self.word) & ~np.uint64(0xFFFF))
        else:
            self.ends.append(np.arange(len(self.word)))
            self.runs.append(self.word)
        return np.unique(self.runs[-1][self.ends[-1]], return_inverse=True)

    def longer_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """(distinct runs one word longer than those so far, their uses in this block's texts to learn from)."""
        keys, which = self.lengthen()
        return keys, np.bincount(which[self.learn[self.ends[-1]]], minlength=len(keys)).astype(np.int64)

    def chances(self, tokens: int, types: int) -> list[np.ndarray]:
        """Each word's probability after contexts of no words, one word and so on, or after the longest known one."""
        out = [(self.uses[0] + 1) / (tokens + types + 1)]
        for length, weight in enumerate(WEIGHTS, 1):
            at, chance = self.ends[length], out[-1].copy()
            chance[at] = (self.uses[length][at] + weight * chance[at]) / (self.uses[length - 1][at - 1] + weight)
            out.append(chance)
        return out

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """(distinct contexts, the place among them of each one in use, shorter ones first)."""
        return np.unique(np.concatenate([run[at - 1] for run, at in zip(self.runs, self.ends[1:])]), return_inverse=True)

    def gains(self, tokens: int, types: int) -> tuple[np.ndarray, np.ndarray]:
        """(distinct contexts, how much better than the next shorter one each predicts this block's texts to learn from)."""
        keys, which = self.contexts()
        logs = [np.log(c) for c in self.chances(tokens, types)]
        gain = [np.rint((longer[at] - shorter[at]) * self.learn[at] / GAIN_UNIT) for shorter, longer, at in zip(logs, logs[1:], self.ends[1:])]
        return keys, np.bincount(which, np.concatenate(gain), len(keys)).astype(np.int64)

    def scores(self, tokens: int, types: int, gains: np.ndarray) -> pa.RecordBatch:
        """One row per document, by the contexts whose total ``gains`` are high enough."""
        chances = self.chances(tokens, types)
        kept = (gains * GAIN_UNIT >= LEAST_GAIN)[self.contexts()[1]]
        best, begin = chances[0].copy(), 0
        for chance, at in zip(chances[1:], self.ends[1:]):
            at, begin = at[kept[begin : begin + len(at)]], begin + len(at)
            best[at] = chance[at]
        sums = [np.add.reduceat(x, self.first) for x in ((self.uses[0] > 0).astype(np.int64), np.log10(chances[0]), np.log10(best))]
        columns = [self.sizes, sums[0], np.full(len(self.docs), tokens), *sums[1:]]
        return pa.RecordBatch.from_arrays([pa.array(self.docs, pa.int64()), *map(pa.array, columns)], [c.split()[0] for c in SCORES.split(", ")])


SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

TOTALS = "block long, length int, part int, totals binary, in_use long"


def read_blocks(blocks: DataFrame, totals: DataFrame | None, longest: int, read: Callable[[Block, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """``read`` of every block with the ``totals`` of its own runs, of up to ``longest`` words, and of its contexts' gains."""
    if totals is None:

        def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield read(Block(batch.slice(i, 1).to_pylist()[0], {}, 0), np.zeros(0))

        return blocks.mapInArrow(first, schema)

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        parts: dict[int, list[np.ndarray]] = {}
        for row in found.sort_by("part").to_pylist():
            parts.setdefault(row["length"], []).append(unpacked_numbers(row["totals"]))
        known = {length: np.concatenate(p) for length, p in parts.items()}
        return pa.Table.from_batches([read(Block(block.to_pylist()[0], known, longest), known.get(GAINS, np.zeros(0)))])

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(run, schema)


# Marks totals of gains among those of runs, which go by their length.
GAINS = 0


def added_up(sent: DataFrame, length: int, partitions: int) -> DataFrame:
    """For each row of packed keys, their totals over all rows; ``in_use`` adds up to the distinct keys that have any."""

    def add(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [unpacked_keys(r["keys"]) for r in rows]
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, np.concatenate([unpacked_numbers(r["numbers"]) for r in rows]), len(distinct)).astype(np.int64)
        parts = np.split(totals[which], np.cumsum([len(k) for k in keys])[:-1])
        in_use = [int((totals > 0).sum())] + [0] * (len(rows) - 1)
        columns = [[r["block"] for r in rows], [length] * len(rows), [r["part"] for r in rows], list(map(packed_numbers, parts)), in_use]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64()]
        return pa.table({c.split()[0]: pa.array(v, t) for c, v, t in zip(TOTALS.split(", "), columns, types)})

    return dealt_by_block(sent.groupBy("part").applyInArrow(add, TOTALS), partitions)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """How likely each text of ``docs`` (doc_id, text) is, given the texts where ``learn`` holds.

    A text is its words, A to Z in lower case, and one end. Per document:
    ``n_tokens``, these in all; ``n_known``, those seen in the ``train_tokens``
    learned from; ``base_score``, the log10 probability of the text by single
    words, each counted once more than it was seen; ``score``, that by the suffix
    tree, in which these probabilities are the root's.

    A null or empty text is one end. Repeated rows are learned from and scored
    each. A null ``learn`` counts as false; with nothing to learn from, every
    probability is 1. An empty table gives no rows; other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(docs.sparkSession.sparkContext.defaultParallelism, 1 + size // PARTITION_BYTES)
    blocks = word_blocks(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn")), partitions)
    sums = blocks.agg(F.sum("total").alias("total"), F.sum("learned").alias("learned")).first()
    tokens, ranges = sums.learned or 0, 1 + (sums.total or 0) // RANGE_WORDS

    def sent(block: Block, keys: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        part = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
        rows = [(r, block.id, packed_keys(keys[a:b]), packed_numbers(numbers[a:b])) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["part", "block", "keys", "numbers"])

    packed = "part int, block long, keys binary, numbers binary"
    totals = added_up(read_blocks(blocks, None, 0, lambda block, _: sent(block, *block.longer_runs()), packed), 1, partitions)
    types = totals.agg(F.sum("in_use")).first()[0] or 0
    for length in range(2, len(WEIGHTS) + 2):
        longer = added_up(read_blocks(blocks, totals, length - 1, lambda block, _: sent(block, *block.longer_runs()), packed), length, partitions)
        totals = totals.unionByName(longer)
    gains = added_up(read_blocks(blocks, totals, len(WEIGHTS) + 1, lambda block, _: sent(block, *block.gains(tokens, types)), packed), GAINS, partitions)
    return read_blocks(blocks, totals.unionByName(gains), len(WEIGHTS) + 1, lambda block, gains: block.scores(tokens, types, gains), SCORES)

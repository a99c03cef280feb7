"""Packing token sequences: balanced attention cost, next to no padding."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logweave.llm.arrow_text import release_memory

# Distinct words whose ids a task remembers until it ends.
CACHED_WORDS = 200_000

# Texts are tokenized in parts of about this many characters.
PART_CHARS = 1_000_000

_ODD_SPACE = re.compile(r"\s[ \n]")
_WORD_EDGE = re.compile(r"(?<=\S)(?=[ \n])")


class WordTokens(dict):
    """Token ids, as little-endian 32-bit numbers, of a word and the white space before it.

    The tokenizer never joins a character with white space after it, so a
    text's ids are those of its words in turn. A word maps to the ids of a
    space and the word; one that starts with a line break has no space added.
    Plain Latin words go through the faster of two equal encoders.
    """

    def __init__(self, folder: str):
        import base64

        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        # How the vocabulary cuts text into pieces before merging.
        pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
        self.latin = tiktoken.Encoding("latin", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        if (text.isascii() or max(text) < "ɐ") and "<|" not in text:
            return array("I", self.latin.encode_ordinary(text)).tobytes()
        return array("I", self.full.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.ids(word if word[:1] == "\n" else " " + word)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(text) > PART_CHARS:
            parts, begin = [], 0
            while begin < len(text):
                edge = _WORD_EDGE.search(text, begin + PART_CHARS)
                end = edge.start() if edge else len(text)
                parts.append(self._part(text[begin:end]))
                begin = end
            return b"".join(parts)
        return self._part(text)

    def _part(self, text: str) -> bytes:
        if not text:
            return b""
        if _ODD_SPACE.search(text) or text[-1].isspace():
            return b"".join(self.ids(x) for x in _WORD_EDGE.split(text))
        first, *rest = text.replace("\n", " \n").split(" ")
        return (self.ids(first) if first else b"") + b"".join(map(self.__getitem__, rest))


def assign(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """(piece, first token in it, tokens, sequence, offset) placing every token.

    Pieces are taken by falling cost, ``length + quadratic * length ** 2``, and
    each goes to the sequence with the least cost so far among those with room.
    There are only as many sequences as the tokens fill. A piece that no
    sequence can take whole is cut over the free room that is left.
    """
    bins = -(-int(lengths.sum()) // capacity)
    room, cost, placed = np.full(bins, capacity), np.zeros(bins), []
    for piece in np.argsort(-lengths, kind="stable"):
        at, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            if fits.any():
                to, n = int(np.where(fits, cost, np.inf).argmin()), left
            else:
                to = int(room.argmax())
                n = int(room[to])
            placed.append((int(piece), at, n, to, capacity - int(room[to])))
            room[to] -= n
            cost[to] += n + quadratic * n * n
            at, left = at + n, left - n
    return placed


SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    quadratic: float = 1 / 4096,
    window: int = 512,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack every token into sequences.

    Returns one row per piece of a document: where the piece starts in the
    document's ids (``end_id`` closes each document), its ids as unsigned
    little-endian 32-bit numbers, and its place in its sequence. Documents of
    ``capacity`` tokens and more give full sequences of their own first; what is
    left is packed by :func:`assign`, about ``window`` sequences at a time, in
    the task that reads the documents. So no token is shuffled, memory does
    not depend on the input, and each window leaves less than one sequence of
    padding. ``sequence_id`` is unique, not gapless.

    A null or empty text is a document of ``end_id`` alone; repeated rows are
    packed once each; an empty table gives no rows. Other columns are ignored.
    ``tokenizer_dir`` holds the vocabulary files; default: ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = WordTokens(folder), array("I", [end_id]).tobytes()
        sequence = TaskContext.get().partitionId() << 32
        schema = pa.schema(
            [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
        )
        full: list[tuple] = []
        waiting: list[tuple] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, held
            rows = full[:]
            if waiting:
                for piece, at, n, to, offset in assign(np.array([len(w[2]) // 4 for w in waiting]), capacity, quadratic):
                    doc, start, ids, total = waiting[piece]
                    rows.append((doc, start + at, n, ids[4 * at : 4 * (at + n)], total, sequence + to, offset))
                sequence = max(r[5] for r in rows) + 1
            full.clear()
            waiting.clear()
            held = 0
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.encode(text.as_py() or "") + end
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    full.append((doc, start, capacity, ids[4 * start : 4 * (start + capacity)], total, sequence, 0))
                    sequence += 1
                if whole < total:
                    waiting.append((doc, whole, ids[4 * whole :], total))
                held += total
                if held >= window * capacity:
                    yield packed()
        if held:
            yield packed()
        del tokens
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)

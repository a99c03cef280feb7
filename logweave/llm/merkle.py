"""Document fingerprints: Merkle trees whose branches show where texts differ."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Leaves: a sentence, or so many characters of one without an end.
LEAF = re.compile(r"[^.!?]{1,120}[.!?]*|[.!?]+")

# A section ends at a blank line, or else after a paragraph whose hash ends in
# one of 8 values, so that an edit moves no section's end but its own.
SECTION_ENDS = 8


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


class Tree(NamedTuple):
    """``sections`` holds (hash, paragraphs), a paragraph (hash, leaves), a leaf (hash, characters)."""

    root: str
    sections: list

    def leaves(self) -> Iterator[tuple[bytes, int]]:
        for _, paragraphs in self.sections:
            for _, leaves in paragraphs:
                yield from leaves


def build_tree(text: str) -> Tree:
    """The tree of a whole text; no character is left out, so equal roots mean equal texts."""
    sections, paragraphs = [], []

    def close() -> None:
        if paragraphs:
            sections.append((_digest(b"".join(h for h, _ in paragraphs)), paragraphs[:]))
            paragraphs.clear()

    for line in text.splitlines(keepends=True):
        leaves = [(_digest(x.encode("utf-8", "surrogatepass")), len(x)) for x in LEAF.findall(line)]
        name = _digest(b"".join(h for h, _ in leaves))
        paragraphs.append((name, leaves))
        if not line.strip() or name[0] % SECTION_ENDS == 0:
            close()
    close()
    return Tree(_digest(b"".join(h for h, _ in sections)).hex(), sections)


def changed_paragraphs(old: Tree, new: Tree) -> list[tuple[int, int]]:
    """(section, paragraph) places in ``new`` that ``old`` lacks, entering only differing sections."""
    known = {h for h, _ in old.sections}
    inside = {h for s, paragraphs in old.sections for h, _ in paragraphs}
    return [
        (i, j)
        for i, (section, paragraphs) in enumerate(new.sections)
        if section not in known
        for j, (h, _) in enumerate(paragraphs)
        if h not in inside
    ]


def likeness(a: Tree, b: Tree) -> float:
    """The share of both texts' characters in leaves that they have in common; 1 for equal roots only."""
    if a.root == b.root:
        return 1.0
    left, right, size = Counter(a.leaves()), Counter(b.leaves()), 0
    total = sum(n * k for (_, n), k in left.items()) + sum(n * k for (_, n), k in right.items())
    for leaf, times in left.items():
        if leaf in right:
            size += leaf[1] * min(times, right[leaf])
    return min(2 * size, total - 1) / total


def with_next(docs: DataFrame, rows: Callable[[object, str, str, dict], tuple], schema: str, fields: pa.Schema) -> DataFrame:
    """``rows(doc_id, text, next text, state)`` for each document, by rising doc_id; the last meets the first.

    Documents are dealt by doc_id to as many ranges as there are shuffle
    partitions. Each range also gets a copy of the first document of the next
    one, so the texts are shuffled once and each task reads its ranges in order.
    ``state`` is a dict that stays from one document to the next.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), at.alias("_at"))
    marks = placed.agg(F.percentile_approx("_at", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    bucket = F.size(F.filter(F.lit(sorted(set(marks)) or [0]), lambda mark: mark <= F.col("_at")))
    placed = placed.withColumn("_bucket", bucket)
    heads = sorted(tuple(r) for r in placed.groupBy("_bucket").agg(F.min("_at")).collect())
    firsts = F.lit([h[1] for h in heads] or [0])
    previous = F.lit([heads[i - 1][0] for i in range(len(heads))] or [0])
    head = F.array_position(firsts, F.col("_at")).cast("int")
    own = F.struct(F.col("_bucket").alias("range"), F.lit(False).alias("ahead"))
    copy = F.struct(F.element_at(previous, F.greatest(head, F.lit(1))).alias("range"), F.lit(True).alias("ahead"))
    dealt = (
        placed.withColumn("_to", F.explode(F.when(head > 0, F.array(own, copy)).otherwise(F.array(own))))
        .select("_to.range", "_to.ahead", "_at", "doc_id", "text")
        .repartition(parts, "range")
        .sortWithinPartitions("range", "ahead", "_at", F.xxhash64("text"))
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        last = None
        for batch in batches:
            out = []
            for span, ahead, doc, text in zip(*(batch.column(i) for i in (0, 1, 3, 4))):
                span, text = span.as_py(), text.as_py()
                if last and last[0] == span:
                    out.append(rows(last[1], last[2], text, state))
                last = None if ahead.as_py() else (span, doc.as_py(), text)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)

    return dealt.mapInArrow(walk, schema)


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each of ``docs`` (doc_id, text) and a text edited from it.

    The edit replaces the second half, ``n_chars // 2`` characters, by as many
    from the start of the next document. Returns doc_id, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (the trees' roots), near_edited and
    near_next (:func:`likeness` to the edited and to the next text), and
    edited_paragraphs, how many paragraphs of the edited text are new.

    A null text counts as empty. A single document is its own next one.
    Repeated rows follow each other and are compared each. An empty table gives
    no rows; other columns are ignored.
    """

    def compare(doc: object, text: str, after: str, state: dict) -> tuple:
        tree = state["tree"] if state.get("text") == text else build_tree(text)
        upcoming = build_tree(after)
        state["text"], state["tree"] = after, upcoming
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        other = build_tree(edited)
        return (
            doc, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), tree.root, other.root,
            likeness(tree, other), likeness(tree, upcoming), len(changed_paragraphs(tree, other)),
        )

    fields = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
         ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("edited_paragraphs", pa.int64())]
    )
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, edited_paragraphs long"
    )
    return with_next(docs, compare, schema, fields)

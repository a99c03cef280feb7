"""Language identification with string kernels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.arrow_text import lower_ascii, release_memory, text_slices, with_text_columns

# Lengths of the byte n-grams that the kernel blends, and the hash space of each.
LENGTHS = (1, 2, 3, 4)
SPACE_BITS = 13
SPACE = 1 << SPACE_BITS

# Texts are judged in even windows of up to so many bytes, which no text's length can fill with n-grams.
WINDOW = 4096

LETTER = regex.compile(r"\p{L}")

UNKNOWN = "und"

# Slices in which the ids of one language are ranked.
SLICES = 64


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(documents, lengths, hash space): which n-grams each whole text holds."""
    out = np.zeros((len(offsets) - 1, len(LENGTHS), SPACE), np.uint8)
    gram = np.zeros(len(data), np.uint32)
    low = lower_ascii(data).astype(np.uint32)
    for k, n in enumerate(LENGTHS):
        gram = gram[: len(data) - n + 1]
        gram |= low[n - 1 :] << np.uint32(8 * (n - 1)) if len(gram) else gram
        codes = (gram * np.uint32(2654435761)) >> np.uint32(32 - SPACE_BITS)
        for d in range(len(out)):
            out[d, k, codes[offsets[d] : max(offsets[d], offsets[d + 1] - n + 1)]] = 1
    return out


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets of the windows of all texts, each text's first window)."""
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    first = np.append(0, np.cumsum(counts))
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    starts = np.repeat(offsets[:-1], counts) + within * np.repeat(np.diff(offsets), counts) // np.repeat(counts, counts)
    return np.append(starts, offsets[-1]), first


def normalised(found: np.ndarray) -> np.ndarray:
    """Each length's n-grams scaled to length one, so that a dot product is the blended kernel."""
    x = found.astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=2, keepdims=True), 1))
    return x.reshape(len(x), -1)


def fit_languages(found: np.ndarray, langs: list[str], landmarks: int, ridge: float = 1e-2) -> tuple[list[str], np.ndarray]:
    """(languages, weight per n-gram and language) by one-versus-rest kernel ridge regression.

    The kernel is approximated from ``landmarks`` of the texts (Nyström). A
    prediction is the kernel values to the landmarks times their coefficients;
    as the kernel is a dot product, both fold into one matrix.
    """
    names = sorted(set(langs))
    marks = normalised(found[np.linspace(0, len(found) - 1, min(landmarks, len(found))).astype(int)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = np.concatenate([normalised(found[i : i + 64]) @ marks.T for i in range(0, len(found), 64)]) @ root
    wanted = np.where(np.array(langs)[:, None] == np.array(names), 1.0, -1.0)
    coefficients = np.linalg.solve(features.T @ features + ridge * len(found) * np.eye(features.shape[1]) / 100, features.T @ wanted)
    return names, (marks.T @ (root @ coefficients)).astype(np.float32)


def identify_languages(docs: DataFrame, learn: Column, keep: Sequence[str] = ("doc_id",), sample: int = 1200, landmarks: int = 200) -> DataFrame:
    """lang_pred and score, beside the columns ``keep``, for each of ``docs`` (doc_id, text, lang).

    Languages are learned from the text and lang of at most ``sample`` rows where
    ``learn`` holds and lang is not null, taken in turn from every language;
    ``landmarks`` of them carry the kernel. Of a long text, the window in its
    middle is learned from. Every whole text is then scored by its text alone, as
    the mean over its windows, many of which make one matrix product. ``score``,
    from 0 to 1, is how clearly the language is told from the rest.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if there is nothing to learn from. Repeated rows are judged each. An empty
    table gives no rows; other columns are ignored.
    """
    lettered = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Ranked in slices first, so that no task ranks all ids of a common language.
    ids, order = lettered.select("doc_id", "lang"), [F.xxhash64("doc_id"), "doc_id"]
    for group in (["lang", F.pmod(F.hash("doc_id"), F.lit(SLICES))], ["lang"]):
        ids = ids.withColumn("_turn", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("_turn") <= sample)
    ids = ids.orderBy("_turn", "lang").limit(sample).drop("_turn")
    chosen = lettered.join(F.broadcast(ids), ["doc_id", "lang"], "left_semi").limit(2 * sample)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch, "text", 500_000):
                cuts, first = windows(offsets)
                middle = (first[:-1] + first[1:] - 1) // 2
                found = np.concatenate([presence(data[cuts[m] : cuts[m + 1]], cuts[m : m + 2] - cuts[m]) for m in middle])
                bits = np.packbits(found.reshape(end - row, -1), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array([b.tobytes() for b in bits], pa.binary())], ["lang", "bits"])

    rows = sorted((r.lang, bytes(r.bits)) for r in chosen.select("lang", "text").mapInArrow(packed, "lang string, bits binary").collect())
    names, weights = [], None
    if rows:
        order = np.random.default_rng(3).permutation(len(rows))
        found = np.unpackbits(np.frombuffer(b"".join(rows[i][1] for i in order), np.uint8)).reshape(len(rows), len(LENGTHS), SPACE)
        names, weights = fit_languages(found, [rows[i][0] for i in order], landmarks)
        del found, rows
        release_memory()
    model = docs.sparkSession.sparkContext.broadcast((names, weights))

    def score(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        names, weights = model.value
        texts = rows.column(rows.schema.get_field_index("text"))
        lettered = [bool(t.is_valid and LETTER.search(t.as_py())) for t in texts]
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if names:
            cuts, first = windows(offsets)
            margins = np.concatenate(
                [normalised(presence(data[part[0] : part[-1]], part - part[0])) @ weights for i in range(0, first[-1], 64) for part in [cuts[i : i + 65]]]
            )
            means = np.add.reduceat(margins, first[:-1], axis=0) / np.diff(first)[:, None]
            for k, best in enumerate(means.argmax(axis=1)):
                if lettered[k]:
                    langs[k] = names[best]
                    scores[k] = min(1.0, max(0.0, (1 + float(means[k, best])) / 2))
        return [langs, scores]

    return with_text_columns(docs, keep, "lang_pred string, score double", score, 1_000_000)

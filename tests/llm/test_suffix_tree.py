import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from logweave.llm import suffix_tree
from logweave.llm.suffix_tree import GAIN_UNIT, LEAST_GAIN, LEAST_USES, WEIGHTS, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) + [None]


def plain_scores(rows):
    """(tokens, known tokens, tokens learned from, base score, score) by dictionaries of whole contexts."""
    after = defaultdict(Counter)  # context -> next word -> uses
    for _, text, learn in rows:
        words = tokens(text) if learn else []
        for i, word in enumerate(words):
            for n in range(min(i, len(WEIGHTS)) + 1):
                after[tuple(words[i - n : i])][word] += 1
    total, types = after[()].total(), len(after[()])

    def chance(context, word):
        if not context:
            return (after[()][word] + 1) / (total + types + 1)
        weight, uses = WEIGHTS[len(context) - 1], after[context].total()
        shorter = chance(context[1:], word)
        return shorter if uses < LEAST_USES else (after[context][word] + weight * shorter) / (uses + weight)

    gains = {c: sum(n * round(math.log(chance(c, w) / chance(c[1:], w)) / GAIN_UNIT) for w, n in found.items()) for c, found in after.items() if c}
    kept = {c for c, gain in gains.items() if gain * GAIN_UNIT >= LEAST_GAIN and after[c].total() >= LEAST_USES} | {()}
    out = []
    for doc, text, _ in rows:
        words, base, score = tokens(text), 0.0, 0.0
        for i, word in enumerate(words):
            base += math.log10(chance((), word))
            score += math.log10(chance(max((c for n in range(min(i, len(WEIGHTS)) + 1) if (c := tuple(words[i - n : i])) in kept), key=len), word))
        out.append((doc, len(words), sum(after[()][w] > 0 for w in words), total, base, score))
    return out


def same(got, wanted):
    got, wanted = sorted(got), sorted(wanted)
    assert [r[:4] for r in got] == [r[:4] for r in wanted]
    assert np.allclose([r[4:] for r in got], [r[4:] for r in wanted], atol=1e-6)


def test_scores_equal_plain_counts(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(300):
        words = [int(rng.integers(40))]
        for _ in range(int(rng.integers(1, 60))):
            words.append(int(rng.integers(40)) if rng.random() < 0.3 else (words[-1] * 7 + len(words) % 2) % 40)
        rows.append((i, " ".join(f"W{w}" for w in words), i % 7 != 2))
    rows += [(400, None, True), (401, "", False), (402, " \n", True), (403, "unseen words", False), (404, "É w1\tw2 " * 3000, True), (3, rows[3][1], True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").selectExpr("*", "1 as block").repartition(3)
    wanted = plain_scores(rows)
    same(map(tuple, score_texts(docs, F.col("learn")).collect()), wanted)
    monkeypatch.setattr(suffix_tree, "RANGE_WORDS", 2000)
    same(map(tuple, score_texts(docs, F.col("learn")).collect()), wanted)

    held_out = [(r[4], r[5]) for r in wanted if r[0] < 300 and r[0] % 7 == 2]
    assert sum(score for _, score in held_out) > 0.9 * sum(base for base, _ in held_out)
    assert {r.score for r in score_texts(docs, F.lit(None).cast("boolean")).collect()} == {0.0}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0

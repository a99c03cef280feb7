import math
import re
from collections import Counter

import numpy as np

from logweave.llm import lexical_search
from logweave.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, items, k=10):
    counted = [(d, Counter(terms(t)), len(terms(t))) for d, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, tf, n in counted:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                for t in terms(text)
            )
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)

    def text(n):
        return " ".join(f"w{x}" for x in rng.zipf(1.3, n) % 300)

    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(700)] + [(800 + i, "Copied W1, w2. W250!") for i in range(30)]
    docs += [(900, None), (901, ""), (902, " .,-\n"), (903, "É é x w7_w8"), (904, text(30_000))]
    items = [(i, text(25)) for i in range(12)] + [(20, None), (21, "..."), (22, "unheard"), (23, "copied copied w250"), (24, "é É w7"), (25, text(400))]
    frames = [
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score").repartition(3),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id"),
    ]
    wanted = brute_force(docs, items)
    assert sorted(map(tuple, search_documents(*frames).collect())) == wanted
    # The same from several readings, small groups of documents and few documents scored at once.
    for name, value in {"QUERY_BYTES": 1000, "GROUPED": 50, "MASK_BITS": 1, "SCORED": 4}.items():
        monkeypatch.setattr(lexical_search, name, value)
    assert sorted(map(tuple, search_documents(*frames).collect())) == wanted
    assert search_documents(frames[0].limit(0), frames[1]).count() == 0
    assert search_documents(frames[0], frames[1].limit(0)).count() == 0

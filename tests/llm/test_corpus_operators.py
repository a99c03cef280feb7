import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from logweave.llm.mixing import mix_sources, words_taken
from logweave.llm.near_duplicates import near_duplicate_groups
from logweave.llm.neighbours import search_neighbours
from logweave.llm.sharding import shard_documents
from logweave.llm.url_filter import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("bytes", F.lit("extra"))


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, " ".join(["w"] * (i * 37 % 400)), [None, "a", "b", "c"][min(3, i % 7)]) for i in range(400)] + [(0, None, "a"), (5, "x", "b")] + [(7, None, "a"), (8, " ", "b")] * 3
    docs = documents(spark, rows)
    mix = words_taken(mix_sources(docs, block_words=16)).collect()
    assert len(mix) == len(rows) and sorted(map(tuple, mix)) == sorted(map(tuple, words_taken(mix_sources(docs, block_words=16)).collect()))
    assert sum(r.size for r in mix) == sum(len(WORD.findall(t or "")) for _, t, _ in rows)
    taken, target = Counter(), {}
    for r in mix:
        assert r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert abs(sum(target.values()) - sum(target)) < 1e-6
    for size, wanted in target.items():
        assert wanted <= 3 * size + 1e-9 and abs(taken[size] - wanted) <= 32
    texts = mix_sources(docs, block_words=16, texts=True).where("words > 0").select("words", "text").collect()
    assert all(len(WORD.findall(r.text)) == r.words for r in texts)


def test_small_sources_keep_their_share_of_a_mix(spark):
    docs = documents(spark, [(i, "w " * 90, f"site{i % 20:02}") for i in range(200)])
    taken, target = Counter(), {}
    for r in mix_sources(docs, block_words=1024).collect():
        taken[r.source] += r.words if r.epoch is not None else 0
        target[r.source] = r.target
    assert len(target) == 20 and min(target.values()) < 512
    assert all(abs(taken[s] - t) <= t / 4 for s, t in target.items())


def test_shards_are_balanced_and_keep_copies_together(spark):
    rows = [(i, f"text {i} " * (i % 50), None) for i in range(900)] + [(1000 + i, "a copy", None) for i in range(60)] + [(2000, None, None), (2001, "", None)]
    found = shard_documents(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes, slots, copies = Counter(), defaultdict(list), set()
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        if 1000 <= r.doc_id < 2000:
            copies.add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(copies) == 1


def brute_groups(texts):
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    texts = {0: None, 1: "", 2: " \n", 3: "two words", 4: "TWO\twords", 5: "one"}
    for base in range(8):
        words = [f"w{x}" for x in rng.integers(0, 400, 80)]
        for copy in range(12):
            edited = list(words)
            for at in rng.integers(0, 80, copy % 5):
                edited[at] = f"e{rng.integers(0, 10**6)}"
            texts[len(texts) * 3] = " ".join(edited)
    docs = documents(spark, [(d, t, None) for d, t in texts.items()])
    wanted = brute_groups(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == wanted
    monkeypatch.setattr("logweave.llm.near_duplicates.COMMON_SHARE", 2.0)  # no common shingles
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == wanted
    monkeypatch.setattr("logweave.llm.near_duplicates.COMMON_SHARE", 0.0)  # every shingle with a second use is one
    monkeypatch.setattr("logweave.llm.near_duplicates.BLOCK_TEXTS", 3)  # cut every group into blocks
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == wanted
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16))
    x[10:40] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0]), (5400, [])]
    found = defaultdict(list)
    for r in search_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for q, near in found.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        best = np.lexsort((np.arange(len(x)), d))[:10]
        assert [r for r, _, _ in sorted(near)] == list(range(1, 11))
        assert all(abs(d[v] - s) < 1e-12 for _, v, s in near)
        hits += len(set(best) & {v for _, v, _ in near})
    assert hits >= 0.9 * 10 * len(found)
    assert [v for _, v, _ in sorted(found[0])] == list(range(10, 20))


def test_urls_follow_rules_then_the_model(spark):
    urls = [f"https://good{i}.example.org/news/{i}" for i in range(60)] + [f"https://xx-win{i}.example.net/casino/{i}" for i in range(60)]
    urls += ["http://other.test/news/7", "http://other.test/xx-win/casino/7", None, "", "no scheme", "HTTP://A.Example.ORG?q", "https://notexample.net/news/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, {"example.org/": "allow", "net/": "block", "net/news/": "allow"}).collect()}
    assert len(found) == len(urls)
    assert [found[i].verdict for i in (0, 60, 120, 121)] == ["allow", "block", "allow", "block"]
    assert [(found[i].host, found[i].path, found[i].rule) for i in (122, 123, 124)] == [("", "", None)] * 3
    assert (found[125].host, found[125].path, found[125].rule) == ("a.example.org", "", None)
    assert found[126].rule == "net/news/" and found[126].verdict == "allow"
    assert {r.verdict for r in judge_urls(pages, {}).collect()} == {"allow"}

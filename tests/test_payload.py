"""Identifier extraction, JavaScript text of values, hashing, and the log table build."""

import pytest

from logweave.functions import payload
from logweave.functions.payload import trace_ids_text
from logweave.operators import ingest
from pyspark.sql import functions as F

# (details, identifiers in order) for the extraction rules and their edge cases.
CASES = [
    (None, []),
    ("", []),
    ("{broken", []),
    ("null", []),
    ("[1]", []),
    ('"a"', []),
    ("{}", []),
    ('{"file_id":"a"}', ["a"]),
    ('{"id":"a.b"}', ["a.b"]),
    ('{"id":"ab"}', []),
    ('{"id":1.5}', []),
    ('{"file_ids":["b","a","b"]}', ["b", "a"]),
    ('{"file_ids":"a"}', []),
    ('{"files":["a b"]}', ["a b"]),
    ('{"files":" a  b "}', ["a", "b"]),
    ('{"files":"a\\tb \\t c"}', ["a\tb", "c"]),
    ('{"files":"[\\"a\\"]"}', ['["a"]']),
    ('{"session_id":"c","what":"b","file_id":"a"}', ["a", "b", "c"]),
    ('{"file_ids":[0,"",null,false,"0"]}', ["0"]),
    ('{"file_ids":[1,"1",1.0,true]}', ["1", "1", "true"]),
    ('{"deleted_files":["a"]}', []),
    ('{"FILE_ID":"a"}', []),
    ('{"file_id":"a","file_id":"b"}', ["b"]),
    ("{'file_id':'a'}", []),
    ('{"file_id":"会議.mp3"}', ["会議.mp3"]),
    ('{"file_id":"a"} junk', []),
    ('{"file_id":"a"}]', []),
    ('{"file_id":"a"}}', []),
    ('{"file_id":"a"},1', []),
    (' {"file_id":"a"} ', ["a"]),
    ('{"file_id":1e3}', ["1000"]),
    ('{"file_id":["a","b"]}', ["a,b"]),
    ('{"what":{"x":1}}', ["[object Object]"]),
    ('{"file_id":[]}', [""]),
    ('{"file_ids":[[1,[2,3]],null,"x"]}', ["1,2,3", "x"]),
    ('{"file_ids":[[[{"a":[1,2]}]],[[[[{"a":[1,2]},[]]]]],[[]],[[],[]]]}', ["[object Object]", "[object Object],", "", ","]),
    ('{"file_id":[[[["a]\\"[",[2.0,null,[true]]]]]]}', ['a]"[,2,,true']),
    ('{"file_id":' + "[" * 60 + '"deep"' + "]" * 60 + "}", ["deep"]),
    ('{"file_id":["' + '\\"[' * 20000 + '"]}', ['"[' * 20000]),
    ('{"file_id":2.5}', ["2.5"]),
    ('{"file_id":0}', []),
    ('{"id":"a.b","file_id":"a.b"}', ["a.b"]),
    ('{"file_id":"a", "x": "~end-of-payload~"}', ["a"]),
    ('{"file_id":"\\u0061"}', ["a"]),
]

# Identifier texts and their first 14 hex digits of MD5.
HASHES = {
    "file_0051.mp3": "4931d3afc6e672",
    "file_0086.mp3": "4d22a4251f1d1c",
    "file_0087.mp3": "4eb6bf15031600",
    "file_0024": "f90197d492238b",
    "会議.mp3": "92811fc21db0ab",
}


def test_extraction_rules(spark):
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(CASES)], "i int, details string")
    got = {r["i"]: list(r["ids"]) for r in ingest.with_identifiers(df).select("i", F.col(ingest.IDENTIFIERS).alias("ids")).collect()}
    for i, (details, expected) in enumerate(CASES):
        assert got[i] == expected, details


def test_hashes(spark):
    df = spark.createDataFrame([([k],) for k in HASHES], "ids array<string>")
    got = [r[0] for r in df.select(trace_ids_text(F.col("ids"))).collect()]
    assert got == list(HASHES.values())


def test_three_entries(spark):
    files = [f"file_{n:04d}.mp3" for n in range(1, 10)]
    rows = [
        (398279, '{"file_ids":[' + ",".join(f'"{f}"' for f in files) + "]}", ""),
        (398277, '{"file_id":"file_0008.mp3"}', "7de98ea6e91a"),
        (395996, '{"files":["file_0041.mp3"]}', ""),
    ]
    raw = spark.createDataFrame(
        [(i, "INFO", "2026-01-01T00:00:00.000000+00:00", "E1", t, "x", "s", d) for i, d, t in rows],
        "id bigint, level string, created_at string, employee_code string, trace_ids string, "
        "location string, span_id string, details string",
    )
    log = {r["id"]: r["trace_ids"] for r in ingest.build_log_table(raw).collect()}
    assert log[398279] == (
        "18c795ab0e61e6 f661775fa1c0db 282552c2e9a374 91f4f06a8a47c3 39cf988a334fa7 "
        "6a3b3ecad67bae c7a6ba3a2c7b1b a4741fe2eb958c 496da264e0e402"
    )
    assert log[398277] == "a4741fe2eb958c"
    assert log[395996] == "2136c9333ed37d"


def test_ingest_report(spark):
    raw = spark.createDataFrame(
        [(1, None, '{"file_ids":[0,"",null,false,"0","' + "x" * 60 + '"]}'), (2, "", "{}")],
        "id bigint, span_id string, details string",
    )
    got = {r["id"]: r for r in ingest.ingest_report(raw).collect()}
    assert got[1]["span_id"] == "N/A"
    assert got[1]["identifiers"] == ("0, , , false, 0, " + "x" * 60)[:48]
    assert got[2]["identifiers"] == "N/A" and got[2]["trace_ids"] == "N/A"


@pytest.mark.parametrize("details,problem", [
    (None, "null_payload"), ("", "malformed"), ('{"a":1} x', "malformed"),
    ("[1]", "not_object"), ('{"a":1,"a":2}', None), ('{"a":1}', None),
])
def test_payload_validation(spark, details, problem):
    raw = spark.createDataFrame([(1, None, "s", details)], "id bigint, received_at timestamp, span_id string, details string")
    rows = ingest.payload_validation(raw).collect()
    assert [r["problem"] for r in rows] == ([problem] if problem else [])


def test_rule_coverage_lists_every_rule(spark):
    raw = spark.createDataFrame([('{"file_id":"a","files":"b c"}',), ('{"file_ids":[0,"x"]}',)], "details string")
    got = {r["rule"]: (r["n_entries"], r["n_identifiers"]) for r in ingest.extraction_rule_coverage(raw).collect()}
    assert got == {
        "file_id": (1, 1), "id": (0, 0), "file_ids": (1, 1), "files_array": (0, 0),
        "files_string": (1, 2), "what": (0, 0), "session_id": (0, 0),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_table_on_real_rows_matches_brute_force(spark, data_dir, folder):
    """The Spark build agrees with a plain Python reading of the rules on the small and dirty tables."""
    import hashlib
    import json
    import os

    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    raw = spark.read.parquet(f"{path}/log_entries.parquet")
    built = ingest.build_log_table(raw).select("details", "trace_ids").collect()

    def text(v):
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return str(int(v)) if float(v).is_integer() else repr(v)
        if isinstance(v, list):
            return ",".join("" if x is None else text(x) for x in v)
        if isinstance(v, dict):
            return "[object Object]"
        return v

    def expected(d):
        if not d:
            return ""
        try:
            p = json.loads(d)
        except ValueError:
            return ""
        if not isinstance(p, dict):
            return ""
        vals = []
        if p.get("file_id") not in (None, False, 0, ""):
            vals.append(p["file_id"])
        if isinstance(p.get("id"), str) and "." in p["id"]:
            vals.append(p["id"])
        if isinstance(p.get("file_ids"), list):
            vals.extend(p["file_ids"])
        if isinstance(p.get("files"), list):
            vals.extend(p["files"])
        elif isinstance(p.get("files"), str):
            vals.extend(x for x in p["files"].split(" ") if x.strip())
        for k in ("what", "session_id"):
            if p.get(k) not in (None, False, 0, ""):
                vals.append(p[k])
        out = []
        for v in vals:
            if v in (None, False, 0, "") and not isinstance(v, (list, dict)):
                continue
            h = hashlib.md5(text(v).encode()).hexdigest()[:14]
            if h not in out:
                out.append(h)
        return " ".join(out)

    assert len(built) == raw.count()
    for r in built:
        assert r["trace_ids"] == expected(r["details"]), r["details"]


def test_keep_rows_is_a_filter_applied_after_the_parse(spark):
    from pyspark.sql import functions as F

    from logweave.functions.payload import is_object_text, keep_rows, with_strict_json

    texts = ['{"a": 1}', "[1]", '{"a": 1} junk', None, "  {}", '{"a": "\\u007e"}', "not json"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = with_strict_json(df, "t", "v", only_when=is_object_text(F.col("t")))
    kept = keep_rows(parsed, F.col("v").isNotNull()).select("i")
    assert sorted(r.i for r in kept.collect()) == [0, 4, 5]
    assert sorted(r.i for r in kept.collect()) == sorted(r.i for r in parsed.where(F.col("v").isNotNull()).collect())
    # The condition is evaluated by a generator above the parse, not by a pushed-down filter.
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and "Filter" not in plan


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_entry_identifiers_agree_with_the_log_table(spark, data_dir, name):
    import os
    from collections import Counter, defaultdict

    from logweave.plans import jobs

    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    once = {i for i, n in Counter(r.id for r in jobs._raw(spark, path).select("id").collect()).items() if n == 1}
    listed = defaultdict(list)
    for r in jobs.entry_identifiers(spark, path).collect():
        listed[r.id].append((r.pos, r.trace_id))
    checked = 0
    for r in jobs.log_table(spark, path).select("id", "trace_ids").collect():
        if r.id in once:
            hashes = [h for _, h in sorted(listed.get(r.id, []))]
            assert " ".join(dict.fromkeys(hashes)) == r.trace_ids
            checked += 1
    assert checked > 0


def test_strings_need_no_conversion(spark, monkeypatch):
    monkeypatch.setattr(payload, "_key", lambda value: F.raise_error(F.to_json(value)).cast("string"))
    texts = ['{"file_id":"a","session_id":"s"}', '{"file_ids":["b",null,"","c"]}', '{"files":["d e"],"id":"f.g"}', '{"files":"h i","what":"j"}']
    rows = ingest.with_identifiers(spark.createDataFrame([(t,) for t in texts], "details string")).select("_identifiers").collect()
    assert [r[0] for r in rows] == [["a", "s"], ["b", "c"], ["f.g", "d e"], ["h", "i", "j"]]

from pyspark.sql import functions as F

from logweave.functions.payload import js_number_text
from logweave.operators.ingest import build_log_table, entry_identifiers

# JSON numbers and how JavaScript prints them.
NUMBERS = {
    "1706400000.123": "1706400000.123",
    "12345678.5": "12345678.5",
    "0.0005": "0.0005",
    "1234567890123456789": "1234567890123456800",
    "1e20": "100000000000000000000",
    "1e21": "1e+21",
    "1e-6": "0.000001",
    "1e-7": "1e-7",
    "-0": "0",
    "-12.5": "-12.5",
    "-1.25e-9": "-1.25e-9",
    "1e3": "1000",
    "0.30000000000000004": "0.30000000000000004",
}


def test_numbers_print_as_in_javascript(spark):
    rows = spark.createDataFrame([(n,) for n in NUMBERS], "n string")
    assert {r.n: r.text for r in rows.select("n", js_number_text(F.col("n")).alias("text")).collect()} == NUMBERS


def test_nested_arrays_of_any_depth_print_as_in_javascript(spark):
    payloads = ['{"file_ids": [[[[1706400000.5]]]]}', '{"file_ids": [[[[1,[2,"a]["]],[]]],null]}']
    raw = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id long, details string")
    for column in ("level", "created_at", "employee_code", "trace_ids", "location", "span_id"):
        raw = raw.withColumn(column, F.lit(None).cast("string"))
    found = {r.id: r.asDict() for r in entry_identifiers(raw).orderBy("id").collect() if r.identifier}
    assert found[0]["identifier"] == "1706400000.5"
    assert found[1]["identifier"] == "1,2,a][,"
    assert build_log_table(raw).count() == 2

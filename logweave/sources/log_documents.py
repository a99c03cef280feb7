"""Raw entries from JSON log documents.

A document is UTF-8 JSON holding an array of entry objects or one entry
object. Documents arrive as rows (file name, content), from a table of shipped
files or from a folder by :func:`read_documents`. Each is parsed strictly where it
lies, with a fixed schema instead of the parser's limits on the length of a text
or of a whole value. A document that is not one strict JSON value, or holds
anything but entry objects, contributes no entries and is reported instead.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.payload import let

# Entry fields taken from each object, as text except the integer id.
ENTRY_FIELDS = ("level", "created_at", "employee_code", "trace_ids", "location", "span_id", "details")

# Strict JSON, and texts of any length that a value in Spark can have.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, content) for every file under ``folder``, with names relative to it; empty files included.

    Each file is read whole by one task, so it may hold up to 2 GB.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    # Spark lists empty files but reads none, so they are added by name.
    listed = [(unquote(name).replace("file:///", "file:/", 1),) for name in files.inputFiles()]
    empty = spark.createDataFrame(listed, "path string").join(files.select("path"), "path", "left_anti")
    every = files.select("path", F.col("content").cast("string").alias("content")).unionByName(empty.withColumn("content", F.lit("")))
    return every.select(F.substring("path", len(root) + 2, 1 << 30).alias("file_name"), "content")


def _one_value(content: Column) -> Column:
    """Whether a text is exactly one strict JSON value.

    The parser stops after the first complete value. So the text is parsed as the
    first element of an array whose second is the text's own hash, which it
    can't hold: whatever else follows its value breaks this.
    """
    end = F.md5(content)
    both = F.from_json(F.concat(F.lit("["), content, F.lit(',"'), end, F.lit('"]')), "array<string>", JSON_OPTIONS)
    return F.coalesce(let(both, lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1)) == end)), F.lit(False))


def parsed_documents(documents: DataFrame) -> DataFrame:
    """(file_name, entries): the entry objects of each document, as texts; null for a rejected document."""
    content = F.col("content")
    listed = F.when(content.rlike(r"^[ \t\n\r]*\{"), F.concat(F.lit("["), content, F.lit("]"))).otherwise(content)
    schema = ", ".join(f"{c}: string" for c in ("id", *ENTRY_FIELDS))
    entries = F.when(_one_value(content), F.from_json(listed, f"array<struct<{schema}>>", JSON_OPTIONS))
    return documents.select("file_name", let(entries, lambda e: F.when(~F.exists(e, lambda x: x.isNull()), e)).alias("entries"))


def entry_columns(entry: str) -> list[Column]:
    """The fields of the entry in column ``entry``; an id written as a string of digits becomes that integer."""
    return [F.expr(f"try_cast({entry}.id as bigint)").alias("id"), *[F.col(f"{entry}.{f}").alias(f) for f in ENTRY_FIELDS]]


def log_file_entries(documents: DataFrame) -> DataFrame:
    """One raw entry per object of each well-formed document, with its file name.

    A missing key is null, an object or array where text is expected is kept as
    its JSON text, and other keys are dropped. Repeated entries all stay.
    """
    # Exploding an expression: a filter on the bare column would parse the documents a second time.
    return parsed_documents(documents).select("file_name", F.explode(F.array_compact("entries")).alias("_e")).select("file_name", *entry_columns("_e"))

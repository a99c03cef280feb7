"""Identifier extraction from JSON payloads, as Spark column expressions.

An entry's ``details`` payload names the files and sessions the entry acted on.
The rules below pull those names out in a fixed order and give each one the
text that a JavaScript ``String()`` call would produce, because trace ids are
hashes of that text and must agree with ids written by earlier loaders.

Everything here is a native Spark expression (variant parsing, higher-order
array functions, ``md5``): no Python runs per row, and a payload is parsed
once per expression tree.

Identifier items are encoded as ``kind || text`` keys, where ``kind`` is one
character: ``s`` string, ``n`` number, ``b`` boolean, ``z`` JSON null, ``a``
array and ``o`` object. Two items with equal keys are the same JavaScript
value for set semantics (``1`` and ``1.0`` are one number, ``1`` and ``"1"``
are not), so ``array_distinct`` over keys keeps first occurrences exactly as
an insertion-ordered ``Set`` does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule names in extraction order; each reads one top-level, case-sensitive key.
RULES = ("file_id", "id", "file_ids", "files_array", "files_string", "what", "session_id")

# Default number of hex digits kept from an identifier's MD5.
TRACE_ID_DIGITS = 14


# A closing element appended after the payload when parsing it; see with_strict_json.
SENTINEL = "~end-of-payload~"


def with_strict_json(df: DataFrame, text: str, out: str, only_when: Column | None = None) -> DataFrame:
    """Add ``out``: variant of column ``text`` when it is exactly one strict JSON value, else null.

    Spark's parser stops after the first complete value, so trailing text
    would be ignored. The text is parsed as ``[text, "<sentinel>"]`` instead:
    it is one value exactly when that parses to two elements ending in the
    sentinel, because any junk after the value either breaks the parse,
    closes the array early (one element) or adds elements before the
    sentinel. Text that itself holds the sentinel or a \\u escape (which
    could spell it) takes a slower check: parsing inside an array and inside
    an object, whose junk would have to start with both ``]`` and ``}``.

    Each parse is its own projection, so it runs once per row however many
    times its result is read; rows failing ``only_when`` are not parsed.
    """
    value = F.col(text)
    wanted = value.isNotNull() if only_when is None else only_when
    risky = value.contains(SENTINEL) | value.contains("\\u")
    df = df.withColumn(
        "_sj_tagged", F.when(wanted & ~risky, F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{SENTINEL}"]'))))
    ).withColumn("_sj_array", F.when(wanted & risky, F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))))
    tagged, in_array = F.col("_sj_tagged"), F.col("_sj_array")
    fast = F.when(
        (F.try_variant_get(tagged, "$[1]", "string") == SENTINEL)
        & F.try_variant_get(tagged, "$[2]", "variant").isNull(),
        F.try_variant_get(tagged, "$[0]", "variant"),
    )
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), value, F.lit("}")))
    slow = F.when(
        in_object.isNotNull() & F.try_variant_get(in_array, "$[1]", "variant").isNull(),
        F.try_variant_get(in_array, "$[0]", "variant"),
    )
    return df.withColumn(out, F.when(in_array.isNotNull(), slow).otherwise(fast)).drop("_sj_tagged", "_sj_array")


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested on ``df``'s computed columns.

    A plain filter on a column derived from a parsed payload is pushed below
    the projections that compute it, with the whole derivation copied into
    the filter, so the payload would be parsed again (and several times) for
    every row. A generator is not pushed through projections: exploding a
    one-element array for kept rows and an empty one otherwise tests the
    condition after the parse, which then runs once per row.
    """
    flag = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.withColumn("_keep", F.explode(flag)).drop("_keep")


def is_object_text(text: Column) -> Column:
    """True when the text's first non-blank character opens a JSON object."""
    return text.rlike(r"^[ \t\n\r]*\{")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _number_layout(d: Column, shortest: Column) -> Column:
    """``d`` laid out as JavaScript does, from its digits in the form ``1.25000e+07``."""
    mantissa = F.substring_index(shortest, "e", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    point = F.substring_index(shortest, "e", -1).cast("int") + 1

    def place(digits: Column) -> Column:
        n = F.length(digits)
        power = F.concat(F.when(point > 0, "e+").otherwise("e-"), F.abs(point - 1).cast("string"))
        return (
            F.when((point >= n) & (point <= 21), F.rpad(digits, F.greatest(point, n), "0"))
            .when((point > 0) & (point <= 21), F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
            .when((point > -6) & (point <= 0), F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(n == 1, F.concat(digits, power))
            .otherwise(F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, F.lit(2), n), power))
        )

    return F.concat(F.when(d < 0, "-").otherwise(""), let(digits, place))


def js_number_text(json_text: Column) -> Column:
    """Text of a JSON number as JavaScript prints it (``1e3`` -> ``1000``, ``1.0`` -> ``1``).

    The fewest digits that give the same double, without an exponent from 1e-6
    up to, not including, 1e21.
    """

    def text(d: Column) -> Column:
        size = F.abs(d)
        tries = [F.format_string(f"%.{n}e", size) for n in (14, 15)]
        shortest = F.coalesce(*[F.when(t.cast("double") == size, t) for t in tries], F.format_string("%.16e", size))
        return (
            F.when((d == F.floor(d)) & (size < F.lit(1e15)), d.cast("bigint").cast("string"))
            .when(size == float("inf"), F.when(d < 0, "-Infinity").otherwise("Infinity"))
            .otherwise(let(shortest, lambda s: _number_layout(d, s)))
        )

    return let(json_text.cast("double"), text)


def _kind_of(json_text: Column) -> Column:
    head = F.substring(json_text, 1, 1)
    return (
        F.when(head == '"', F.lit("s"))
        .when(head == "[", F.lit("a"))
        .when(head == "{", F.lit("o"))
        .when(head.isin("t", "f"), F.lit("b"))
        .when(head == "n", F.lit("z"))
        .otherwise(F.lit("n"))
    )


def _elements(value: Column) -> Column:
    """The elements of an array value, or null for any other."""
    return F.try_variant_get(value, "$", "array<variant>")


# A string, or anything but an array's brackets. Neither part is tried twice, whatever the text's length.
_NOT_BRACKET = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^\[\]"]++'


def _leaves(value: Column, json_text: Column) -> Column:
    """What an array holds once nested arrays are opened, an empty one as null; any other value by itself.

    Every pass opens one level, in as many passes as brackets are open at once.
    """
    brackets = F.split(F.regexp_replace(json_text, _NOT_BRACKET, ""), "")
    depths = F.aggregate(
        brackets,
        F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")),
        lambda depth, bracket: let(
            depth["now"] + F.when(bracket == "[", 1).when(bracket == "]", -1).otherwise(0),
            lambda now: F.struct(now.alias("now"), F.greatest(depth["most"], now).alias("most")),
        ),
    )

    def opened(element: Column) -> Column:
        return let(
            _elements(element),
            lambda inner: F.when(inner.isNull(), F.array(element))
            .when(F.size(inner) == 0, F.array(F.parse_json(F.lit("null"))))
            .otherwise(inner),
        )

    levels = F.sequence(F.lit(1), depths["most"])
    nested = F.aggregate(levels, F.array(value), lambda values, _: F.flatten(F.transform(values, opened)))
    return F.when(json_text.startswith("["), nested).otherwise(F.array(value))


def _leaf_text(value: Column, json_text: Column) -> Column:
    """``String(value)`` of an element that is no array; null is empty there."""
    head = F.substring(json_text, 1, 1)
    return (
        F.when(head == '"', F.try_variant_get(value, "$", "string"))
        .when(head.isin("t", "f"), json_text)
        .when(head == "n", F.lit(""))
        .when(head == "{", F.lit("[object Object]"))
        .otherwise(js_number_text(json_text))
    )


def _key(value: Column) -> Column:
    """Item key ``kind || text`` of a value, an array's text being that of its leaves joined by ','; JSON null has key 'z'."""

    def key(json_text: Column) -> Column:
        texts = F.transform(_leaves(value, json_text), lambda leaf: let(F.to_json(leaf), lambda j: _leaf_text(leaf, j)))
        return F.concat(_kind_of(json_text), F.array_join(texts, ","))

    return let(F.to_json(value), key)


def key_is_truthy(key: Column) -> Column:
    """JavaScript truthiness of an item key: '', 0, false and null are falsy."""
    return ~key.isin("s", "n0", "bfalse", "z")


def key_text(key: Column) -> Column:
    """Identifier text of an item key."""
    return F.substring(key, 2, 1 << 30)


def payload_items(df: DataFrame, details: str = "details", out: str = "_items") -> DataFrame:
    """Add ``out``: a struct with, per rule, the item keys it contributes, before deduplication.

    Works in stages so that each payload is parsed once. Names are nearly always
    strings, whose keys are their own text: a field that holds a string or a list of
    strings is read as such. Only other values are gathered in one list, whose keys
    are then made by one expression. A payload that is not a strict JSON object yields
    empty arrays for every rule.
    """
    df = with_strict_json(df, details, "_p_obj", only_when=is_object_text(F.col(details)))
    fields = {"file_id": "file_id", "id": "id", "file_ids": "file_ids", "files_array": "files", "files_string": "files", "what": "what", "session_id": "session_id"}
    listed = ("file_ids", "files_array")
    df = df.select(
        *[c for c in df.columns if c != "_p_obj"],
        "_p_obj",
        *[F.try_variant_get("_p_obj", f"$.{field}", "variant").alias(f"_p_{field}") for field in dict.fromkeys(fields.values())],
    )

    def texts(rule: str) -> Column:
        """The keys of a field that holds nothing but strings, else null."""
        value = F.col(f"_p_{fields[rule]}")
        if rule in listed:
            strings = F.transform(F.try_variant_get(value, "$", "array<string>"), lambda s: F.coalesce(F.concat(F.lit("s"), s), F.lit("z")))
            return F.when(F.schema_of_variant(value) == "ARRAY<STRING>", strings)
        return F.when(F.schema_of_variant(value) == "STRING", F.array(F.concat(F.lit("s"), F.try_variant_get(value, "$", "string"))))

    df = df.withColumn("_p_t", F.struct(*[texts(rule).alias(rule) for rule in RULES]))

    def others(rule: str) -> Column:
        """The values of any other field that the rule takes, with the rule's name."""
        value = F.col(f"_p_{fields[rule]}")
        values = _elements(value) if rule in listed else F.array(value)
        if rule == "files_string":
            values = F.when(_elements(value).isNull(), values)
        wanted = value.isNotNull() & F.col(f"_p_t.{rule}").isNull()
        taken = F.when(wanted, F.transform(values, lambda v: F.struct(F.lit(rule).alias("rule"), v.alias("v"))))
        return F.coalesce(taken, F.array().cast("array<struct<rule:string,v:variant>>"))

    df = df.withColumn("_p_v", F.concat(*[others(rule) for rule in RULES]))
    df = df.withColumn("_p_k", F.transform("_p_v", lambda c: F.struct(c["rule"].alias("rule"), _key(c["v"]).alias("key"))))

    def keys(rule: str) -> Column:
        return F.coalesce(F.col(f"_p_t.{rule}"), F.transform(F.filter("_p_k", lambda k: k["rule"] == rule), lambda k: k["key"]))

    # A string of files names one in each piece between spaces.
    pieces = F.flatten(F.transform(F.filter(keys("files_string"), lambda k: k.startswith("s")), lambda k: F.split(key_text(k), " ")))
    found = {
        "file_id": F.filter(keys("file_id"), key_is_truthy),
        "id": F.filter(keys("id"), lambda k: k.startswith("s") & k.contains(".")),
        "file_ids": keys("file_ids"),
        "files_array": keys("files_array"),
        "files_string": F.transform(F.filter(pieces, lambda p: p.rlike(r"(?U)\S")), lambda p: F.concat(F.lit("s"), p)),
        "what": F.filter(keys("what"), key_is_truthy),
        "session_id": F.filter(keys("session_id"), key_is_truthy),
    }
    df = df.withColumn(out, F.struct(*[found[rule].alias(rule) for rule in RULES]))
    return df.drop("_p_obj", "_p_t", "_p_v", "_p_k", *[f"_p_{field}" for field in fields.values()])


def distinct_item_keys(items: dict[str, Column], rules: tuple[str, ...] = RULES) -> Column:
    """Item keys of the chosen rules in order, first occurrences kept."""
    return F.array_distinct(F.concat(*[items[r] for r in rules]))


def identifiers_from_keys(keys: Column) -> Column:
    """Identifier texts of the truthy keys, in order."""
    return F.transform(F.filter(keys, key_is_truthy), key_text)


def trace_hash(text: Column, digits: int = TRACE_ID_DIGITS) -> Column:
    """First ``digits`` lower-case hex digits of the MD5 of the UTF-8 text."""
    return F.substring(F.md5(text), 1, digits)


def trace_ids_text(identifiers: Column, digits: int = TRACE_ID_DIGITS) -> Column:
    """Distinct hashes of the identifiers joined by one space; '' for none."""
    return F.array_join(F.array_distinct(F.transform(identifiers, lambda x: trace_hash(x, digits))), " ")

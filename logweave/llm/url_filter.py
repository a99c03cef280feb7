"""Allowing and blocking URLs: site rules first, a character model for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import materialized

# Characters that the models tell apart: digits count as one, and what is not listed as another.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?=&%:#"
SYMBOLS = len(ALPHABET) + 2  # also: start or end, and any other character

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path; both empty without a scheme."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, whole, 1), UPPER, LOWER), F.regexp_extract(url, whole, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls; a rule fits its host and all subdomains."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def trigrams(url: Column) -> Column:
    """Each of the url's characters, and its end, with the two before it, as one number.

    Characters are numbers below ``SYMBOLS``, and 0 is what lies outside the url.
    """
    plain = F.translate(F.translate(url, UPPER, LOWER), "123456789", "000000000")
    known = F.regexp_replace(plain, f"[^{ALPHABET.replace('-', '')}-]", "~")
    codes = F.transform(
        F.filter(F.split(known, ""), lambda c: c != ""),
        lambda c: F.when(c == "~", SYMBOLS - 1).otherwise(F.instr(F.lit(ALPHABET), c)),
    )
    edge = F.array(F.lit(0))
    # Three shifted copies, zipped: an index into ``codes`` would compute them again for every character.
    before = F.zip_with(F.slice(F.concat(edge, edge, codes), F.lit(1), F.length(url) + 1), F.concat(edge, codes), lambda a, b: a * SYMBOLS + b)
    return F.zip_with(before, F.concat(codes, edge), lambda ab, c: (ab * SYMBOLS + c).cast("int"))


def _context_counts(counts: DataFrame, label: str, n: int) -> tuple[DataFrame, DataFrame]:
    """Of one label's trigram counts: per last ``n`` characters the count, and their context's count and kinds."""
    grams = counts.where(F.col("accepted") == (label == "a")).groupBy((F.col("gram") % SYMBOLS**n).alias(f"g{n}")).agg(F.sum("n").alias(f"{label}{n}"))
    context = grams.groupBy(F.floor(F.col(f"g{n}") / SYMBOLS).alias(f"c{n}")).agg(
        F.sum(f"{label}{n}").alias(f"{label}t{n}"), F.count(F.lit(1)).alias(f"{label}k{n}")
    )
    return grams, context


def log_ratios(counts: DataFrame) -> list[float]:
    """For every trigram: log of its probability in accepted URLs over that in rejected ones.

    ``counts`` has (accepted, gram, n). Probabilities back off from two
    characters of context to one and none, in the proportions of Witten and
    Bell: a context seen often, with few different successors, counts for
    itself, and a rare one relies on the shorter context. There are
    ``SYMBOLS ** 3`` trigrams, about 59,000, however many URLs there are.
    """
    grid = counts.sparkSession.range(SYMBOLS**3).withColumnRenamed("id", "gram")
    for label in "ar":
        p: Column = F.lit(1.0 / SYMBOLS)
        for n in (1, 2, 3):
            grams, context = _context_counts(counts, label, n)
            grid = grid.withColumn(f"g{n}", F.col("gram") % SYMBOLS**n).withColumn(f"c{n}", F.floor(F.col(f"g{n}") / SYMBOLS))
            grid = grid.join(grams, f"g{n}", "left").join(context, f"c{n}", "left")
            seen, total, kinds = (F.coalesce(F.col(c), F.lit(0)) for c in (f"{label}{n}", f"{label}t{n}", f"{label}k{n}"))
            p = F.when(total > 0, (seen + kinds * p) / (total + kinds)).otherwise(p)
        grid = grid.withColumn(f"p{label}", p)
    table = grid.select("gram", F.log(F.col("pa") / F.col("pr")).alias("ratio")).orderBy("gram")
    return [row.ratio for row in table.collect()]


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for each row of ``pages`` (page_id, url).

    The longest fitting rule decides, and ``score`` is null. Where none fits, ``score`` decides: the
    log-likelihood ratio of the whole URL under character models of the URLs
    that rules allow and block, per character. A URL passes from the score at
    which most rule-judged URLs, both kinds weighed equally, are told apart.
    If the rules allow or block no URL at all, nothing is learned and a URL
    without a rule passes, as does a null or empty one. Repeated rows are judged
    each; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, ruled = longest_rule(F.col("host"), F.col("path"), rules)
    parted = parted.withColumn("rule", rule).withColumn("_ruled", ruled)
    # Coding the characters costs most, so the codes are stored and every later step reads them.
    coded = materialized(parted.select("page_id", "host", "path", "rule", "_ruled", trigrams(F.coalesce("url", F.lit(""))).alias("_grams")))
    labelled = coded.where("_ruled is not null").select((F.col("_ruled") == "allow").alias("accepted"), "_grams")
    counts = materialized(
        labelled.select("accepted", F.explode("_grams").alias("gram")).groupBy("accepted", "gram").agg(F.count(F.lit(1)).alias("n"))
    )
    score = F.lit(None).cast("double")
    bar = 0.0
    kinds = {r.accepted: r.n for r in labelled.groupBy("accepted").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(kinds) == 2:
        ratios = F.split(F.lit(",".join(f"{x:.6g}" for x in log_ratios(counts))), ",").cast("array<double>")
        total = F.aggregate("_grams", F.lit(0.0), lambda s, g: s + F.element_at(ratios, g + 1))
        score = total / F.size("_grams")
        bar = _best_bar(labelled.select("accepted", F.round(score, 3).alias("score")), kinds)
    passes = F.coalesce(F.col("score") >= bar, F.lit(True)) | (F.size("_grams") == 1)
    return coded.withColumn("score", F.when(F.col("_ruled").isNull(), score)).select(
        "page_id", "host", "path", "rule",
        F.coalesce("_ruled", F.when(passes, "allow").otherwise("block")).alias("verdict"),
        "score",
    )


def _best_bar(scored: DataFrame, kinds: dict[bool, int]) -> float:
    """The score from which passing URLs agree best with the rules: halfway to the next lower one."""
    per_score = scored.groupBy("score").agg(
        F.sum(F.when(F.col("accepted"), 1.0 / kinds[True]).otherwise(-1.0 / kinds[False])).alias("gain")
    )
    gains = sorted((r.score, r.gain) for r in per_score.collect())
    best, bar, passed = float("-inf"), 0.0, 0.0
    for i in range(len(gains) - 1, -1, -1):
        passed += gains[i][1]
        if passed > best:
            best, bar = passed, (gains[i][0] + gains[max(0, i - 1)][0]) / 2
    return bar

"""URL filtering by rules, and by boosted trees where no rule applies.

A rule names a host and a path: it fits the host and its subdomains when the
URL's path begins with the rule's, and the longest fitting rule decides.  The
URLs that rules decide are labelled examples.  From them gradient-boosted
trees learn lexical features -- length, depth, digit ratio, character entropy,
parameters, and how often URLs with the same last host label or first path
segment are blocked -- and judge the URLs that no rule covers.

Training uses at most about ``SAMPLE`` labelled URLs.  A null URL, or one
without ``://``, has an empty host and path, fits no rule and is judged like
any other; without examples of both verdicts everything gets the one seen, or
``allow``.  All work is done by built-in functions and the JVM's trees.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.sources.tables import materialize

#: Verdict, host and path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SAMPLE = 20_000
FEATURES = ("length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "labels",
            "suffix_blocked", "section_blocked")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path, both empty without ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, rest, k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The verdict and text of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(found)
    return found


def _lexical(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    share = lambda c: (size - F.char_length(F.replace(url, c, F.lit("")))) / size
    letters = F.array_distinct(F.array_remove(F.split(url, ""), ""))
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    count = lambda pattern: F.char_length(url) - F.char_length(F.regexp_replace(url, pattern, ""))
    return df.select(
        "*", F.char_length(url).cast("double").alias("length"), (F.size(F.split("path", "/")) - 1).alias("depth"),
        (count("[0-9]") / size).alias("digit_ratio"), entropy.alias("entropy"), count("[?&]").alias("parameters"),
        count("-").alias("hyphens"), F.size(F.split("host", r"\.")).alias("labels"),
        F.substring_index("host", ".", -1).alias("suffix"), F.get(F.split("path", "/"), F.lit(1)).alias("section"))


def judge_urls(spark: SparkSession, pages: DataFrame, keep: Sequence[str] | None = None,
               rules: Sequence[tuple[str, str, str]] = RULES, sample: int = SAMPLE) -> DataFrame:
    """``pages`` (columns ``keep``, default all) with ``host``, ``path``, the
    ``rule`` that decided (or null) and the ``verdict``, allow or block."""
    made = {"host", "path", "rule", "verdict"}
    keep = [c for c in (pages.columns if keep is None else keep) if c.lower() not in made]
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.struct(*keep).alias("kept"), "url", host.alias("host"), path.alias("path"))
    urls = _lexical(urls.withColumn("decided", longest_rule(F.col("host"), F.col("path"), rules)))
    urls = materialize(urls, spark, "urls")
    known = urls.where("decided IS NOT NULL").withColumn("label", (F.col("decided.verdict") == "block").cast("double"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    only = F.lit("block" if set(counts) == {1.0} else "allow")
    if len(counts) < 2:
        return urls.select("kept.*", "host", "path", "decided.rule", F.coalesce("decided.verdict", only).alias("verdict"))

    # Both verdicts weigh the same in all, however many URLs the rules cover.
    total = sum(counts.values())
    known = known.withColumn("weight", F.when(F.col("label") == 1, total / 2 / counts[1.0]).otherwise(total / 2 / counts[0.0]))
    for name in ("suffix", "section"):
        rates = known.groupBy(name).agg(
            ((F.sum(F.col("label") * F.col("weight")) + 5) / (F.sum("weight") + 10)).alias(f"{name}_blocked"))
        fill = {f"{name}_blocked": 0.5}
        urls, known = (t.join(rates, name, "left").fillna(fill) for t in (urls, known))
    part = F.pmod(F.xxhash64("url", F.lit("trees")), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30))
    pack = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learn = materialize(known.where(part).select("label", "weight", *FEATURES), spark, "labelled_urls")
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=3, weightCol="weight").fit(pack.transform(learn))
    judged = model.transform(pack.transform(urls))
    verdict = F.coalesce("decided.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return judged.select("kept.*", "host", "path", "decided.rule", verdict.alias("verdict"))

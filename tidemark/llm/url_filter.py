"""Allow and block decisions for web addresses.

Rules come first: each names a host, with all its subdomains, and the start of
a path. Where no rule fits, gradient-boosted trees decide from the address
alone: its length, depth, share of digits, character entropy, parameters, and
how often hosts of the same ending were blocked. They learn from labelled
addresses.

All steps are DataFrame operations on JVM functions.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_parquet, written

# (host and path, verdict)
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"))
# Most labelled addresses that the trees learn from.
SAMPLE_ROWS = 20_000
ENDING_PRIOR = 20
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "hyphens", "ending_blocked"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, or null."""
    found = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def entropy(text: Column) -> Column:
    """Bits per character over letters, digits and common marks."""
    size = F.greatest(F.length(text), F.lit(1))
    total = F.lit(0.0)
    for c in string.ascii_lowercase + string.digits + "-._/?=&%":
        share = (F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))) / size
        total = total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    return total


def _described(urls: DataFrame, url_col: str) -> DataFrame:
    """Add host, path, ending and the lexical features; a null address counts as empty."""
    host, path = split_url(F.col(url_col))
    url = F.lower(F.coalesce(F.col(url_col), F.lit("")))
    count = lambda text, marks: F.length(text) - F.length(F.translate(text, marks, ""))
    return urls.withColumns({"host": host, "path": path}).withColumns({
        "ending": F.substring_index("host", ".", -2),
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": count(F.col("path"), "/").cast("double"),
        "digits": count(url, string.digits) / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(url), "parameters": count(url, "=").cast("double"),
        "hyphens": count(F.col("host"), "-").cast("double")})


def judge_urls(urls: DataFrame, labelled: DataFrame, url_col: str = "url",
               rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the rows of ``urls``; columns of these names are replaced.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1) and at most a bounded
    number of rows. If it names one class only, all addresses without a rule
    get that class; if it is empty, they are allowed.
    """
    columns = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    own = urls.select(F.struct(*columns).alias("_row"), F.col(url_col).alias("_url"))
    sample = written(_described(labelled.select("url", F.col("blocked").cast("double").alias("blocked")), "url"))
    mean, kinds = sample.agg(F.avg("blocked"), F.count_distinct("blocked")).first()
    prior = F.lit(float(mean or 0.0))
    # One row per ending of the bounded sample.
    endings = sample.groupBy("ending").agg(
        ((F.sum("blocked") + ENDING_PRIOR * prior) / (F.count("*") + ENDING_PRIOR)).alias("ending_blocked"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    with_endings = lambda df: assembler.transform(
        df.join(F.broadcast(endings), "ending", "left").withColumn("ending_blocked", F.coalesce("ending_blocked", prior)))
    described = _described(own, "_url")
    if kinds == 2:
        trees = GBTClassifier(labelCol="blocked", maxIter=12, maxDepth=4, seed=7).fit(with_endings(sample))
        scored = trees.transform(with_endings(described))
        blocked = vector_to_array("probability")[1] >= 0.5
    else:
        scored, blocked = described, prior >= 0.5
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == name, F.lit(verdict)) for name, verdict in rules], F.lit(None))
    return scored.withColumn("rule", rule).select("_row.*", "host", "path", "rule", F.coalesce(
        by_rule, F.when(blocked, "block").otherwise("allow")).alias("verdict"))


def labelled_by_rules(urls: DataFrame, url_col: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
                      limit: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``limit`` addresses that the rules decide, as labelled rows: those with the smallest hash."""
    host, path = split_url(F.col(url_col))
    rule = matching_rule(host, path, rules)
    return urls.select(F.col(url_col).alias("url"), F.when(
        rule.isin([name for name, verdict in rules if verdict == "block"]), 1).when(rule.isNotNull(), 0).alias("blocked")) \
        .where("blocked IS NOT NULL").orderBy(F.xxhash64("url"), "url").limit(limit)


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for all ``pages``; the trees learn from addresses that the rules decide."""
    pages = read_parquet(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, labelled_by_rules(pages)).drop("url")

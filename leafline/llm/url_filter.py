"""Allow or block pages by their URL: operator rules first, then a learned judgment.

A rule names a host and the start of a path; the longest rule that fits a URL
decides.  All other URLs are judged by gradient-boosted trees on lexical
features, trained from labelled URLs.  Everything runs on SQL functions and MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, saved, text_or_empty

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Words that name unwanted sites; a host name that holds one between dots or hyphens labels its URL.
UNWANTED = ("ads", "adserver", "bets", "casino", "loans", "pills", "poker", "porn", "replica", "track", "tracker", "xxx")
# At most so many labelled URLs train the trees.
TRAINING_URLS = 20_000
FEATURES = (
    "url_chars", "host_chars", "host_parts", "host_hyphens", "longest_part", "path_depth", "digit_share",
    "host_entropy", "url_entropy", "parameters", "suffix_blocked", "suffix_seen",
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A-Z lower-cased."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, or null.  A rule holds for its host and all subdomains."""
    fitting = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        fitting.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Shannon entropy of the text's characters, in bits; 0 for an empty text."""
    length = F.length(text).cast("double")

    def add(total: Column, char: Column) -> Column:
        share = (length - F.length(F.replace(text, char, F.lit("")))) / length
        return total - share * F.log2(share)

    chars = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.aggregate(chars, F.lit(0.0), add)


def suffix_of(host: Column) -> Column:
    """The last two parts of a host name."""
    return F.substring_index(host, ".", -2)


def with_features(urls: DataFrame, suffixes: DataFrame, labelled: bool = False) -> DataFrame:
    """Add the lexical features to rows of url, host and path.

    ``suffixes`` has how many labelled URLs each host suffix has (seen) and how
    many of them are unwanted (bad).  Rows that are ``labelled`` are among them
    and leave themselves out, so that trees do not learn from a row's own label.
    """
    bad = F.coalesce("bad", F.lit(0.0)) - (F.col("label") if labelled else F.lit(0.0))
    seen = F.coalesce("seen", F.lit(0)) - F.lit(int(labelled))
    url, parts = F.col("url"), F.split("host", r"\.")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    features = {
        "url_chars": F.length(url), "host_chars": F.length("host"), "host_parts": F.size(parts),
        "host_hyphens": F.length("host") - F.length(F.translate("host", "-", "")),
        "longest_part": F.array_max(F.transform(parts, F.length)),
        "path_depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")),
        "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "host_entropy": entropy(F.col("host")), "url_entropy": entropy(url),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "suffix_blocked": (bad + 1) / (seen + 2), "suffix_seen": F.log1p(seen),
    }
    joined = urls.withColumn("suffix", suffix_of(F.col("host"))).join(suffixes, "suffix", "left")
    return joined.withColumns({name: value.cast("double") for name, value in features.items()}).drop("suffix", "bad", "seen")


def label_by_words(host: Column, words: Sequence[str] = UNWANTED) -> Column:
    """1 if a part of the host name is one of the words, else 0."""
    return host.rlike(r"(^|[.-])(" + "|".join(words) + r")([.-]|$)").cast("double")


def fit_url_trees(labelled: DataFrame, limit: int = TRAINING_URLS, seed: int = 7) -> tuple[GBTClassificationModel | None, DataFrame]:
    """Train on rows of url, host, path and label (1: block), on at most ``limit`` distinct URLs drawn by hash.

    Returns the trees and the suffix statistics they need, which cover all
    labelled URLs.  A URL with both labels counts as one to block.  Without two
    kinds of labels there is nothing to learn, and the trees are None.
    """
    known = labelled.filter("label is not null").groupBy("url").agg(
        F.first("host").alias("host"), F.first("path").alias("path"), F.max("label").alias("label"))
    sample = saved(known.orderBy(F.xxhash64("url", F.lit(seed)), "url").limit(limit))
    suffixes = saved(known.groupBy(suffix_of(F.col("host")).alias("suffix")).agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("seen")))
    if sample.select("label").distinct().count() < 2:
        return None, suffixes
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(sample, suffixes, labelled=True))
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=10, maxDepth=4, stepSize=0.3, seed=seed)
    return trees.fit(saved(rows.select("features", "label"))), suffixes


def judge_urls(
    pages: DataFrame, labelled: DataFrame | None = None, url: str = "url", rules: Sequence[tuple[str, str]] = RULES,
    training_urls: int = TRAINING_URLS,
) -> DataFrame:
    """Add host, path, rule, ``block_score`` and verdict (allow or block) to every row.

    ``labelled`` has url and label (1: block); without it, the pages' own URLs
    are labelled by words in their host names.  A null url, or one without
    ``://``, has an empty host and path, is under no rule and is allowed.
    Columns of these names are replaced.
    """
    names = {"host": host_of(F.col("_url")), "path": path_of(F.col("_url"))}
    rows = pages.drop("host", "path", "rule", "block_score", "verdict").withColumn("_url", text_or_empty(url)).withColumns(names)
    if labelled is None:
        known = rows.select(F.col("_url").alias("url"), "host", "path").filter("host != ''").withColumn("label", label_by_words(F.col("host")))
    else:
        known = labelled.select(F.col("url").alias("_url"), F.col("label").cast("double").alias("label")).withColumns(names).withColumnRenamed("_url", "url")
    trees, suffixes = fit_url_trees(known, training_urls)
    kept = F.struct(*[F.col(c) for c in rows.columns]).alias("_row")
    scored = with_features(rows.select(kept, F.col("_url").alias("url"), "host", "path"), suffixes)
    if trees is None:
        scored = scored.withColumn("_score", F.lit(0.0))
    else:
        scored = trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(scored)).withColumn(
            "_score", vector_to_array("probability")[1])
    rule = rule_for(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules for x in pair]) if rules else F.lit(None)
    judged = scored.select("_row.*", "_score").withColumns({"rule": rule, "block_score": F.when(F.col("host") == "", 0.0).otherwise(F.col("_score"))})
    return judged.withColumn("verdict", F.coalesce(
        verdicts[F.col("rule")], F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))).drop("_url", "_score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_corpus(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")

"""Allow or block URLs by rules, and by what blocked URLs look like where no rule fits.

Rules name a host, with all its subdomains, and the beginning of a path; the
longest that fits decides. The URLs they decide are the labels for gradient-
boosted trees on lexical features, which judge the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (verdict, host, path)
RULES = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)
# Labelled URLs that the trees are fitted on, at most, drawn by hash.
FITTED_URLS = 20_000
TREES, DEPTH = 12, 4
# Both verdicts weigh the same in fitting, so 0.5 means nothing speaks for either. A wrong block loses a page: be sure.
BLOCKED_FROM = 0.7
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "longest_label", "suffix_share"]


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features of the URL's own characters; a null URL counts as an empty one."""
    url = F.coalesce(url, F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    characters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(F.filter(characters, lambda c: c != ""), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c)))
    labels = F.split(host, r"\.")
    return {
        "length": n.cast("double"), "depth": F.size(F.filter(F.split(path, "/"), lambda p: p != "")).cast("double"), "digits": count("[0-9]") / n,
        "entropy": entropy, "parameters": count("[?&][^=&#]*="), "labels": F.size(labels).cast("double"), "hyphens": count("-"),
        "longest_label": F.array_max(F.transform(labels, F.length)).cast("double"),
    }


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for the url of every page.

    ``rule`` is the host and path of the rule that decided, null where the trees did;
    ``blocked_score`` is then their probability, from ``BLOCKED_FROM`` on the URL is blocked. If the rules decide no URL, or all
    alike, there is nothing to learn: the others get the verdict of the most, allow by
    default. A null url, or one without ://, has an empty host and path.
    """
    url = F.col("url").cast("string")
    rows = pages.select("page_id", url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("by_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    suffix = F.element_at(F.split("host", r"\."), -1)
    rows = rows.select("*", suffix.alias("suffix"), *(c.alias(n) for n, c in lexical_features(F.col("url"), F.col("host"), F.col("path")).items()))
    labelled = rows.where("by_rule is not null").withColumn("blocked", (F.col("by_rule.verdict") == "block").cast("double"))
    count, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    decided = rows.select("page_id", "host", "path", "by_rule", "suffix", *FEATURES[:-1])
    if not 0 < blocked < count:
        other = "block" if count and blocked == count else "allow"
        return decided.select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", F.lit(other)).alias("verdict"), F.lit(None).cast("double").alias("blocked_score"))
    share = int(2**20 * min(1.0, 0.95 * FITTED_URLS / count))
    drawn = labelled.where(F.pmod(F.xxhash64("page_id"), F.lit(2**20)) < share)
    # A last label that is always blocked, or never, says more about the rules than about URLs: its hosts
    # teach the trees nothing, unless there are no others.
    half = (F.pmod(F.xxhash64("host"), F.lit(2)) == 0).alias("half")
    by_suffix = drawn.groupBy("suffix", half).agg(F.count("*").alias("n"), F.sum("blocked").alias("bad"))
    mixed = by_suffix.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).where("bad > 0 and bad < n")
    count, blocked = mixed.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0.0))).first()
    if count:
        drawn = drawn.join(F.broadcast(mixed.select("suffix")), "suffix", "left_semi")
    else:
        count, blocked = drawn.agg(F.count("*"), F.sum("blocked")).first()
    # The share of blocked URLs by last label. A URL to fit on gets it from the hosts of the other half, or
    # the trees would learn the share of its own label.
    smoothed = ((F.sum("bad") + 10 * blocked / count) / (F.sum("n") + 10)).alias("suffix_share")
    of_others = by_suffix.groupBy("suffix", (~F.col("half")).alias("half")).agg(smoothed)
    of_all = mixed.groupBy("suffix").agg(smoothed)
    with_share = lambda df, shares, on: df.join(F.broadcast(shares), on, "left").fillna({"suffix_share": blocked / count})  # a row or two for each last label
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    weight = F.when(F.col("blocked") == 1, (count - blocked) / count).otherwise(blocked / count)  # both verdicts weigh the same
    fitted = with_share(drawn.withColumn("half", half), of_others, ["suffix", "half"]).withColumn("weight", weight)
    trees = GBTClassifier(featuresCol="features", labelCol="blocked", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7)
    model = trees.fit(vector.transform(fitted).select("features", "blocked", "weight"))
    judged = model.transform(vector.transform(with_share(decided, of_all, "suffix")))
    score = F.element_at(vector_to_array("probability"), 2)
    verdict = F.coalesce("by_rule.verdict", F.when(score >= BLOCKED_FROM, "block").otherwise("allow"))
    score = F.when(F.col("by_rule").isNull(), score)
    return judged.select("page_id", "host", "path", "by_rule.rule", verdict.alias("verdict"), score.alias("blocked_score"))

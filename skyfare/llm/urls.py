"""URL filter: listed rules decide where they apply, boosted trees on lexical features elsewhere.

The urls that a rule decides are the labelled ones: the trees learn from them
what blocked and allowed urls look like. All features are DataFrame
expressions, and the trees are Spark ML's.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.boosting import fit_trees, tree_probability
from skyfare.session import stored

FEATURES = ["url_chars", "host_chars", "labels", "depth", "digit_share", "entropy", "parameters", "hyphens",
            "suffix_blocked", "suffix_known", "section_blocked", "section_known"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of ``url``; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or one above it and begins the path; else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        found.append(F.when(fits & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features of each ``url`` that need no other row, its host's suffix and its path's first part."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.array_distinct(F.filter(F.split(url, ""), lambda c: c != ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    return urls.select(
        "*", F.length(url).cast("double").alias("url_chars"), F.length("host").cast("double").alias("host_chars"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        F.size(F.split("path", "/")).cast("double").alias("depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / size).alias("digit_share"),
        F.aggregate(chars, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))).alias("entropy"),
        F.length(F.regexp_replace(url, "[^=]", "")).cast("double").alias("parameters"),
        F.length(F.regexp_replace("host", "[^-]", "")).cast("double").alias("hyphens"),
        F.substring_index("host", ".", -1).alias("suffix"),
        F.regexp_extract("path", "^/([^/]*)/", 1).alias("section"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               sample: int = 20_000) -> DataFrame:
    """``(id, host, path, rule, verdict, block_probability)`` per row.

    ``rules`` maps ``host/path`` to "allow" or "block", a curated list. The
    trees learn from at most ``sample`` different urls that rules decide, those
    with the smallest hashes; how often a suffix or section is blocked is counted
    on all rows that rules decide. Null urls have an empty host and path and are judged like
    any other; repeated rows get equal verdicts.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), host.alias("host"),
                        path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"]).cast("double")
    known = urls.where("rule is not null").select("url", "host", "path", blocked.alias("blocked"))
    learnt = stored(lexical_features(known.distinct().orderBy(F.xxhash64("url"), "url").limit(sample)), "labelled-urls")

    # How often the labelled urls of a suffix or section were blocked, drawn towards a half where there are few.
    seen_parts = stored(lexical_features(known).groupBy("suffix", "section")
                        .agg(F.sum("blocked").alias("_b"), F.count(F.lit(1)).alias("_n")), "url-parts")
    counts = {part: stored(seen_parts.groupBy(part).agg(F.sum("_b").alias("_b"), F.sum("_n").alias("_n")), f"url-{part}")
              for part in ("suffix", "section")}

    def with_statistics(rows: DataFrame) -> DataFrame:
        for part, seen in counts.items():
            rows = (rows.join(seen, part, "left").fillna(0, ["_b", "_n"])
                    .withColumn(f"{part}_blocked", (F.col("_b") + 5) / (F.col("_n") + 10))
                    .withColumn(f"{part}_known", F.log1p("_n")).drop("_b", "_n"))
        return rows

    model = fit_trees(stored(with_statistics(learnt).select(*FEATURES, "blocked"), "url-features"), FEATURES, "blocked")
    judged = tree_probability(with_statistics(lexical_features(urls)), model, FEATURES, "block_probability")
    block = F.coalesce(F.when(F.col("rule").isNotNull(), blocked == 1), F.col("block_probability") > 0.5)
    return judged.select("id", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"),
                         "block_probability")

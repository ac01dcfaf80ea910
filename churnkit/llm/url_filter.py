"""Judges URLs: by rules for hosts and paths, else by what labelled pages have taught.

FP-growth finds combinations of URL parts that nearly always belong to
pages labelled bad. Parts that stand on exactly the same labelled pages are
mined as one item, and a URL with any of them has that item: the rules find
the same URLs, but a long URL on many pages does not give a rule for every
selection of its parts. Each combination is listed under its rarest item; a
URL is held against the combinations listed under its own items only. URLs
that consist of the same parts are judged once, however many there are.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.session import cut_lineage

MIN_CONFIDENCE = 0.8
MIN_SUPPORT = 0.001
#: A combination needs so many labelled pages, however few there are in all.
MIN_PAGES = 25
BAD = "label=bad"


@dataclass(frozen=True)
class Rule:
    """Applies to a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def with_parts(pages: DataFrame, url_col: str) -> DataFrame:
    """Adds host and path; both are empty if the URL is null or has no ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return pages.withColumns({"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path})


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct labels of a host and words of a path, each marked with where it stands; numbers are left out."""
    words = F.concat(
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x)),
        F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}-]+"), lambda x: F.concat(F.lit("path="), x)),
    )
    return F.array_sort(F.array_distinct(F.filter(words, lambda x: x.rlike(r"=.*\p{L}"))))


def shared_items(pages: DataFrame, support: float) -> DataFrame:
    """Each token on at least ``support`` of the pages, with the first of the tokens that occur on exactly the same ones as ``item``."""
    kinds = pages.groupBy("tokens").agg(F.count(F.lit(1)).alias("n"))
    names = [F.bit_xor(F.xxhash64("tokens", F.lit(k))).alias(f"name{k}") for k in range(2)]
    found = kinds.withColumn("token", F.explode("tokens")).groupBy("token").agg(F.sum("n").alias("n"), *names)
    same = found.filter(F.col("n") >= support * pages.count()).groupBy("n", "name0", "name1").agg(F.collect_list("token").alias("tokens"))
    return same.select(F.explode("tokens").alias("token"), F.array_min("tokens").alias("item"))


def with_items(kinds: DataFrame, items: DataFrame) -> DataFrame:
    """Adds the distinct items of each list of tokens; lists without any are left out."""
    listed = kinds.withColumn("token", F.explode("tokens")).join(items, "token")
    return listed.groupBy("tokens").agg(F.array_sort(F.collect_set("item")).alias("items"))


def learned_combinations(pages: DataFrame, support: float) -> DataFrame:
    """Combinations of items of bad pages, each with its rarest item as ``item``.

    ``pages`` has items (null: none) and bad, one row for each labelled page.
    """
    own = F.coalesce("items", F.array().cast("array<string>"))
    items = pages.select(F.when(F.col("bad"), F.array_append(own, F.lit(BAD))).otherwise(own).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(items)
    rules = model.associationRules.filter(F.col("consequent")[0] == BAD).select("antecedent", "confidence")
    frequency = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    listed = rules.withColumn("item", F.explode("antecedent")).join(frequency, "item")
    return listed.groupBy("antecedent", "confidence").agg(F.min(F.struct("freq", "item")).alias("rarest")).select("rarest.item", "antecedent", "confidence")


def learned_blocks(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The lists of tokens among ``rows`` that hold a learned combination, with the highest confidence."""
    pages = cut_lineage(rows.select("id", "tokens").join(known, "id"))
    n = pages.count()
    support = max(MIN_SUPPORT, MIN_PAGES / max(n, 1))
    if support > 1:
        return rows.sparkSession.createDataFrame([], "tokens array<string>, confidence double")
    items = cut_lineage(shared_items(pages, support))
    # Read from a written table, so that Spark can split the pages of a very frequent URL.
    known_items = cut_lineage(with_items(pages.select("tokens").distinct(), items))
    labelled = pages.join(known_items, "tokens", "left")
    combinations = learned_combinations(labelled, support)
    matches = (
        with_items(rows.select("tokens").distinct(), items)
        .withColumn("item", F.explode("items"))
        .join(combinations, "item")
        .filter(F.size(F.array_except("antecedent", "items")) == 0)
        .groupBy("tokens")
        .agg(F.max("confidence").alias("confidence"))
    )
    return cut_lineage(matches)


def judge_urls(pages: DataFrame, labels: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: id, host, path, rule, verdict, confidence.

    ``labels`` has id_col and bad (boolean). The longest rule that fits
    decides; if none does, a URL is blocked if it holds a learned
    combination, whose confidence is given, and allowed otherwise. Null
    URLs and such without ``://`` have an empty host and path and are
    allowed. Ids may repeat or be null; contradicting labels of an id count as bad.
    An empty table gives no rows.
    """
    rows = with_parts(pages.select(pages[id_col].alias("id"), pages[url_col].alias("url")), "url").withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labels.filter(F.col(id_col).isNotNull() & F.col("bad").isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max("bad").alias("bad"))
    matches = learned_blocks(rows, known)

    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))
    host, path = F.col("host"), F.col("path")
    rule = F.coalesce(*(F.when(r.fits(host, path), F.lit(r.host + r.path)) for r in by_length), F.lit(None).cast("string"))
    given = F.coalesce(*(F.when(r.fits(host, path), F.lit(r.verdict)) for r in by_length), F.lit(None).cast("string"))
    return (
        rows.join(matches, "tokens", "left")
        .withColumn("rule", rule)
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "rule",
            F.coalesce(given, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
            F.when(F.col("rule").isNull(), F.col("confidence")).alias("confidence"),
        )
    )

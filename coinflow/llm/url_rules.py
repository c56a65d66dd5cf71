"""Blocking web addresses by a curated list and by rules mined from it.

Addresses that the list decides are labelled examples.  FP-growth finds
combinations of address tokens that go with a verdict; those with enough
support and confidence, and no simpler rule that is as sure, become rules
for the addresses on which the list is silent.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored

BLOCK, ALLOW = "block", "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path with its first slash, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and begins the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of the host and the path, marked by where they stand."""
    words = lambda text, mark: F.transform(F.filter(F.split(text, r"[^\p{L}]+"), lambda t: t != ""),
                                           lambda t: F.concat(F.lit(mark), F.lower(t)))
    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def _key(tokens: Column, known: list[str]) -> Column:
    """An address's tokens that are among the ``known`` ones, in order, with spaces between them."""
    return F.concat_ws(" ", F.array_sort(F.array_intersect(tokens, F.split(F.lit(" ".join(known)), " "))))


def _fitting(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """``key`` and ``tokens`` of every rule whose tokens are all in a key, through an inverted index from token to rules."""
    index = rules.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    return (keys.select("key").distinct().select("key", F.explode(F.split("key", " ")).alias("token")).join(index, "token")
            .groupBy("key", "tokens").count().where(F.col("count") == F.size("tokens")).select("key", "tokens"))


def _parts(tokens: Column, most: int) -> Column:
    """Lists of at most ``most`` tokens, so that any two tokens of an address share one."""
    half = most // 2
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(tokens) - 1) / half)), lambda i: F.slice(tokens, i.cast("int") * half + 1, half))
    pairs = F.flatten(F.transform(pieces, lambda one, i: F.transform(F.slice(pieces, i + 2, F.size(pieces)), lambda two: F.concat(one, two))))
    return F.when(F.size(tokens) <= most, F.array(tokens)).otherwise(pairs)


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8,
               most_tokens: int = 12) -> DataFrame:
    """Rules ``tokens``, ``verdict`` and ``confidence`` from rows with ``tokens`` and ``verdict``.

    A rule has one or two tokens, wherever they stand in an address.  Only
    tokens with enough support are mined.  The number of combinations doubles
    with each token, so an address with more than ``most_tokens`` of them is
    mined in parts.  Support and confidence are then counted on whole addresses.
    """
    least = min_support * labelled.count()
    # Each frequent token is in a share ``min_support`` of the addresses, so there are few.
    frequent = (labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
                .where(F.col("count") >= least).select("token").collect())
    seen = stored(labelled.select(_key(F.col("tokens"), sorted(r.token for r in frequent)).alias("key"), "verdict")
                  .groupBy("key", "verdict").count().where("key <> ''"), "addresses")
    items = (seen.select(F.explode(_parts(F.split("key", " "), most_tokens)).alias("part"), "verdict", "count")
             .select(F.concat("part", F.array("verdict")).alias("items"), F.explode(F.sequence(F.lit(1), F.col("count")))).select("items"))
    support = min(1.0, least / max(items.count(), 1))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(items).freqItemsets.where("size(items) in (2, 3)")
    verdicts = F.array(F.lit(BLOCK), F.lit(ALLOW))
    found = sets.where(F.arrays_overlap("items", verdicts)).select(F.array_sort(F.array_except("items", verdicts)).alias("tokens"))
    counts = _fitting(seen, found).join(seen, "key").groupBy("tokens").agg(
        F.sum("count").alias("all"), *[F.sum(F.when(F.col("verdict") == v, F.col("count")).otherwise(0)).alias(v) for v in (BLOCK, ALLOW)])
    rules = stored(counts.select("tokens", "all", F.explode(F.array(*[F.struct(F.lit(v).alias("verdict"), F.col(v).alias("n")) for v in (BLOCK, ALLOW)])).alias("r"))
                   .select("tokens", "r.verdict", (F.col("r.n") / F.col("all")).alias("confidence"), "r.n")
                   .where((F.col("n") >= least) & (F.col("confidence") >= min_confidence)).drop("n"), "rules")
    without_one = rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token")).select(
        "tokens", "verdict", "confidence", F.array_remove("tokens", F.col("token")).alias("simpler"))
    needless = (without_one.alias("r").join(rules.alias("s"), (F.col("r.simpler") == F.col("s.tokens"))
                                            & (F.col("r.verdict") == F.col("s.verdict"))
                                            & (F.col("s.confidence") >= F.col("r.confidence")))
                .select("r.tokens", "r.verdict").distinct())
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", **mining: float) -> DataFrame:
    """A verdict for every address: the id, ``host``, ``path``, ``rule``, ``verdict`` and ``mined``.

    ``rule`` is the list's rule that decided, or null; ``mined`` the tokens
    of the mined rule that did.  The surest mined rule wins, then the longer
    one, then the one that blocks.  Addresses that nothing fits are allowed,
    also null ones.  A row for each input row.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    urls = pages.select(id_col, host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path")))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    labelled = urls.where("rule is not null").select("tokens", listed.alias("verdict"))
    mined = stored(mine_rules(labelled, **mining), "mined")

    # Only frequent tokens are in rules, so this list is short, and addresses with the same tokens from it are matched once.
    known = [r.token for r in mined.select(F.explode("tokens").alias("token")).distinct().collect()]
    urls = urls.withColumn("key", F.when(F.col("rule").isNull(), _key(F.col("tokens"), known)))
    fits = _fitting(urls.where("key <> ''"), mined).join(mined, "tokens")
    best = fits.groupBy("key").agg(F.max(F.struct("confidence", F.size("tokens").alias("size"), "verdict", "tokens")).alias("best"))
    return urls.join(best, "key", "left").select(
        id_col, "host", "path", "rule", F.coalesce(listed, "best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.col("best.tokens").alias("mined"))

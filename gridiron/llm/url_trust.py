"""Allow or block web pages by URL rules, and judge other hosts by the link graph.

A page that a rule fits gets the rule's verdict.  For all others the host
decides: trust spreads from hosts that the rules allow along links
(personalised PageRank), and distrust spreads from hosts that they block
against the links, to those that link there.  A host is blocked if it has more
distrust than trust, and not just a trace of it.

Host edges come from the pages' links.  Each host is also joined both ways
with its parent domain, since a domain answers for its subdomains.  Endings
under which anybody can register a name, such as ``com`` and ``co.uk``, join nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path): the rule fits the host and its subdomains where the page's path starts with the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Share of a host's score that links pass on, and the error at which spreading stops.
DAMPING, TOLERANCE = 0.5, 1e-4
#: Distrust from which a host can be blocked, as a share of what each host would have if all had the same.
LEAST_DISTRUST = 0.01
#: Names that registries use below a country's ending (``co.uk``, ``com.au``): what stands before them is registered.
REGISTRY_NAMES = ("ac", "co", "com", "edu", "gob", "gouv", "gov", "ltd", "me", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host in small letters: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(host: str, path: str) -> Column:
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)


def with_rule(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``rule`` (the longest that fits, like ``example.net/en/``) and ``ruled`` (its verdict), null where none fits."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    pick = lambda value: F.coalesce(F.lit(None).cast("string"), *[F.when(_fits(host, path), F.lit(value(verdict, host, path))) for verdict, host, path in ordered])
    return pages.withColumns({"rule": pick(lambda _, host, path: host + path), "ruled": pick(lambda verdict, *_: verdict)})


def is_registered(host: Column) -> Column:
    """Whether a host name belongs to somebody: it is neither a top-level ending nor a registry's name below a country's."""
    return host.contains(".") & ~host.rlike(rf"^({'|'.join(REGISTRY_NAMES)})\.[a-z]{{2}}$")


def _host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(src, dst, n)``: links between different hosts, and each host with its parent domain."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]*)"""), F.lit(1))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    links = pages.select(F.col("host").alias("src"), F.explode(targets).alias("link")).select("src", url_host(link).alias("dst"))
    above = hosts.select(F.split("host", r"\.").alias("names")).select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size("names")), lambda i: F.array_join(F.slice("names", i, F.size("names")), "."))).alias("src")
    )
    above = above.distinct().withColumn("dst", F.regexp_extract("src", r"^[^.]*\.(.*)$", 1))
    above = above.where(is_registered(F.col("dst")))
    joined = links.unionByName(above).unionByName(above.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return joined.where("contains(src, '.') AND contains(dst, '.') AND src <> dst").groupBy("src", "dst").agg(F.count("*").alias("n"))


def host_trust(pages: DataFrame, folder: str) -> DataFrame:
    """``(host, trust, distrust, is_blocked)`` of every host that scores reach, from ``pages(host, html, ruled)``.

    Both scores start at the hosts of ruled pages, in proportion to their
    pages, and spread together in one pass per round.  After n rounds the error
    is at most DAMPING^n, which fixes the number of rounds.  Scores are written
    under ``folder`` every round.
    """
    spark = pages.sparkSession
    hosts = pages.where("host <> ''").groupBy("host").agg(F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    hosts.write.parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts")
    links = _host_edges(pages, hosts)
    spread = links.withColumn("kind", F.lit("trust")).unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n", F.lit("distrust").alias("kind")))
    spread.write.parquet(f"{folder}/links")
    spread = spark.read.parquet(f"{folder}/links")
    out = spread.groupBy("kind", "src").agg(F.sum("n").alias("all"))
    shares = spread.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("all")).alias("share"))
    shares.write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    allowed, blocked = hosts.agg(F.sum("allowed"), F.sum("blocked")).first()
    seeds = hosts.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("host"), (F.col("allowed") / max(allowed or 0, 1)).alias("seed")),
        F.struct(F.lit("distrust").alias("kind"), F.col("host"), (F.col("blocked") / max(blocked or 0, 1)).alias("seed")),
    )).alias("s")).select("s.*").where("seed > 0")
    scores = seeds.withColumnRenamed("seed", "score")
    for turn in range(math.ceil(math.log(TOLERANCE) / math.log(DAMPING))):
        passed = scores.join(shares, (scores.kind == shares.kind) & (scores.host == shares.src)).select(shares.kind, F.col("dst").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        scores = passed.unionByName(seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores.write.parquet(f"{folder}/scores-{turn}")
        scores = spark.read.parquet(f"{folder}/scores-{turn}")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    least = LEAST_DISTRUST / max(hosts.count(), 1)
    return scores.groupBy("host").agg(of("trust"), of("distrust")).withColumn("is_blocked", (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= least))


def judge_urls(pages: DataFrame, folder: str, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """One row per row of ``pages(page_id, url, html)``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    * A url that is null or has no ``://`` has an empty host and path.
    * Pages without a rule whose host no score reaches, or whose scores are equal, are allowed.
    * Null html has no links.  Repeated rows are judged each.
    * ``folder`` must be new and on storage that all executors share.
    """
    ruled = with_rule(pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), rules)
    trust = host_trust(ruled, folder)
    method = F.when(F.col("is_blocked"), "block").otherwise("allow")
    return ruled.drop("html").join(trust, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "trust", "distrust")

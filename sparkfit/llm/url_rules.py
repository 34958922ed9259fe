"""URL filter: a Bloom filter of listed canonical URLs, then an exact join that removes its false positives."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.links import build_bloom, maybe_listed


def canonical_host(url: str) -> F.Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*+)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def canonical_path(url: str) -> F.Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def judge_urls(pages: DataFrame, listed: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``listed(host, path, verdict)`` holds canonical URLs. An entry fits its host and all subdomains
    where the path starts with the entry's; the longest entry wins (then the longer host). ``rule`` is
    the entry's host and path, null where none fits, and the verdict is then ``otherwise``.

    Each distinct URL meets the listed hosts among its own host and that host's parents, and its path is
    cut to the lengths listed for them. Bloom filters of fixed size drop nearly all hosts and cuts that are
    not listed; the few left meet the list in equi-joins, so the list may be of any size and is never
    broadcast unless Spark finds it small.

    Null URLs and those without ``://`` have an empty host and path and fit no entry. Repeated rows get
    equal results; entries with a null part are ignored, and of repeated entries the smallest verdict
    holds. Columns of ``pages`` named like an added one are replaced.
    """
    listed = listed.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    judged = pages.withColumn("host", canonical_host(url_col)).withColumn("path", canonical_path(url_col)).drop("rule", "verdict")
    hosts = listed.groupBy(F.col("host").alias("rule_host")).agg(F.collect_set(F.length("path")).alias("lengths"))
    labels = hosts.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0]
    if labels is None:
        return judged.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(otherwise))

    whole = judged.select("host", "path").where("host != ''").distinct()
    own_labels = F.length("host") - F.length(F.replace("host", F.lit("."))) + 1
    parents = F.transform(F.sequence(F.lit(1), F.least(own_labels, F.lit(labels))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    placed = maybe_listed(whole.withColumn("rule_host", F.explode(parents)), F.col("rule_host"), build_bloom(hosts, "rule_host"))
    fitting = F.filter("lengths", lambda n: n <= F.length("path"))
    tries = (placed.join(hosts, "rule_host").withColumn("_length", F.explode(fitting))
             .select("host", "path", "rule_host", F.substring("path", F.lit(1), F.col("_length")).alias("rule_path")))
    mark = lambda host, path: F.xxhash64(F.length(host), host, path)
    bloom = build_bloom(listed.select(mark("host", "path").alias("mark")), "mark")
    hits = maybe_listed(tries, mark("rule_host", "rule_path"), bloom)
    entries = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    length = F.struct((F.length("rule_host") + F.length("rule_path")).alias("whole"), F.length("rule_host").alias("host"))
    found = (hits.join(entries, ["rule_host", "rule_path"]).groupBy("host", "path")
             .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), length).alias("_found"))
             .select("host", "path", "_found.*"))
    return judged.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))

"""URL filtering with host and path rules.

A rule has a host and a path.  It fits a URL whose host is the rule's or a
subdomain of it and whose path starts with the rule's.  Each URL is expanded
into all its host suffixes joined with its path prefixes (of the lengths that
occur in rules).  These meet the rules in an equi-join on a 32-bit hash; only
where the hashes agree are full SHA-256 digests compared.

Of several fitting rules the longest wins (host and path together), then the
one with the longer host, then ``block``.  A URL that no rule fits gets the
default verdict and a null rule; so does one that is null or has no ``://``,
whose host and path are empty.  Repeated rows are judged one by one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfit.llm.tables import clear_names, saved

BROADCAST_RULES = 1_000_000
"""Rule sets up to this many rows are broadcast; larger ones are shuffled."""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return _lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _short(expression: Column) -> Column:
    return F.shiftright(F.xxhash64(expression), 32).cast("int")


def _prepared(rules: DataFrame) -> DataFrame:
    """Rules with their hashes; of equal rules with both verdicts, ``block`` stays."""
    rule = F.concat(_lower(F.col("host")), F.col("path"))
    return (
        rules.where("host <> '' and path is not null and verdict is not null")
        .groupBy(rule.alias("_rule"))
        .agg(F.max("verdict").alias("_verdict"), F.max(F.length("host")).alias("_host_size"), F.max(F.length("path")).alias("_path_size"))
        .withColumn("_short", _short(F.col("_rule")))
        .withColumn("_digest", F.sha2("_rule", 256))
    )


def judge(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url", default: str = "allow") -> DataFrame:
    """Select ``keep`` and add ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``).  ``keep`` may not hold the four added names.
    """
    prepared = saved(_prepared(rules), "url-rules")
    size = prepared.count()
    lengths = sorted(r[0] for r in prepared.select("_path_size").distinct().collect())
    if 0 < size <= BROADCAST_RULES:
        prepared = F.broadcast(prepared)
    names = clear_names([], *[f"_k{i}" for i in range(len(keep))])
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    # prefixes of the lengths found in rules, as far as the path is that long
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    both = F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    wide = pages.select(
        F.monotonically_increasing_id().alias("_row"), *[F.col(c).alias(n) for c, n in zip(keep, names)],
        host(F.col(url)).alias("host"), path(F.col(url)).alias("path"),
    )
    expanded = wide.select("*", F.explode_outer(both).alias("_expression")).withColumn("_hash", _short(F.col("_expression")))
    found = expanded.join(
        prepared, (F.col("_hash") == F.col("_short")) & (F.sha2("_expression", 256) == F.col("_digest")), "left"
    )
    order = F.struct("_host_size", (F.col("_verdict") == "block").alias("blocks"), F.col("_rule").alias("rule"), F.col("_verdict").alias("verdict"))
    best = F.max(F.when(F.col("_rule").isNotNull(), F.struct(F.length("_rule").alias("size"), order.alias("rest"))))
    # the expressions of a row lie together, so each row is summed up before the shuffle
    one = found.groupBy("_row").agg(*[F.first(n).alias(n) for n in [*names, "host", "path"]], best.alias("_best"))
    return one.select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)], "host", "path", F.col("_best.rest.rule").alias("rule"),
        F.coalesce("_best.rest.verdict", F.lit(default)).alias("verdict"),
    )

"""Allow and block rules for URLs, by host and path.

A rule names a host and the beginning of a path.  It fits its host and all
subdomains, for URLs whose path begins like that.  Each URL is expanded into the
host suffixes and path prefixes that have the shape of some rule (as many labels,
a path as long).  Their digests' first bytes are looked up among those of all
rules, which drops nearly all of them, and whole digests confirm the rest.  Of
all rules that fit, the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_BYTES = 4
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case, port included) and path of a URL; both are
    empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _prefix(digest: Column) -> Column:
    return F.substring(digest, 1, PREFIX_BYTES)


def _prepared(rules: DataFrame) -> DataFrame:
    """One row for each host and path: of contradicting rules, the block holds."""
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    possible = ~F.col("host").rlike("[/?#]") & F.col("path").rlike("^(/|$)") & F.col("verdict").isNotNull()
    named = rules.where(possible).select(host.alias("host"), "path", "verdict")
    each = named.groupBy("host", "path").agg(F.max(F.col("verdict") == BLOCK).alias("blocks"))
    return each.select(
        F.concat("host", "path").alias("rule"),
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
        _labels(F.col("host")).alias("labels"),
        F.length("path").alias("path_chars"),
    ).withColumn("digest", _digest(F.col("rule")))


def judge(urls: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Rows with a column ``url``, and for each its ``host``, ``path``, the
    ``rule`` that decides (host and path as one text, null if none fits) and the
    ``verdict`` (``default`` if none fits).

    ``rules`` has host, path and verdict (allow or block).  Rules with a null, and
    those that no URL can fit (a path that doesn't begin with a slash), are left
    out.  Of rules that are equally long, the one with the longer host decides.  Each distinct place is judged once, however many rows have it.
    """
    host, path = host_and_path(F.col("url"))
    rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row"), host.alias("host"), path.alias("path"))
    rules = _prepared(rules)
    # At most as many shapes as the longest host and path of a rule allow.
    shapes = [tuple(x) for x in rules.select("labels", "path_chars").distinct().collect()]

    def expression(labels: int, chars: int) -> Column:
        fits = (_labels(F.col("host")) >= labels) & (F.length("path") >= chars)
        return F.when(fits, _digest(F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars))))

    tried = F.array(*[expression(*s) for s in sorted(shapes)]) if shapes else F.array().cast("array<binary>")
    places = rows.select("host", "path").distinct().select("host", "path", F.explode(F.array_compact(tried)).alias("digest"))
    known = rules.select(_prefix(F.col("digest")).alias("prefix")).distinct()
    hits = places.withColumn("prefix", _prefix(F.col("digest"))).join(known, "prefix", "left_semi")
    rank = F.struct(F.length("rule").alias("chars"), (-F.col("path_chars")).alias("less_path"), "rule", "verdict")
    best = hits.join(rules, "digest").groupBy("host", "path").agg(F.max(rank).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )

"""Allow and block rules for urls, applied by a sorted sweep over nested intervals.

A rule names a host and the start of a path and covers the host's subdomains.  Hosts are written
from the top-level domain down, so below one host the urls that a rule covers are one interval of
the sorted paths, and intervals either nest or lie apart.  Rules' starts and ends are sorted in
with the urls.  Each end names the rule that it returns to, as a stack of open rules
would, so a url's rule is the one named last before it: a running value of a window function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LAST = "\U0010FFFF"  # sorts after every other character
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host in lower case (ASCII letters only) and path of a url; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def reversed_host(host: str | Column) -> Column:
    """``a.example.org`` as ``org.example.a``."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", least_rows: int = 4096) -> DataFrame:
    """``pages`` with host, path, rule and verdict for each row's ``url``.

    ``rules`` has (host, path, verdict), each host and path once.  A rule fits its host and all subdomains if the
    url's path starts with the rule's; the longest one wins.  ``rule`` is its host and path, null if none fits,
    and the verdict is then ``default``.  A url that is null or has no ``://`` fits no rule.  Repeated
    rows each get their verdict; columns of ``pages`` that have a result's name are replaced.

    Each distinct url is swept once for each of its parent domains that has rules.  A domain with very many
    urls is swept in parts, each with all of the domain's rules; parts hold at least four times as many
    urls as rules, so this adds at most a quarter to the rows.
    """
    host, path = host_and_path("url")
    rows = pages.withColumns({"host": host, "path": path})
    known = rules.select(
        reversed_host(F.translate("host", _UPPER, _LOWER)).alias("domain"), F.col("path").alias("start"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict").alias("own"),
    )
    urls = rows.select("host", "path").distinct().withColumn("labels", F.split(reversed_host("host"), r"\."))
    domains = F.expr("transform(sequence(1, size(labels)), n -> array_join(slice(labels, 1, n), '.'))")
    ruled = known.groupBy("domain").agg(F.count(F.lit(1)).alias("rules"))
    spread = urls.select("host", "path", F.explode(domains).alias("domain")).join(ruled.select("domain"), "domain")
    parts = spread.groupBy("domain").agg(F.count(F.lit(1)).alias("urls")).join(ruled, "domain").select(
        "domain", F.ceil(F.col("urls") / F.greatest(F.lit(least_rows), 4 * F.col("rules"))).cast("int").alias("parts"))
    marks = _marks(known).join(parts, "domain").select("domain", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "at", "open")

    events = spread.join(parts, "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), "parts").cast("int").alias("part"), F.col("path").alias("at"), "host", F.lit(None).cast(marks.schema["open"].dataType).alias("open"),
    ).unionByName(marks.withColumn("host", F.lit(None).cast("string")))
    sweep = Window.partitionBy("domain", "part").orderBy("at", F.asc_nulls_first("host")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("open", F.last("open", ignorenulls=True).over(sweep)).where("host is not null and open.rule is not null")
    judged = swept.groupBy("host", F.col("at").alias("path")).agg(F.max("open").alias("open"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return rows.join(judged, ["host", "path"], "left").select(*kept, "host", "path", F.col("open.rule").alias("rule"), F.coalesce("open.verdict", F.lit(default)).alias("verdict"))


def _marks(known: DataFrame) -> DataFrame:
    """(domain, at, open): the places on each domain's sorted paths where the rule in force changes, and to which."""
    outer = known.select("domain", F.col("start").alias("outer_start"), F.col("own").alias("outer"))
    starts = known.select("domain", "start", F.explode(F.expr("transform(sequence(0, length(start)), n -> left(start, n))")).alias("outer_start"))
    around = starts.where("outer_start <> start").join(outer, ["domain", "outer_start"]).groupBy("domain", "start").agg(F.max("outer").alias("outer"))
    none = F.struct(F.lit(-1).alias("size"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return known.join(around, ["domain", "start"], "left").select("domain", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.col("own").alias("open")),
        F.struct(F.concat("start", F.lit(_LAST)).alias("at"), F.coalesce("outer", none).alias("open")),
    )).alias("mark")).select("domain", "mark.at", "mark.open")

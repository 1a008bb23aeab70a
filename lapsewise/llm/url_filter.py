"""Which pages may be used, by URL rules that also reach a page's aliases.

Rules name a host and the beginning of a path.  A page without a rule of its
own shares the fate of its aliases: the URLs that redirects, canonical links
and spelling variants join to it, found as connected components.  A block
spreads to all aliases unless a rule allows one of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.components import connected_components
from lapsewise.llm.tables import read, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def plain_url(url: Column) -> Column:
    """One spelling for the variants of a URL: no www, fragment, tracking parameters or closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(^|&)(utm_[a-z]+|ref|gclid|fbclid)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    address = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/$", ""))
    return F.concat(F.lit("https://"), address, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def declared_url(url: Column, html: Column, tag: str, attribute: str) -> Column:
    """The absolute URL that a page's tag points to; null without one."""
    found = F.regexp_extract(F.regexp_extract(html, tag, 0), attribute, 1)
    found = F.replace(found, F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*:", 0)
    return (F.when(found.contains("://"), found)
            .when(found.startswith("//"), F.concat(scheme, found))
            .when(found.startswith("/"), F.concat(scheme, F.lit("//"), url_host(url), found)))


def canonical_url(url: Column, html: Column) -> Column:
    return declared_url(url, html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""",
                        r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""")


def refresh_url(url: Column, html: Column) -> Column:
    return declared_url(url, html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""",
                        r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""")


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct ``rule``, ``verdict``; null without one."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def judged_pages(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``redirects`` may add known redirects as ``source`` and ``target`` URLs.  A page's own longest rule
    decides.  Without a rule, a page is blocked if one of its aliases is blocked by rule and none is allowed
    by rule; all other pages are allowed, also those whose URL is null or has no ``://``.  Repeated rows are
    judged alike, null ids stay, and other columns are ignored.  The rules become one expression, which
    suits lists of up to some hundred."""
    url, html = F.col("url"), F.coalesce("html", F.lit(""))
    has_address = url.contains("://")
    own = matching_rule(F.col("host"), F.col("path"), rules)
    rows = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"),
                        F.when(has_address, plain_url(url)).alias("plain"),
                        F.when(has_address, F.array_compact(F.array(canonical_url(url, html), refresh_url(url, html)))
                               ).alias("targets"))
    rows = saved(rows.withColumn("own", own).select("*", "own.rule", "own.verdict").drop("own"))

    addressed = rows.where("plain is not null")
    links = addressed.select(F.col("url").alias("a"), F.col("plain").alias("b"))
    declared = addressed.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        declared = declared.union(redirects.select("source", "target").where("source is not null and target is not null"))
    links = links.union(declared.select("url", plain_url(F.col("target")))).union(
        declared.select("url", plain_url(F.col("url"))))
    component = connected_components(links.distinct())

    def grouped(urls: DataFrame) -> DataFrame:
        joined = urls.join(component.withColumnRenamed("node", "url"), "url", "left")
        return joined.withColumn("component", F.coalesce("component", "url"))

    marks = addressed.where("rule is not null").groupBy("url", "verdict").count()
    blocked = (grouped(marks).groupBy("component").agg(F.bool_or(F.col("verdict") == "allow").alias("allowed"))
               .where("not allowed").select("component"))
    open_urls = addressed.where("rule is null").select("url").distinct()
    reached = grouped(open_urls).join(blocked, "component", "left_semi").select("url", F.lit("block").alias("spread"))

    columns = ["page_id", "host", "path", "rule"]
    settled = rows.where("rule is not null or plain is null").select(*columns, F.coalesce("verdict", F.lit("allow")))
    others = addressed.where("rule is null").join(reached, "url", "left")
    return settled.toDF(*columns, "verdict").union(others.select(*columns, F.coalesce("spread", F.lit("allow"))))


def judged_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all ``pages``."""
    return judged_pages(read(spark, folder, "pages"), RULES)

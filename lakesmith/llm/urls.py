"""URL filtering: host and path rules, then a list of blocked URLs.

The list may be large.  A blocked Bloom filter of fixed maximal size lets
pages that are surely not listed through without a shuffle; only possible hits
meet the list in an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.bloom import BlockedFilter
from lakesmith.workspace import materialize


def host_of(url: str | Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty without one."""
    raw = F.regexp_extract(F.coalesce(_col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(_col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: str | Column) -> Column:
    """Host, path and query by which two spellings of a URL are compared.

    The scheme, the fragment, a leading ``www.``, a trailing slash and tracking
    parameters (``utm_...``, ``ref``) don't count; the other parameters do, in
    sorted order.  NULL for a URL without ``://``.
    """
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    path = F.regexp_replace(path_of(url), r"/+$", "")
    query = F.regexp_extract(_col(url), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    params = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[^=]*|ref)(=|$)") & (p != "")))
    return F.when(F.contains(_col(url), F.lit("://")),
                  F.concat(host, path, F.when(F.size(params) > 0, F.concat(F.lit("?"), F.array_join(params, "&")))
                           .otherwise(F.lit(""))))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, NULL if none does.

    A rule such as ``example.com/de/`` fits its host and all subdomains where
    the path starts with the rule's path.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        on_host = (host == name) | host.endswith("." + name)
        fits = F.when(on_host & path.startswith("/" + start), F.lit(rule)).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str], key: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps a rule to ``allow`` or ``block``.  Where none fits, a page is
    blocked if its canonical URL is among ``listed.url``, else allowed.  Pages
    with a NULL or malformed URL are allowed.  Repeated pages get the same
    verdict; repeated, NULL or malformed entries of the list don't matter.
    """
    parts = pages.select(F.col(key), host_of(url).alias("host"), path_of(url).alias("path"),
                         canonical_url(url).alias("_url"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    entries = materialize(listed.select(canonical_url("url").alias("_url")).where(F.col("_url").isNotNull()).distinct())
    unruled = parts.withColumn("_key", F.when(F.col("rule").isNull(), F.col("_url")))
    probed = BlockedFilter.of(entries, "_url").probe(unruled, "_key")

    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    settled = probed.where(~F.col("possible")).withColumn("verdict", F.coalesce(by_rule, F.lit("allow")))
    checked = (probed.where("possible")
               .join(entries.withColumn("_listed", F.lit(True)).hint("shuffle_hash"), "_url", "left")
               .withColumn("verdict", F.when(F.col("_listed"), F.lit("block")).otherwise(F.lit("allow"))))
    columns = [key, "host", "path", "rule", "verdict"]
    return settled.select(columns).unionByName(checked.select(columns))

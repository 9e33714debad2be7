"""URL allow and block rules that also reach the aliases of a page.

Pages name aliases of themselves: a canonical link, or a redirect by a refresh tag. URLs that
such edges connect are one resource, so a block of one of them holds for all.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_lake.llm.components import connected_components
from indicator_lake.llm.storage import stored

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """An action for a host with its subdomains, and the paths that start with ``path``."""

    action: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct, or null. Of equal rules the first one counts."""
    found = F.lit(None).cast("struct<rule: string, action: string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.action).alias("action"))
        found = F.when(fits, value).otherwise(found)
    return found


def _resource(url: Column) -> Column:
    """The URL as a server sees it: without a fragment, its host in lower case."""
    rest = F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1)
    return F.concat(F.lower(F.regexp_extract(url, r"^(.*?)://", 1)), F.lit("://"), host_of(url), rest)


def alias_edges(pages: DataFrame) -> DataFrame:
    """(url, alias) for the canonical link and the refresh redirect that a page declares."""
    origin = F.regexp_extract("url", r"^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(F.col("url")), r"[^/]*$", "")
    targets = F.array(
        F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _REFRESH_URL, 1),
    )
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    absolute = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract("url", r"^.*?:", 0), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), target))
    )
    return (
        pages.where(F.col("url").contains("://"))
        .select("url", F.explode(targets).alias("target"))
        .where("target <> ''")
        .select(_resource(F.col("url")).alias("url"), _resource(absolute).alias("alias"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """A verdict, ``allow`` or ``block``, for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. The longest rule
    that fits a url decides. A url without a rule follows its aliases: allowed if a rule allows
    one of them, else blocked if a rule blocks one, else allowed. Returns page_id, host, path,
    rule (null if none fits) and verdict, one row per input row. A null url, or one without
    ``://``, has an empty host and path and is allowed.
    """

    def ruled(df: DataFrame, url: str) -> DataFrame:
        found = df.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
        found = found.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
        return found.withColumns({"rule": F.col("found.rule"), "action": F.col("found.action")}).drop("found")

    resources = stored(connected_components(alias_edges(pages)), "aliases")
    inherited = (
        ruled(resources, "node")
        .groupBy("component")
        .agg(F.max(F.col("action") == "allow").alias("allowed"), F.max(F.col("action") == "block").alias("blocked"))
        .where("blocked and not allowed")
    )
    blocked = resources.join(inherited, "component").select(F.col("node").alias("resource"), F.lit("block").alias("inherited"))
    return (
        ruled(pages.select("page_id", "url"), "url")
        .withColumn("resource", _resource(F.col("url")))
        .join(blocked, "resource", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict"))
    )

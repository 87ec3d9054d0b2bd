"""URL filters: rules first, then templates of each host's paths.

The paths of a host form a tree with a branch per segment. Numbers in segments and segments that are
hardly seen become wildcards, and branches whose pages are blocked about as often as those beside
them are merged. What is left of a path is its template. Pages of a template are blocked together
when nearly all of its labelled pages are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfin.session import cut_lineage

# A segment on fewer pages of its branch is a wildcard.
LEAST_PAGES = 3
# Segments with a level of their own; what follows them counts as one more.
LEVELS = 8
# Standard errors by which the blocked shares of two branches must differ to keep them apart.
APART = 2.58
# Smoothed share of blocked pages from which a template is rejected.
REJECTED_FROM = 0.9

Rule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower-case ASCII, and path of a url; both are empty if it is null or has no '://'."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = []
    for verdict, rule_host, rule_path in sorted(rules, key=lambda x: -len(x[1] + x[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found.append(F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _share(blocked: Column, labelled: Column) -> Column:
    """Share of blocked pages, with one page of each kind added."""
    return (blocked + 1) / (labelled + 2)


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to the rows (host, segments, pages, labelled, blocked) of ``paths``.

    A branch without labelled pages is not merged with others, as nothing shows that it is like them.
    """
    level = F.explode(F.sequence(F.lit(1), F.size("segments"))).alias("level")
    steps = paths.select("*", level).select(
        "host", "segments", "level", "pages", "labelled", "blocked",
        F.slice("segments", F.lit(1), F.col("level") - 1).alias("parent"), F.get("segments", F.col("level") - 1).alias("segment"),
    )
    sums = [F.sum(x).alias(x) for x in ("pages", "labelled", "blocked")]
    branches = steps.groupBy("host", "parent", "segment").agg(*sums)
    parents = branches.groupBy("host", "parent").agg(*[F.sum(x).alias(f"all_{x}") for x in ("pages", "labelled", "blocked")])
    labelled, others = F.col("labelled"), F.col("all_labelled") - F.col("labelled")
    own, beside = _share(F.col("blocked"), labelled), _share(F.col("all_blocked") - F.col("blocked"), others)
    both = (own * (labelled + 2) + beside * (others + 2)) / (labelled + others + 4)
    error = F.sqrt(both * (1 - both) * (1 / (labelled + 2) + 1 / (others + 2)))
    name = (
        F.when(F.col("pages") < LEAST_PAGES, "*").when((labelled == 0) | (F.col("pages") == F.col("all_pages")), F.col("segment"))
        .when(own - beside > APART * error, "{more}").when(beside - own > APART * error, "{less}").otherwise("{alike}")
    )
    named = branches.join(parents, ["host", "parent"]).select("host", "parent", "segment", name.alias("name"))
    found = steps.select("host", "segments", "level", "parent", "segment").join(named, ["host", "parent", "segment"])
    return found.groupBy("host", "segments").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("level", "name"))), lambda x: x["name"]), "/").alias("template")
    ).join(paths, ["host", "segments"])


def judge_urls(pages: DataFrame, rules: list[Rule], known: Column | None = None) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, template, blocked_share), one row per row of ``pages``.

    ``rules`` are (verdict, host, path), with verdict 'allow' or 'block'. One fits its host and all
    subdomains if the path starts with its own; the longest wins, and ``rule`` names it. For all other
    pages the template decides, by the smoothed share of its labelled pages that are blocked: a page's
    label is ``known`` (boolean), or else the verdict of its rule. Templates without labels are
    allowed. A null url, or one without '://', has an empty host and path. Repeated urls count each
    time. Of ``pages``, only page_id, url and what ``known`` names are read.
    """
    host, path = url_parts(F.col("url"))
    label = F.lit(None).cast("boolean") if known is None else known
    found = pages.select("page_id", host.alias("host"), path.alias("path"), label.alias("known"))
    found = found.withColumn("fit", matching_rule(rules, F.col("host"), F.col("path")))
    shape = F.split(F.regexp_replace("path", "[0-9]+", "#"), "/", LEVELS + 1)
    found = found.select(
        "page_id", "host", "path", "fit.rule", "fit.verdict", shape.alias("segments"),
        F.coalesce("known", F.col("fit.verdict") == "block").alias("label"),
    )
    paths = cut_lineage(found.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("label").alias("labelled"), F.count_if("label").alias("blocked")
    ))
    templates = cut_lineage(path_templates(paths))
    shares = templates.groupBy("host", "template").agg(_share(F.sum("blocked"), F.sum("labelled")).alias("blocked_share"))
    judged = templates.select("host", "segments", "template").join(shares, ["host", "template"])
    verdict = F.coalesce("verdict", F.when(F.col("blocked_share") >= REJECTED_FROM, "block").otherwise("allow"))
    return found.join(judged, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share"
    )

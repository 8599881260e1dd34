"""Judge urls by rules, and the urls no rule covers by templates of their site's paths.

Urls that rules cover are labelled examples. For each host, paths form a tree
of segments. A branch keeps its name only if its urls differ statistically from
those of its siblings, in labels or in what lies below; the others, variable
segments and branches that look alike, merge into a wildcard. A template is
rejected when the smoothed share of blocked urls among all its urls is high, so a
few blocked ones don't speak for many that no rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import written

# Segments that have a level of their own in the tree; what lies deeper is one tail.
LEVELS = 3
MIN_URLS = 5
# Chi-squared bound at 4 degrees of freedom and a chance of 0.001, and the least difference in shares.
CRITICAL, LEAST_DIFFERENCE = 18.47, 0.1
BLOCKED_SHARE = 0.8
_LABELS = ("blocked", "allowed", "open")
_BELOW = ("ends", "numbered", "named")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, a host with a path such as ``example.org/en/``, that fits the url, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, below = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")
        out = F.when(fits, rule).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``blocked_share``.

    ``rules`` maps rules to ``block`` or ``allow``. A null url or one without
    ``://`` has an empty host and path, which form a template like any other.
    Urls without a rule count as not blocked in their template's share. Other
    columns are not read. An empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    ruled = reduce(lambda out, r: F.when(F.col("rule") == r, rules[r]).otherwise(out), rules, F.lit(None).cast("string"))
    segments = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "#"), "/"), lambda s: s != "")
    names = [f"s{i}" for i in range(LEVELS + 1)]
    rows = rows.withColumn("ruled", ruled).withColumn("segments", segments)
    rows = rows.select(id_col, "host", "path", "rule", "ruled", *(F.coalesce(F.get("segments", F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(names)))

    paths = rows.groupBy("host", *names).agg(
        F.count_if(F.col("ruled") == "block").alias("blocked"), F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled").isNull()).alias("open")
    ).withColumn("template", F.lit(""))
    for here, below in zip(names, names[1:]):
        paths = _next_level(written(paths, "url-paths"), here, below)
    tail = F.when(F.col(names[-1]) != "", "/**").otherwise("")
    paths = written(paths.withColumn("template", F.concat("template", tail)), "url-paths")
    urls = sum((F.sum(c) for c in _LABELS), F.lit(0))
    judged = paths.groupBy("host", "template").agg(((F.sum("blocked") + 1) / (urls + 2)).alias("blocked_share"))
    templates = paths.select("host", "template", *names).join(judged, ["host", "template"])
    verdict = F.coalesce("ruled", F.when(F.col("blocked_share") >= BLOCKED_SHARE, "block").otherwise("allow"))
    return rows.join(templates, ["host", *names]).select(id_col, "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share")


def _next_level(paths: DataFrame, here: str, below: str) -> DataFrame:
    """Add one segment to each path's template: its own name if the branch stands out, else a wildcard."""
    total = sum((F.col(c) for c in _LABELS), F.lit(0))
    next_ = F.when(F.col(below) == "", "ends").when(F.col(below).contains("#"), "numbered").otherwise("named")
    counts = [F.sum(c).alias(c) for c in _LABELS] + [F.sum(F.when(next_ == c, total).otherwise(0)).alias(c) for c in _BELOW]
    branches = paths.groupBy("host", "template", here).agg(*counts)
    siblings = branches.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in _LABELS + _BELOW))
    n, everything = total, sum((F.col(f"all_{c}") for c in _LABELS), F.lit(0))
    share = lambda c: F.col(f"all_{c}") / everything
    surprise = sum((F.when(share(c) > 0, (F.col(c) - n * share(c)) ** 2 / (n * share(c))).otherwise(0.0) for c in _LABELS + _BELOW), F.lit(0.0))
    difference = F.greatest(*(F.abs(F.col(c) / n - share(c)) for c in _LABELS + _BELOW))
    standing = (
        branches.join(siblings, ["host", "template"])
        .filter((n >= MIN_URLS) & (surprise > CRITICAL) & (difference >= LEAST_DIFFERENCE))
        .select("host", "template", here, F.lit(True).alias("stands_out"))
    )
    name = F.when(F.col(here) == "", "").when(F.col("stands_out"), F.concat(F.lit("/"), here)).otherwise("/*")
    return paths.join(standing, ["host", "template", here], "left").withColumn("template", F.concat("template", name)).drop("stands_out")

"""Allow or block web pages by rules on their address, and where no rule fits, by learned path templates.

The pages that rules decide are the labelled examples.  For each host their
paths form a tree: a segment that varies from page to page (numbers, ids,
dates) becomes ``*``, and each branch counts its pages and how many of them
were blocked.  A branch whose share of blocked pages could as well be its
parent's is merged into it; any other keeps its own share, smoothed towards the
parent's so that a few pages decide little.  A branch without labelled pages has
the share of the nearest branch above it that has some.  The share of all pages
can make a host look better than its own labelled pages, never worse, and a host
without labelled pages is allowed.  A page is blocked where the share of its
template reaches ``PURITY``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

PURITY = 0.5  # share of blocked pages that condemns a template
SMOOTHING = 5.0  # pages that a parent's share counts for
SIMILAR = 2.0  # standard errors within which a branch is like its parent
# segments with a digit, very long ones, and those with a file ending
VARIABLE = r"[0-9]|^.{25,}$|\.[a-z]{2,5}$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits a host and all its subdomains where the page's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` or null, and the ``verdict``.

    Also returns the ``template`` and its ``purity``, the smoothed share of
    blocked pages.  It is null on hosts that no rule touches; they are allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda rule: -len(str(rule)))
    fitting = [F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(str(rule)), F.lit(rule.verdict))) for rule in ordered]
    found = F.coalesce(*fitting, F.lit(None).cast("struct<col1: string, col2: string>"))
    judged = parts.withColumn("found", found).select(
        "page_id", "host", "path", F.col("found.col1").alias("rule"), F.col("found.col2").alias("ruled"),
        template(F.col("path")).alias("template"),
    )
    shares = template_shares(judged.select("host", "template", (F.col("ruled") == "block").alias("blocked")))
    learned = F.when(F.col("purity") >= PURITY, "block").otherwise("allow")
    return judged.join(shares, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity",
    )


def template(path: Column) -> Column:
    """The path's segments, with ``*`` for those that vary."""
    segments = F.filter(F.split(path, "/"), lambda segment: segment != "")
    return F.transform(segments, lambda segment: F.when(segment.rlike(VARIABLE), "*").otherwise(segment))


def template_shares(examples: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``purity`` for each template of ``examples(host, template, blocked)``.

    ``blocked`` is null for pages without a label; they still have a template.
    Hosts without any label are left out.
    """
    leaves = checkpointed(
        examples.groupBy("host", "template").agg(F.count("blocked").alias("n"), F.count_if("blocked").alias("bad"))
    )
    pages, bad = leaves.agg(F.sum("n"), F.sum("bad")).first()
    overall = F.lit((bad or 0) / (pages or 1))
    # a digest stands for a branch, so that deep paths are not written out once per level
    branch = F.md5(F.array_join(F.slice("template", 1, F.col("level")), "/").cast("binary")).alias("branch")
    levels = F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level")
    own = leaves.where("n > 0").select("host", "template", "n", "bad", levels).select("host", "level", branch, "n", "bad")
    labelled = own.groupBy("host", "level", "branch").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    above = leaves.select("host", "template", levels).select("host", "template", "level", branch)
    lines = above.join(labelled, ["host", "level", "branch"]).groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.struct("level", "n", "bad"))).alias("line")
    )
    below = F.slice("line", 2, F.size("line"))
    return lines.select("host", "template", F.aggregate(below, _host_share(F.col("line")[0], overall), _settled).alias("purity"))


def _host_share(host: Column, overall: Column) -> Column:
    """A host's share, smoothed towards that of all pages where this is the lower one."""
    share = host["bad"] / host["n"]
    return (host["bad"] + SMOOTHING * F.least(share, overall)) / (host["n"] + SMOOTHING)


def _settled(above: Column, branch: Column) -> Column:
    """The share a branch with labelled pages ends up with, given that of the branch above."""
    spread = F.sqrt(F.greatest(above * (1 - above), F.lit(0.01)) / branch["n"])
    alike = F.abs(branch["bad"] / branch["n"] - above) <= SIMILAR * spread
    return F.when(alike, above).otherwise((branch["bad"] + SMOOTHING * above) / (branch["n"] + SMOOTHING))

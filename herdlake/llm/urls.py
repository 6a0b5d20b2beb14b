"""Filter web pages by the paths of their URLs.

Explicit rules come first. For the rest, each host gets a tree of path
templates: segments that take many values become wildcards, branches with
similar contents are merged, and a template is rejected when too many of its
URLs are blocked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.operators.partitioning import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DEPTH = 4  # segments up to which even rare templates are judged on their own
ALLOW, BLOCK = "allow", "block"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (small letters) and ``path``; both are empty when the URL is null or has no ``://``."""
    rest = F.expr(f"substring(`{url}`, nullif(locate('://', `{url}`), 0) + 3)")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return pages.withColumns(
        {"host": F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit("")), "path": F.coalesce(path, F.lit(""))}
    )


def with_rule(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``rule``, the longest of ``rules`` that fits, and its ``label``; null if none does.

    A rule such as ``example.com/en/`` fits its host and all subdomains where the path begins with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits.append(F.when(own & F.startswith("path", F.lit(slash + path)), F.lit(rule)))
    pages = pages.withColumn("rule", F.coalesce(*fits, F.lit(None).cast("string")))
    labels = [F.when(F.col("rule") == rule, F.lit(label)) for rule, label in rules.items()]
    return pages.withColumn("label", F.coalesce(*labels, F.lit(None).cast("string")))


def ruled_segments(rules: Iterable[str]) -> list[str]:
    """The whole path segments that rules name, each with its place before it: ``0/en`` for ``example.com/en/``."""
    return sorted({f"{at}/{s}" for rule in rules for at, s in enumerate(rule.split("/")[1:-1])})


def frequent_segments(pages: DataFrame, share: float = 0.05, least: int = 3) -> DataFrame:
    """Per host, the segments (each with its place before it) that ``share`` of its URLs, and at least ``least``, have there.

    A host keeps at most 1 / ``share`` segments at each place, so its tree is small whatever its number of pages.
    """
    sizes = pages.groupBy("host").count()
    segments = pages.select("host", F.explode(placed_segments()).alias("segment")).groupBy("host", "segment").agg(F.count("*").alias("n"))
    frequent = segments.where(F.col("n") >= least).join(sizes, "host").where(F.col("n") >= share * F.col("count"))
    # Stored, so that Spark knows its size and can split the pages of a large host.
    return materialize(frequent.groupBy("host").agg(F.collect_list("segment").alias("_kept")), "frequent-segments")


def placed_segments() -> Column:
    """The segments of ``path``, each with its place before it: ``0/en``."""
    parts = F.split(F.regexp_replace("path", "^/", ""), "/")
    return F.transform(parts, lambda s, at: F.concat_ws("/", at.cast("string"), s))


def with_template(pages: DataFrame, rules: Iterable[str] = (), frequent: DataFrame | None = None) -> DataFrame:
    """Add ``template``: the path's segments, wildcards where a segment is rare at its place on the host.

    What is rare is learned from the same pages, or comes from others as ``frequent``. Segments that ``rules`` name
    stay however rare they are, so that a ruled section never shares a wildcard with others.
    """
    frequent = frequent_segments(pages) if frequent is None else frequent
    ruled = F.array(*map(F.lit, ruled_segments(rules))).cast("array<string>")
    kept = F.concat(F.coalesce("_kept", F.array().cast("array<string>")), ruled)
    pages = pages.withColumn("_placed", placed_segments())
    names = F.transform("_placed", lambda s: F.when(F.array_contains(kept, s), F.regexp_replace(s, "^[0-9]+/", "")).otherwise("*"))
    return pages.join(frequent, "host", "left").withColumn("template", F.concat_ws("/", names)).drop("_placed", "_kept")


def similar(one: Counter, other: Counter) -> bool:
    """Whether two samples may come from one distribution: their distance is within what chance explains."""
    n, m = one.total(), other.total()
    distance = sum(abs(one[k] / n - other[k] / m) for k in one | other) / 2
    return distance <= min(0.5, (len(one | other) * (1 / n + 1 / m)) ** 0.5 / 2)


def merged_branches(templates: pd.DataFrame) -> list[str]:
    """The merged branch of each template of one host, from its columns template, allow, block and n.

    From the first segment down, siblings are one branch if what lies below them, with its labels, is similar.
    """
    paths = [t.split("/") for t in templates["template"]]
    weights = [
        {ALLOW: a, BLOCK: b, "": n - a - b} for a, b, n in zip(templates["allow"], templates["block"], templates["n"])
    ]

    names = [""] * len(paths)
    waiting = [(list(range(len(paths))), 0, "")]
    while waiting:
        rows, depth, before = waiting.pop()
        below: dict[str, Counter] = {}
        for row in rows:
            if depth == len(paths[row]):
                names[row] = before
                continue
            rest = "/".join(paths[row][depth + 1 :])
            below.setdefault(paths[row][depth], Counter()).update({(rest, k): w for k, w in weights[row].items() if w})
        groups: list[tuple[list[str], Counter]] = []
        for segment, content in sorted(below.items(), key=lambda x: (-x[1].total(), x[0])):
            home = next((g for g in groups if similar(g[1], content)), None)
            if home:
                home[0].append(segment)
                home[1].update(content)
            else:
                groups.append(([segment], content))
        for segments, _ in groups:
            inside = [r for r in rows if depth < len(paths[r]) and paths[r][depth] in segments]
            waiting.append((inside, depth + 1, before + "/" + "|".join(sorted(segments))))
    return names


def with_folded(counts: DataFrame, share: float) -> DataFrame:
    """Add ``folded``: the template, or its beginning and ``**`` if it is deep and holds less than ``share`` of its host's URLs.

    Templates with and without blocked URLs are folded apart. So deep paths add few branches to a host's tree, and
    none is blocked for what another one holds.
    """
    sizes = counts.groupBy("host").agg(F.sum("n").alias("_size"))
    parts = F.split("template", "/")
    rare = (F.size(parts) > DEPTH) & (F.col("n") < share * F.col("_size"))
    end = F.when(F.col(BLOCK) > 0, "**blocked").otherwise("**")
    folded = F.when(rare, F.concat_ws("/", F.slice(parts, 1, DEPTH), end)).otherwise(F.col("template"))
    return counts.join(sizes, "host").withColumn("folded", folded).drop("_size")


def judge_templates(pages: DataFrame, strength: float = 5, least_pure: float = 0.5, unlabelled: float = 0.5, share: float = 0.05) -> DataFrame:
    """``branch``, ``purity`` and ``verdict`` of each host's templates, from pages with ``template`` and ``label``.

    Purity is the share of allowed ones among the branch's URLs, smoothed by ``strength`` allowed ones more. A URL
    without a label counts as ``unlabelled`` allowed ones, so a few blocked URLs don't reject a large template.
    Deep templates with less than ``share`` of a host's URLs are judged together.
    """
    labelled = [F.count_if(F.col("label") == label).alias(label) for label in (ALLOW, BLOCK)]
    counts = materialize(pages.groupBy("host", "template").agg(*labelled, F.count("*").alias("n")), "template-counts")
    counts = with_folded(counts, share)
    sums = counts.groupBy("host", "folded").agg(*(F.sum(c).alias(c) for c in (ALLOW, BLOCK, "n"))).withColumnRenamed("folded", "template")

    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(branch=merged_branches(rows))
        sums = rows.groupby("branch")[[ALLOW, BLOCK, "n"]].transform("sum")
        good = sums[ALLOW] + unlabelled * (sums["n"] - sums[ALLOW] - sums[BLOCK]) + strength
        purity = good / (good + sums[BLOCK])
        verdict = (purity < least_pure).map({True: BLOCK, False: ALLOW})
        return rows.assign(purity=purity, verdict=verdict)[["host", "template", "branch", "purity", "verdict"]]

    found = sums.groupBy("host").applyInPandas(judged, "host string, template string, branch string, purity double, verdict string")
    found = found.withColumnRenamed("template", "folded")
    return counts.select("host", "template", "folded").join(found, ["host", "folded"]).drop("folded")


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Judge every page by its URL: add ``host``, ``path``, ``rule``, ``template``, ``branch``, ``purity`` and ``verdict``.

    The verdict (allow or block) is the fitting rule's. Without one it is that of the URL's template, learned from
    the URLs that rules label; branches without labels are allowed. One row per input row; columns of those names are replaced. Null URLs share the empty host.
    """
    added = ["host", "path", "rule", "label", "template", "branch", "purity", "verdict"]
    pages = with_template(with_rule(with_host_and_path(pages.drop(*added[2:]), url), rules), rules=rules)
    pages = pages.join(judge_templates(pages).withColumnRenamed("verdict", "_learned"), ["host", "template"], "left")
    return pages.withColumn("verdict", F.coalesce("label", "_learned")).drop("label", "_learned")


def with_plain_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path`` as :func:`with_host_and_path`, alike for the usual spellings of one address.

    White space around the URL, a missing scheme, ``www.``, path parameters, percent-escapes and a final slash make no difference.
    """
    text = F.regexp_replace(url, r"^\s+|\s+$", "")
    text = F.when(F.contains(text, F.lit("://")), text).otherwise(F.concat(F.lit("http://"), text))
    pages = with_host_and_path(pages.withColumn("_address", text), "_address").drop("_address")
    path = F.regexp_replace("path", ";[^/]*|/$", "")
    return pages.withColumns({"host": F.regexp_replace("host", r"^www\.", ""), "path": F.coalesce(F.try_url_decode(path), path)})


def judge_by_labels(pages: DataFrame, labelled: DataFrame, url: str = "url", strength: float = 1) -> tuple[DataFrame, DataFrame]:
    """Judge ``pages`` by templates learned from ``labelled`` URLs (column ``label``: allow or block), without rules.

    Returns the pages with ``template`` (host and pattern; null if none fits) and ``verdict``, and the table of templates
    with ``branch``, ``purity`` and ``verdict``. Where none fits, the verdict is the commoner label.
    """
    labelled = with_plain_address(labelled, url)
    frequent = frequent_segments(labelled)
    templates = judge_templates(with_template(labelled, frequent=frequent), strength)
    templates = materialize(templates.withColumn("pattern", F.concat_ws("/", "host", "template")), "templates")
    usual = labelled.agg(F.when(F.count_if(F.col("label") == BLOCK) * 2 > F.count("label"), BLOCK).otherwise(ALLOW)).first()[0]
    known = templates.select("host", "template", "pattern", "verdict")
    found = with_template(with_plain_address(pages.drop("verdict", "template", "pattern"), url), frequent=frequent)
    found = found.join(known, ["host", "template"], "left").withColumn("template", F.col("pattern"))
    return found.withColumn("verdict", F.coalesce("verdict", F.lit(usual))).drop("pattern"), templates.drop("pattern")

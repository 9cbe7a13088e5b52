"""URL filter: host and path rules first, then templates learned from the URLs they label.

Every URL that a rule decides is a labelled example. The paths of each host form a tree.
Going down it, segments that vary (numbers, or values too rare below their parent) become
the wildcard `*`, sibling branches of like shape are merged unless their examples show that
they differ, and a template is blocked if its smoothed share of blocked examples is too high.
Only SQL expressions, grouped counts and joins are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.workspace import shared_root

#: A verdict and the start of the URLs it holds for: a host, with its subdomains, and a path.
Rule = tuple[str, str]

RULES: Sequence[Rule] = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Paths are told apart down to this depth at least, and below it as far as allowed and blocked examples share a template.
LEAST_DEPTH = 4
#: A segment keeps its value if this share of its parent's URLs have it.
MIN_SHARE = 0.02
#: Share of blocked examples assumed of a template without any, and how many examples that is worth.
PRIOR, PRIOR_WEIGHT = 0.3, 5.0

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A to Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule], value: int) -> Column:
    """Part `value` (0 verdict, 1 text) of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule[1])):
        name, _, start = rule[1].partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def _purity(blocked: str, labelled: str) -> Column:
    return (F.col(blocked) + PRIOR * PRIOR_WEIGHT) / (F.col(labelled) + PRIOR_WEIGHT)


def _mixed(tree: DataFrame, depth: int) -> bool:
    """Whether paths of over `depth` segments share a template although some are blocked and some allowed."""
    deeper = tree.where(F.size("shape") > depth).groupBy("host", "template")
    counts = deeper.agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    return not counts.where("blocked > 0 AND blocked < labelled").isEmpty()


def templates(urls: DataFrame) -> DataFrame:
    """Learn each path's template: `host`, `shape`, `template` and its `blocked_share`.

    `urls` holds `host`, `shape` (the path's segments) and `label` (block, allow or NULL).
    Rows are counted by host and shape first, so a host with most of the URLs is no burden.
    """
    shared_root(urls.sparkSession)  # sees to a checkpoint folder in a local session
    tree = urls.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"), F.count_if(F.col("label") == "block").alias("blocked")
    ).withColumn("template", F.lit(""))
    depth = 0
    while depth < LEAST_DEPTH or _mixed(tree, depth):
        tree = tree.withColumn("segment", F.get("shape", F.lit(depth)))
        nodes = tree.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(F.sum("n").alias("n_segment"))
        parents = nodes.groupBy("host", "template").agg(F.sum("n_segment").alias("n_parent"))
        steady = (
            nodes.join(parents, ["host", "template"])
            .where((F.col("n_segment") >= MIN_SHARE * F.col("n_parent")) & (F.col("n_segment") > 1))
            .select("host", "template", "segment", F.lit(True).alias("steady"))
        )
        tree = tree.join(steady, ["host", "template", "segment"], "left").withColumn(
            "template",
            F.when(F.col("segment").isNull(), F.col("template"))
            .when(F.col("steady"), F.concat("template", F.lit("/"), "segment"))
            .otherwise(F.concat("template", F.lit("/*"))),
        ).drop("segment", "steady")
        # The counts are used several times in the next round.
        tree, depth = tree.checkpoint(), depth + 1
    counts = lambda frame, *keys: frame.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    # Branches of one host are alike if they differ only in names and their examples agree with those of all such
    # branches within two standard deviations. So one with few or no examples takes over what the others show.
    branches = counts(tree, "host", "template").select(
        "host",
        "template",
        "labelled",
        "blocked",
        F.regexp_replace("template", "[^/]+", "*").alias("form"),
    )
    forms = counts(branches, "host", "form").select("host", "form", _purity("blocked", "labelled").alias("usual"))
    excess = F.col("blocked") - F.col("labelled") * F.col("usual")
    spread = F.sqrt(F.col("labelled") * F.col("usual") * (1 - F.col("usual")))
    branches = branches.join(forms, ["host", "form"]).withColumn("level", F.when(F.abs(excess) > 2 * spread, F.signum(excess)).otherwise(0.0))
    merged = counts(branches, "host", "form", "level", "usual").withColumn(
        "blocked_share", (F.col("blocked") + F.col("usual") * PRIOR_WEIGHT) / (F.col("labelled") + PRIOR_WEIGHT)
    )
    shares = branches.select("host", "template", "form", "level").join(
        merged.select("host", "form", "level", "blocked_share"), ["host", "form", "level"]
    )
    return tree.select("host", "shape", "template").join(shares.select("host", "template", "blocked_share"), ["host", "template"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url_col: str = "url", max_blocked: float = 0.5) -> DataFrame:
    """Add `host`, `path`, `rule`, `template` and `verdict` (allow or block) to every row.

    The longest fitting rule decides. Elsewhere a URL is blocked if over `max_blocked` of
    its template's examples are, so URLs unlike any example are allowed. A URL that is NULL
    or has no `://` has an empty host and path. Columns of these names are replaced.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    judged = pages.withColumns({
        "host": host,
        "path": path,
        "rule": match_rule(host, path, rules, 1),
        "verdict": match_rule(host, path, rules, 0),
        "url_shape": F.transform(segments, lambda s: F.regexp_replace(s, r"[0-9a-f]{16,}|[0-9]+", "*")),
    }).drop("template", "blocked_share")
    learned = templates(judged.select("host", F.col("url_shape").alias("shape"), F.col("verdict").alias("label")))
    learned = learned.withColumnRenamed("shape", "url_shape")
    verdict = F.coalesce("verdict", F.when(F.col("blocked_share") > max_blocked, "block").otherwise("allow"))
    return judged.join(learned, ["host", "url_shape"], "left").withColumn("verdict", verdict).drop("url_shape", "blocked_share")

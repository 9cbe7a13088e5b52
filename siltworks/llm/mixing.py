"""Mixing sources to target weights in a tree of domains, languages and sources.

A token budget runs down the tree by the weights. What a node cannot fill goes to its
siblings first and only then to the siblings of its ancestors. A leaf fills its budget with
whole passes over its documents and a prefix of one more, each pass in an order of its own.
A prefix ends at a hash value found from sums, so no source is ever sorted or shuffled whole.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Path = tuple[str, ...]

#: Documents of a leaf whose sums are taken together when its last pass is cut.
BUCKET = 10_000


def share_out(budget: float, wants: Mapping[str, float], limits: Mapping[str, float]) -> dict[str, float]:
    """Divide `budget` by the weights `wants`, none above its limit, the excess going to the others."""
    given, open_names = dict.fromkeys(wants, 0.0), {name for name, weight in wants.items() if weight > 0}
    while open_names and budget > 1e-6:
        unit = budget / sum(wants[name] for name in open_names)
        full = {name for name in open_names if given[name] + unit * wants[name] >= limits[name]}
        for name in full or open_names:
            more = limits[name] - given[name] if full else unit * wants[name]
            given[name] += more
            budget -= more
        open_names = open_names - full if full else set()
    return given


def budgets(available: Mapping[Path, float], weights: Mapping[Path, float], total: float, max_epochs: int) -> dict[Path, float]:
    """The token budget of every leaf of `available` (path to tokens held).

    `weights` holds the weight of nodes by path; a node that is not listed weighs 1.
    """
    found: dict[Path, float] = {}

    def descend(path: Path, budget: float) -> None:
        limits: dict[str, float] = {}
        for leaf, tokens in available.items():
            if leaf[: len(path)] == path and len(leaf) > len(path):
                limits[leaf[len(path)]] = limits.get(leaf[len(path)], 0.0) + tokens * max_epochs
        if not limits:
            found[path] = budget
            return
        wants = {name: weights.get((*path, name), 1.0) for name in sorted(limits)}
        for name, part in share_out(budget, wants, limits).items():
            descend((*path, name), part)

    if available:
        descend((), total)
    return found


def _wanted(path: Path, weights: Mapping[Path, float]) -> bool:
    """Whether neither a leaf nor any node above it has the weight 0."""
    return all(weights.get(path[:level], 1.0) > 0 for level in range(1, len(path) + 1))


def whole_budget(available: Mapping[Path, float], weights: Mapping[Path, float], max_epochs: int) -> float:
    """The least total that gives every leaf at least one whole pass, but for those of weight 0."""
    low, high = sum(available.values()), max_epochs * sum(available.values())
    most = budgets(available, weights, high, max_epochs)
    needed = {path: tokens for path, tokens in available.items() if most[path] + 1e-3 >= tokens}
    for _ in range(50):
        middle = (low + high) / 2
        given = budgets(available, weights, middle, max_epochs)
        if all(given[path] + 1e-3 >= tokens for path, tokens in needed.items()):
            high = middle
        else:
            low = middle
    return high


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[Path, float],
    share: float | None = 1.0,
    max_epochs: int = 1,
    seed: int = 1,
    id_col: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """The documents chosen, one row for each time one is used, with its `epoch` (from 0).

    `levels` names the levels of the tree from the top, each with its value for a document;
    NULL is a value, written as an empty name. The budget is `share` of all tokens, at most
    `max_epochs` passes over a leaf; with None it is the least that leaves no document out.
    `tokens` counts a document's tokens, by default a fourth of the text's bytes. A leaf that
    holds no tokens costs nothing and is taken in every pass, unless its weight is 0. Rows that share an id stay or go together. The leaves, one for each
    source, pass through Spark's driver. A column `epoch` of the input is replaced.
    """
    spark = docs.sparkSession
    tokens = F.coalesce(F.ceil(F.octet_length("text") / 4) if tokens is None else tokens, F.lit(0)).cast("long")
    leaf = F.array(*[F.coalesce(value.cast("string"), F.lit("")) for value in levels.values()])
    sizes = docs.groupBy(leaf.alias("leaf")).agg(F.sum(tokens).alias("tokens"), F.count("*").alias("n")).collect()
    held = {tuple(row["leaf"]): row["tokens"] for row in sizes}
    total = whole_budget(held, weights, max_epochs) if share is None else share * sum(held.values())
    given = budgets(held, weights, total, max_epochs)
    plan = []
    for row in sizes:
        path = tuple(row["leaf"])
        passes = min(max_epochs, int((given[path] + 1e-3) // held[path])) if held[path] else max_epochs * _wanted(path, weights)
        rest = int(given[path] + 1e-3) - passes * held[path] if passes < max_epochs else 0
        plan.append((list(path), passes, rest, math.ceil(row["n"] / BUCKET)))
    leaves = spark.createDataFrame(plan, "leaf array<string>, passes int, rest long, buckets int")

    # The last, partial pass: the bucket of hash values where a leaf's budget ends, then the value itself.
    place = F.xxhash64(F.col(id_col), F.lit(seed), F.col("passes"))
    rows = docs.select(F.col(id_col), leaf.alias("leaf"), tokens.alias("tokens")).join(F.broadcast(leaves.where("rest > 0")), "leaf")
    rows = rows.select("leaf", "rest", "tokens", place.alias("place"), F.floor((place / 2.0**64 + 0.5) * F.col("buckets")).alias("bucket"))
    before = Window.partitionBy("leaf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        rows.groupBy("leaf", "rest", "bucket")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("end", F.sum("tokens").over(before))
        .where("end > rest")
        .groupBy("leaf")
        .agg(F.min_by(F.struct("bucket", (F.col("end") - F.col("tokens")).alias("used")), "bucket").alias("last"))
    )
    last = rows.join(F.broadcast(ends), "leaf").where("bucket = last.bucket")
    cuts = (
        last.withColumn("end", F.col("last.used") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place")))
        .where("end > rest")
        .groupBy("leaf")
        .agg(F.min("place").alias("cut"))
    )
    leaves = spark.createDataFrame(leaves.join(cuts, "leaf", "left").collect(), leaves.schema.add("cut", "long"))

    marked = docs.drop("epoch").withColumn("mix_leaf", leaf)
    marked = marked.join(F.broadcast(leaves.withColumnRenamed("leaf", "mix_leaf")), "mix_leaf")
    used = F.filter(F.sequence(F.lit(0), F.col("passes")), lambda e: (e < F.col("passes")) | (place < F.col("cut")))
    return marked.withColumn("epoch", F.explode(used)).select(*[c for c in docs.columns if c != "epoch"], "epoch")

"""Near-duplicate documents by weighted MinHash, checked by weighted Jaccard similarity.

A text is the bag of its runs of five words. A run weighs how often it occurs times the
mean inverse document frequency of its words. Consistent weighted sampling draws samples
that two texts share as often as they are similar. Texts that share all samples of a band
are candidates, and the texts themselves are then compared. Links join into classes.

Exact copies are folded into one text first. A large band is compared in chunks over many
tasks, first with a few of its texts. What these do not bring into one class is then
compared in full, so near copies cost in proportion to their number, and no pair is skipped
unless both texts are in one class already.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.components import components
from siltworks.llm.words import SMALL_SLICE, bare_word, slices, split_at_spaces
from siltworks.workspace import Workspace

SHINGLE = 5
SIMILARITY = 0.8
#: Ten bands of four samples: a pair of similarity 0.8 meets in one with a chance of 99.5 %.
BANDS, ROWS = 10, 4
#: Document frequencies are counted for hashed words, as many as these.
FEATURE_BITS = 18
#: Texts of one band that are compared in one task, against as many others.
CHUNK = 128
#: Texts of a larger band that all others of the band are compared with first.
LEADERS = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of a batch, and where each text starts."""
    words = split_at_spaces(texts)
    bare = np.array([bare_word(word) for word in words.distinct.to_pylist()] or [b""], object)
    hashes = np.append(pd.util.hash_array(bare, categorize=False), np.uint64(0)).astype(np.uint64)
    empty = np.append(bare == b"", True)
    kept = ~empty[words.codes]
    return hashes[words.codes[kept]], np.append(0, np.cumsum(kept))[words.starts]


@dataclass(frozen=True)
class Weights:
    """Inverse document frequencies of hashed words."""

    idf: np.ndarray

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its runs of words in hash order: hash, count, and weight of one."""
        hashes, starts = _word_hashes(texts)
        weights = self.idf[(hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)]
        for a, b in zip(starts[:-1], starts[1:]):
            n = min(SHINGLE, b - a)  # a shorter text is one run
            runs, weight = np.zeros(max(0, b - a - n + 1) if n else 0, np.uint64), 0.0
            for k in range(n):
                runs = _mix(runs + hashes[a + k : b - n + k + 1])
                weight = weight + weights[a + k : b - n + k + 1]
            distinct, first, counts = np.unique(runs, return_index=True, return_counts=True)
            yield distinct, counts, (weight / n)[first] if n else np.zeros(0)


def document_frequencies(texts: DataFrame) -> Weights:
    """Count over all texts (column `text`) in how many each hashed word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in (part for batch in batches for part in slices(batch, "text", SMALL_SLICE)):
            hashes, starts = _word_hashes(batch["text"])
            text = np.repeat(np.arange(len(batch)), np.diff(starts))
            words = np.unique((text << FEATURE_BITS) + (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
            totals += np.bincount(words & ((1 << FEATURE_BITS) - 1), minlength=len(totals))
            n += len(batch)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(np.append(found, -1)), "n": pa.array(np.append(totals[found], n))})

    counts = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((1 << FEATURE_BITS) + 1)  # the last one is the number of texts
    totals[counts["feature"]] = counts["n"]
    return Weights(np.log(1 + (1 + totals[-1]) / (1 + totals[:-1])))


class Sampler:
    """Improved consistent weighted sampling with random numbers from tables by hash."""

    def __init__(self, samples: int = BANDS * ROWS, seed: int = 7):
        random = np.random.default_rng(seed)
        shape = (1 << 14, samples)
        self.step = random.gamma(2, 1, shape).astype(np.float32)
        self.shift = random.uniform(0, 1, shape).astype(np.float32)
        self.level = np.log(random.gamma(2, 1, shape)).astype(np.float32)

    def __call__(self, runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hash for each sample: of the run drawn and the level of its weight."""
        best = np.full(self.step.shape[1], np.inf, np.float32)
        drawn = np.zeros(self.step.shape[1], np.uint64)
        for at in range(0, len(runs), 4096):  # bounds the memory that a long text takes
            part = runs[at : at + 4096]
            row = (part >> np.uint64(50)).astype(np.int64)
            step, shift = self.step[row], self.shift[row]
            level = np.floor(np.log(weights[at : at + 4096]).astype(np.float32)[:, None] / step + shift)
            order = self.level[row] - step * (level - shift + 1)
            least = order.argmin(axis=0)
            columns = np.arange(len(best))
            better = order[least, columns] < best
            best = np.where(better, order[least, columns], best)
            drawn = np.where(better, _mix(part[least] + level[least, columns].astype(np.int64).astype(np.uint64)), drawn)
        return drawn


def _band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in samples.reshape(BANDS, ROWS).T:
        keys = _mix(keys * _MIX + row)
    return keys.view(np.int64)


def sketch(texts: DataFrame, weights: Weights) -> DataFrame:
    """`id`, `digest` of the text and `bands`, its band keys (NULL without words)."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for batch in (part for batch in batches for part in slices(batch, "text", SMALL_SLICE)):
            bands = [
                _band_keys(sampler(runs, counts * weight)) if len(runs) else None
                for runs, counts, weight in shared.value.bags(batch["text"])
            ]
            yield pa.RecordBatch.from_pydict(
                {"id": batch["id"], "digest": batch["digest"], "bands": pa.array(bands, pa.list_(pa.int64()))}
            )

    digested = texts.select("id", "text", F.unhex(F.sha2("text", 256)).alias("digest"))
    return digested.mapInArrow(keys, "id long, digest binary, bands array<long>")


def band_members(distinct: DataFrame) -> DataFrame:
    """`id`, `band` and `n`, the texts of the band, of all bands with several texts.

    Bands that bring the same texts together count once.
    """
    buckets = distinct.select("id", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sum"), F.min("id").alias("least")
    )
    chosen = sizes.where("n > 1").groupBy("n", "sum", "least").agg(F.min("band").alias("band"))
    return buckets.join(chosen.select("band", "n"), "band")


def first_blocks(members: DataFrame) -> DataFrame:
    """`id`, `block`, `side`, `root`: each chunk of a band with the band's leaders, to compare in one task.

    The leaders, some `LEADERS` texts of a band of several chunks, tie the near copies in all chunks together.
    """
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    leads = (F.col("n") > CHUNK) & (F.pmod(F.xxhash64("band", "id"), "n") < LEADERS)
    own = F.array(F.pmod(F.xxhash64("id"), chunks).cast("int"))
    chunk = F.explode(F.when(leads, F.sequence(F.lit(0), chunks - 1)).otherwise(own))
    dealt = members.select("id", "band", chunk.alias("chunk"))
    return dealt.select("id", F.xxhash64("band", "chunk").alias("block"), F.lit(0).alias("side"), F.col("id").alias("root"))


def remaining_blocks(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Like `first_blocks`, the comparisons that a band of several chunks still needs.

    `roots` holds the classes found so far (`node`, `root`). Texts outside a band's largest
    class are compared with all others of the band, those inside only with them. So a
    band that is one class already needs nothing, and no pair of different classes is left out.
    """
    large = members.where(F.col("n") > CHUNK).join(roots.withColumnRenamed("node", "id"), "id", "left")
    large = large.select("id", "band", "n", F.coalesce("root", "id").alias("root"))
    classes = large.groupBy("band", "n", "root").agg(F.count("*").alias("size"))
    largest = classes.groupBy("band", "n").agg(F.max(F.struct("size", "root")).alias("largest")).where("largest.size < n")
    inner = F.ceil(F.col("largest.size") / CHUNK).cast("int")
    outer = F.ceil((F.col("n") - F.col("largest.size")) / CHUNK).cast("int")
    counted = largest.select("band", F.col("largest.root").alias("main"), inner.alias("inner"), outer.alias("outer"))
    dealt = large.join(counted, "band").withColumn("inside", F.col("root") == F.col("main"))
    last, place = F.col("inner") + F.col("outer") - 1, F.xxhash64("id")
    dealt = dealt.withColumn("chunk", F.when(F.col("inside"), F.pmod(place, "inner")).otherwise(F.col("inner") + F.pmod(place, "outer")).cast("int"))
    other = F.explode(F.sequence(F.when(F.col("inside"), F.col("inner")).otherwise(0), last))
    return dealt.withColumn("other", other).select(
        "id",
        F.xxhash64("band", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block"),
        F.when(F.col("chunk") == F.col("other"), 0).when(F.col("chunk") < F.col("other"), 1).otherwise(2).alias("side"),
        "root",
    )


def links_of(ids: np.ndarray, sides: np.ndarray, roots: np.ndarray, bags: list, similarity: float) -> list[tuple[int, int]]:
    """Links that join all texts of a block which similar pairs connect.

    Every pair is compared, unless both are connected already or their weights differ too
    much. Texts with the same root are connected from the start. Texts of sides 1 and 2 are
    compared across only.
    """
    sizes = np.array([len(runs) for runs, _, _ in bags])
    starts = np.append(0, np.cumsum(sizes))[:-1]
    codes = np.unique(np.concatenate([runs for runs, _, _ in bags]), return_inverse=True)[1]
    counts = np.concatenate([counts for _, counts, _ in bags]).astype(np.float32)
    weight = np.concatenate([weight for _, _, weight in bags])
    total = np.add.reduceat(counts * weight, starts)
    group, links, own = roots.copy(), [], np.zeros(codes.max() + 1, np.float32)
    for i in range(len(ids) - 1):
        open_pairs = (group != group[i]) & ((sides != sides[i]) | (sides == 0)) & (np.arange(len(ids)) > i)
        open_pairs &= np.minimum(total, total[i]) >= (similarity - 1e-9) * np.maximum(total, total[i])
        if not open_pairs.any():
            continue
        at = slice(starts[i], starts[i] + sizes[i])
        own[codes[at]] = counts[at]
        common = np.add.reduceat(np.minimum(own[codes], counts) * weight, starts)
        own[codes[at]] = 0
        for j in np.flatnonzero(open_pairs & (common >= (similarity - 1e-9) * (total + total[i] - common))):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(ids[i]), int(ids[j])))
    return links


def near_duplicate_classes(
    docs: DataFrame, workspace: Workspace, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`id_col` and `class_id`, the smallest id of the document's class, for every document.

    Documents are in one class if their texts are equal or a chain of pairs as similar as
    `similarity` connects them. NULL texts and ones without words are classes of their own.
    Ids are whole numbers; rows that repeat an id share its class, rows without one are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where("id IS NOT NULL")
    weights = document_frequencies(texts)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    path = workspace.staging("sketches")
    sketch(texts, weights).write.parquet(path)
    sketches = docs.sparkSession.read.parquet(path)
    distinct = (
        sketches.where("bands IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.min("bands").alias("bands"), F.count("*").alias("copies"))
    )

    def compare(block: pa.Table) -> pa.Table:
        bags = list(shared.value.bags(block["text"]))
        links = links_of(*(block[name].to_numpy() for name in ("id", "side", "root")), bags, similarity)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def links_in(blocks: DataFrame) -> DataFrame:
        return blocks.join(texts, "id").groupBy("block").applyInArrow(compare, "a long, b long")

    # An id that repeats with another text joins the classes of both.
    digest = F.xxhash64("digest")
    repeated = sketches.groupBy("id").agg(F.min(digest).alias("least"), F.max(digest).alias("most")).where("least < most")
    same_id = sketches.join(repeated.select("id"), "id").join(distinct.select("digest", F.col("id").alias("b")), "digest")

    members = band_members(distinct.select("id", "bands"))
    links = links_in(first_blocks(members)).union(same_id.select("id", "b"))
    roots = components(links, workspace.staging("links"))
    path = workspace.staging("remaining")
    remaining_blocks(members, roots).write.parquet(path)
    remaining = docs.sparkSession.read.parquet(path)
    if not remaining.isEmpty():
        links = links_in(remaining).union(roots.select("node", "root"))
        roots = components(links, workspace.staging("links"))

    classes = (
        distinct.join(roots.withColumnRenamed("node", "id"), "id", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .select("digest", F.coalesce("root", "id").alias("class_id"))
    )
    return sketches.join(classes, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.when(F.col("bands").isNotNull(), F.col("class_id")), "id").alias("class_id")
    )


def keep_one_of_each(docs: DataFrame, workspace: Workspace, similarity: float = SIMILARITY, id_col: str = "doc_id") -> DataFrame:
    """One row of each class of near duplicates, the one with the smallest id; columns as they are.

    Rows are told apart by themselves, not by id: one without an id stays only if its whole
    class has none, and an id that holds several texts keeps those that are no copies. Of
    texts without words, only repeats under the same id go.
    """
    path = workspace.staging("rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    classes = near_duplicate_classes(stored, workspace, similarity, "_row")
    rows = stored.select("_row", F.col(id_col).alias("id"), F.sha2(F.col("text").cast("string"), 256).alias("digest"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "_row", "digest")).alias("first")
    kept = rows.join(classes, "_row").groupBy("class_id").agg(first).select("first.*")
    kept = kept.groupBy("id", "digest").agg(F.min("_row").alias("_row"))
    surplus = rows.select("_row").join(kept, "_row", "left_anti")
    return stored.join(surplus, "_row", "left_anti").select(*docs.columns)

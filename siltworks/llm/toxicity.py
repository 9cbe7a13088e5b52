"""Toxicity classifier on character n-grams: bags of subword embeddings and a linear softmax.

A word is the mean of its n-gram vectors, a text the mean of its words, and a softmax layer
scores the text. Vectors and layer are trained together. Misspelt words share most n-grams
with the words they stand for, so they score alike without having been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.words import SMALL_SLICE, slices, split_words, spread

BUCKETS = 1 << 17
LENGTHS = (3, 4, 5, 6)
#: Texts average hundreds of words, few of them telling; this brings their mean to a scale that trains well.
SCALE = 100.0
#: N-grams that get a vector, and how strongly vectors are pulled to zero.
FEATURES, DECAY = 1000, 1e-4
#: Words whose n-grams are scored at once. A word has some 20 of them, so this bounds a task's memory.
WORDS_AT_ONCE = 20_000


@dataclass(frozen=True)
class Model:
    """What the trained vectors and layer come to: log-odds of each n-gram, and of no text."""

    odds: np.ndarray
    bias: float


def _ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words, and for each the word it is from.

    Letters A to Z count as lower case, all other ASCII signs but digits as one sign.
    """
    words = words.cast(pa.large_binary())
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    data = np.zeros(len(owner), np.uint64)
    raw = np.frombuffer(words.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    signs = np.arange(256)
    signs[65:91] += 32
    signs[[i for i in range(128) if not chr(i).isalnum()]] = 0
    data[np.arange(len(raw)) + np.repeat(np.arange(len(words)), lengths)] = signs[raw]

    hashes, owners, value = [], [], np.zeros(len(data), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        value = value[: len(data) - n + 1] * np.uint64(0x100000001B3) + data[n - 1 :] + np.uint64(1)
        if n in LENGTHS and len(value):
            whole = owner[: len(value)] == owner[n - 1 :]
            mixed = value[whole] * np.uint64(0x9E3779B97F4A7C15)
            hashes.append((mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64))
            owners.append(owner[: len(value)][whole])
    return np.concatenate(hashes or [np.zeros(0, np.int64)]), np.concatenate(owners or [np.zeros(0, np.int64)])


def _telling(gram: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """The n-grams whose share of toxic uses is furthest from the mean, by chi-square.

    `toxic` and `clean` count, for each n-gram of each word, the word's texts of either class.
    """
    toxic, clean = np.bincount(gram, toxic, BUCKETS), np.bincount(gram, clean, BUCKETS)
    uses = toxic + clean
    mean = toxic.sum() / max(1.0, uses.sum())
    surprise = (toxic - uses * mean) ** 2 / np.maximum(1e-9, uses * mean * (1 - mean))
    return np.sort(np.argsort(-surprise, kind="stable")[:FEATURES])


def train(texts: list[str], toxic: list[int], dims: int = 4, steps: int = 300, rate: float = 0.05, seed: int = 1) -> Model:
    """Fit n-gram vectors and softmax layer together by Adam over all given texts.

    Only the `FEATURES` most telling n-grams get a vector; all others stay at zero, so that
    the model cannot learn single texts by heart. Without examples of both classes the score
    is constant.
    """
    labels = np.array(toxic, float)
    if len(set(toxic)) < 2:
        return Model(np.zeros(BUCKETS), 4.0 * (2 * labels.mean() - 1) if len(labels) else -4.0)
    words = split_words(pa.array(texts, pa.string()))
    n_words = len(words.distinct)
    text = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    pairs, counts = np.unique(text * n_words + words.codes, return_counts=True)
    text, word = np.divmod(pairs, n_words)
    share = counts / np.maximum(1, np.diff(words.starts))[text] * SCALE
    gram, owner = _ngrams(words.distinct)
    part = 1 / np.maximum(1, np.bincount(owner, minlength=n_words))[owner]
    uses = [np.bincount(word, labels[text] == toxic, n_words)[owner] for toxic in (1, 0)]
    chosen = _telling(gram, *uses)

    # bags[text, feature]: the weight of the feature's vector in the text's mean
    feature = np.full(BUCKETS, -1)
    feature[chosen] = np.arange(len(chosen))
    kept = feature[gram] >= 0
    gram, owner, part = feature[gram[kept]], owner[kept], part[kept]
    order = np.argsort(owner, kind="stable")
    gram, part, first = gram[order], part[order], np.searchsorted(owner[order], np.arange(n_words + 1))
    bags = np.zeros((len(texts), len(chosen)), np.float32)
    for part_of in np.array_split(np.arange(len(word)), len(word) // 100_000 + 1):  # bounds the memory taken at once
        at, ends = spread(np.arange(len(gram)), first, word[part_of])
        of = np.repeat(part_of, np.diff(np.append(0, ends)))
        np.add.at(bags, (text[of], gram[at]), (share[of] * part[at]).astype(np.float32))

    random = np.random.default_rng(seed)
    vectors, layer, bias = np.zeros((len(chosen), dims)), random.normal(0, 1, (dims, 2)), np.zeros(2)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, layer, bias)]
    target = np.stack([1 - labels, labels], axis=1)
    weight = (target / target.sum(axis=0) / 2).sum(axis=1, keepdims=True)  # both classes count the same
    for step in range(1, steps + 1):
        means = bags @ vectors.astype(np.float32)
        logits = means @ layer + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) * weight
        slopes = (bags.T @ (error @ layer.T).astype(np.float32) + DECAY * vectors, means.T @ error, error.sum(axis=0))
        for value, slope, (mean, square) in zip((vectors, layer, bias), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    log_odds = np.zeros(BUCKETS)
    log_odds[chosen] = vectors @ (layer[:, 1] - layer[:, 0])
    return Model(log_odds, float(bias[1] - bias[0]))


def _word_odds(model: Model, words: pa.Array) -> np.ndarray:
    """The mean log-odds of each word's n-grams."""
    gram, owner = _ngrams(words)
    return np.bincount(owner, model.odds[gram], len(words)) / np.maximum(1, np.bincount(owner, minlength=len(words)))


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability that each text of a batch is toxic."""
    words = split_words(texts)
    starts = range(0, len(words.distinct), WORDS_AT_ONCE)
    by_word = np.concatenate([_word_odds(model, words.distinct.slice(start, WORDS_AT_ONCE)) for start in starts] or [np.zeros(0)])
    sums = np.append(0, np.cumsum(by_word[words.codes]))[words.starts]
    means = np.diff(sums) / np.maximum(1, np.diff(words.starts))
    return 1 / (1 + np.exp(-np.clip(means * SCALE + model.bias, -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 1500) -> Model:
    """Train on the labelled documents, on at most about `max_texts` of each class.

    `labels` holds `doc_id` and `toxic` (0, 1; other values are no examples). The sample is
    drawn by a hash of the id, so a rerun trains the same model.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    counts = dict(labels.groupBy("toxic").count().collect())
    limit = 1 << 30
    chosen = F.lit(False)
    for toxic, count in counts.items():
        chosen |= (F.col("toxic") == toxic) & (F.pmod(F.xxhash64("doc_id"), F.lit(limit)) <= int(limit * min(1, max_texts / count)))
    # `max_texts` bounds the chosen labels, so they go to the texts and not the texts to them.
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(labels.where(chosen)), "doc_id")
    rows = sample.where("text IS NOT NULL").toPandas().sort_values(["doc_id", "toxic", "text"])
    return train(rows["text"].tolist(), rows["toxic"].astype(int).tolist())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from a score of 0.5) to every document.

    Only the text counts; a NULL text scores as an empty one. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")
    schema = docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, "text", SMALL_SLICE)):
            scores = score_texts(shared.value, batch["text"])
            yield batch.append_column("score", pa.array(scores)).append_column(
                "predicted", pa.array((scores >= 0.5).astype(np.int32))
            )

    return docs.mapInArrow(add_scores, schema)

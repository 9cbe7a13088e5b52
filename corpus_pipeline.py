"""Prepare a training corpus: drop toxic and poor texts and near copies, mix, encode.

Each stage takes the documents that the one before it kept, as stored in Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siltworks.jobs.inputs import load
from siltworks.llm import byte_pairs, line_quality, mixing, near_duplicates, toxicity
from siltworks.llm.queries import MIX_WEIGHTS, mix_levels
from siltworks.workspace import Workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on a bounded sample of each label, does not call toxic."""
    model = toxicity.fit(docs, load(spark, input_dir, "labels"))
    return toxicity.score(docs, model).where("predicted = 0").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that pass the line-first quality rules, without their failing lines."""
    return line_quality.clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs, Workspace.fresh(spark, "near-duplicates"))


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents, those of small sources up to three times to near the target weights."""
    return mixing.mix(docs, mix_levels(), MIX_WEIGHTS, share=None, max_epochs=3).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """`doc_id` and packed `token_ids` of every document."""
    return byte_pairs.encode(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written and read again before the next."""
    workspace = Workspace.fresh(spark, "corpus")
    docs = load(spark, input_dir, "documents")
    for name, stage in STAGES:
        path = workspace.path(name)
        stage(spark, docs, input_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

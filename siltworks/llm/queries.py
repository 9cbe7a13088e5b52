"""Corpus jobs over a folder of Parquet tables: `(spark, input_dir) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.jobs.inputs import load
from siltworks.llm import (
    byte_pairs,
    lexical_search,
    line_quality,
    mixing,
    near_duplicates,
    packing,
    page_text,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
    vector_search,
)
from siltworks.workspace import Workspace


def encode_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode every document to BPE ids and decode them again, with digests of both."""
    tokens = byte_pairs.decode(byte_pairs.encode(load(spark, input_dir, "documents")))
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write every document's ids to binary token files in doc_id order and read them back."""
    folder = Workspace.fresh(spark, "tokens").path("sequences")
    index = token_files.write_sequences(load(spark, input_dir, "documents"), folder, end_id=2)
    return token_files.read_sequences(index, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def judge_line_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    judged = line_quality.judge(load(spark, input_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def judge_page_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block every page by its URL, by rule or by learned path template."""
    judged = url_filter.judge_urls(load(spark, input_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "template")


def _in_steps(vectors: DataFrame, steps: int) -> DataFrame:
    """The usable vectors with each component as a whole number of `steps` to one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)))


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, on a scale of 256 steps."""
    return vector_search.top_k(_in_steps(load(spark, input_dir, "embeddings"), 256), F.col("vec_id") % 50 == 0)


def compress_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """A code of four bytes for every vector, with its error and that of all vectors of its label."""
    vectors = _in_steps(load(spark, input_dir, "embeddings"), 1024)
    codes = vector_codes.compress(vectors, Workspace.fresh(spark, "vector-codes"), keep=("label",))
    rows = vector_codes.add_group_error(codes.rows, "label", "label_error")
    return rows.select("vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256"))


def search_benchmark_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return lexical_search.top_k(load(spark, input_dir, "documents"), load(spark, input_dir, "benchmark"))


def pack_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    workspace = Workspace.fresh(spark, "packing")
    pieces = packing.pack(load(spark, input_dir, "documents"), workspace, capacity=1024, end_id=2)
    ids = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", ids, "sequence_id", "offset")


def score_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that saw four fifths of the labels."""
    docs, labels = load(spark, input_dir, "documents").select("doc_id", "text"), load(spark, input_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = load(spark, input_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(docs, Workspace.fresh(spark, "near-duplicates"))


#: The mix of the training corpus: half from the large crawl, English at twice the weight of others.
MIX_WEIGHTS = {
    ("crawl",): 1.0,
    ("curated",): 1.0,
    ("crawl", "en"): 2.0,
    ("curated", "en"): 2.0,
}


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document; the source `src0` is the crawl."""
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mix_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Choose documents to the target weights, small sources up to three times over."""
    docs = load(spark, input_dir, "documents")
    mixed = mixing.mix(docs, mix_levels(), MIX_WEIGHTS, share=1.0, max_epochs=3)
    return mixed.select("doc_id", "epoch", "lang", "source", F.ceil(F.octet_length("text") / 4).alias("n_tokens"))


def extract_page_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract(load(spark, input_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents: NULL and empty texts, copies, blanks of all kinds, a long text, clashing column names."""
    base = " ".join(f"word{i} and" for i in range(60)) + "."
    texts = [
        base, base, base.replace("word59", "other"), "", None, "  \n\t ", "a   b 　 c\x1c  d\n\n e é  ü ß\n",
        "日本語 の テキスト  です", " ".join(f"long{i}" for i in range(30_000)), "x", "idiot!! " * 5, "don't 123 we'll",
    ]
    rows = [(i, text, "en" if i % 2 else None, "src0", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def given_pages(spark, data_dir):
    """The markup of some hundred web pages."""
    return [row.html for row in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").orderBy("page_id").collect() if row.html]

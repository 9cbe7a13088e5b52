"""Encoding against the tokenizer libraries on whole texts, and exact round trips."""

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from siltworks.llm import byte_pairs, token_files
from siltworks.workspace import Workspace


@pytest.fixture(scope="module")
def expected(docs):
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks_path())
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return {row.doc_id: (row.text or "", whole.encode_ordinary(row.text or "")) for row in docs.collect()}


def test_ids_equal_those_of_whole_texts_and_decode_again(docs, expected):
    rows = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    found = {row.doc_id: (row.decoded.decode(), np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows}
    assert len(rows) == len(expected) and found == expected


def test_long_near_copies_keep_their_own_words(spark):
    same = " ".join(f"w{i}" for i in range(6000))
    texts = {i: f"{same} {1000 + i}" for i in range(40)}
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(texts.items()), 40), "doc_id long, text string")
    rows = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    assert {row.doc_id: row.decoded.decode() for row in rows} == texts


def test_no_documents_give_no_ids(no_docs):
    assert byte_pairs.encode(no_docs).count() == 0


def test_token_files_hold_all_sequences_in_order(spark, docs, expected):
    folder = Workspace.fresh(spark, "test-tokens").path("sequences")
    index = token_files.write_sequences(docs, folder, end_id=2)
    start = 0
    for row in token_files.read_sequences(index, folder).orderBy("doc_id").collect():
        assert row.start == start
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected[row.doc_id][1] + [2]
        start += row.n_tokens


def test_damaged_records_are_found():
    record = token_files.frame(b"abcd")
    assert token_files.unframe(record) == b"abcd"
    for at in (0, 9, 13, len(record) - 1):
        damaged = bytearray(record)  # deliberately corrupted for the test
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            token_files.unframe(bytes(damaged))


def test_odd_signs_give_the_ids_of_whole_texts():
    definition = open(token_files.default_tokenizer_path(), encoding="utf-8").read()
    encoder, random = token_files._Encoder(definition), np.random.default_rng(5)
    signs = ["'", "'s", "'ll", "s", " ", "  ", "\n", " ", "　", "\x1c", "é", "×", "é", "12", "²", ",", "!!", "中", "<|endoftext|>"]
    texts = ["".join(random.choice(signs, random.integers(1, 12))) for _ in range(3000)]
    whole = [found.ids for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder(pa.array(texts))] == whole

"""The corpus pipeline from end to end over a small made-up corpus."""

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path, monkeypatch):
    # Made-up documents: prose, insults, menus, near copies of a prose text, and odd rows.
    def prose(n):
        return " ".join(f"On day {n * 50 + i} the walker{n} saw river{n * 7 + i} and hill{n * 11 + i}, then went home." for i in range(12))

    texts = {n: prose(n) for n in range(60)}
    texts |= {n: prose(n) + " You are a stupid worthless idiot, you moron." for n in range(100, 140)}
    texts |= {200: " | ".join(f"Entry{i}" for i in range(60)), 201: None, 202: ""}
    texts |= {300: prose(5), 301: prose(6).replace("hill70", "hill")}
    docs = [(n, text, "en", "src0" if n % 2 else "src1", len(text or "")) for n, text in texts.items()]
    labels = [(n, 1, int(100 <= n < 140)) for n in texts if n < 200]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {}

    def noted(name, stage):
        def run(spark, docs, input_dir):
            kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
            found = stage(spark, docs, input_dir)
            assert name == "byte_pairs" or found.columns == docs.columns
            return found

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, noted(name, stage)) for name, stage in corpus_pipeline.STAGES])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    prose_ids = set(range(60))
    assert kept["toxicity"] == set(texts)
    assert kept["quality_rules"] >= prose_ids | {300, 301} and not kept["quality_rules"] & set(range(100, 140))
    assert kept["near_duplicates"] == prose_ids | {300, 301}
    assert kept["mixing"] == kept["byte_pairs"] == prose_ids
    assert {row.doc_id for row in rows} == prose_ids and all(row.token_ids for row in rows)

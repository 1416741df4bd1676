"""The corpus pipeline on a small table made up for this test."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    plain = " ".join(f"word{i}" for i in range(60))
    item = " ".join(f"exam{i}" for i in range(20))
    docs = [(i, f"text{i} " * 3 + f"calm{i}", "s") for i in range(200)]
    docs += [(200 + i, f"text{i} grumpf other{i}", "s") for i in range(50)]
    docs += [(300, plain, "s"), (301, plain, "s"), (302, f"intro {item} outro", "s"), (303, "token=abcdefghijklmnop", "s"),
             (304, None, None), (305, "", None)]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 200)) for i in range(250)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {*range(200), 300, 303, 304, 305}
    assert rows[304].n_tokens == rows[305].n_tokens == 0 < rows[303].n_tokens
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "near_duplicates", "decontamination", "secrets", "tokens"]

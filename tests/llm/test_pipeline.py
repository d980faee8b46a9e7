"""The pipeline on a small table made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_filter_redact_and_pack(spark, tmp_path):
    def prose(i, n=60):
        return " ".join(f"word{chr(97 + (i * 7 + j * j) % 26)}{chr(97 + (i + j) % 26)}{chr(97 + j % 26)}" for j in range(n))

    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(i, prose(i), "en", "s", 1, "x") for i in range(12)]
    rows += [(20, prose(3), "en", "s", 1, "x"), (21, f"{prose(30)} {passage}", "en", None, 1, "x"), (22, "123 456", None, "s", 1, "x"),
             (23, None, None, None, None, None), (24, f"{prose(24)} a@b.example.com", "en", "s", 1, "x"), (1, prose(1), "en", "s", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) - {3, 20} == {0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 24} and len({3, 20} & set(kept)) == 1
    assert kept[24].text.endswith(" [EMAIL]") and kept[24].n_chars == len(kept[24].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == 13 and packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096

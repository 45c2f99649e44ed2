"""The document pipeline's stages on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_filters_keep_columns_that_models_use_too(spark, tmp_path):
    rows = [(i, f"{'the house was with them and' if i % 2 else 'das haus war mit ihnen und'} so{i} " * 9, ("de", "en")[i % 2], i / 9, "mine", "x")
            for i in range(40)] + [(40, "?? 12", "en", 0.0, "mine", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, kept string, document string")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    known = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(map(tuple, known.collect())) == rows[:40]
    judged = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert judged.columns == docs.columns and {tuple(r) for r in judged.collect()} <= set(rows)
    silent = docs.withColumn("lang", docs.lang.substr(9, 1)).replace("", None, "lang")
    assert corpus_pipeline.keep_known_languages(spark, silent, str(tmp_path)).count() == 41

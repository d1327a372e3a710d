"""The stages in order on a small made-up corpus, with odd rows."""

import hashlib
import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    rows, labels = [], []
    passage = " ".join(word() for _ in range(60))
    for i in range(300):
        words = [word() for _ in range(rng.randint(60, 200))]
        if i % 5 == 0:
            words[::15] = ["zork" + word() for _ in words[::15]]
        rows.append((i, " ".join(words) + (f" {passage}" if i % 7 == 1 else ""), "en", "s", 0))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000, rows[1][1], "en", "s", 0), (1001, rows[2][1] + " more", "en", "s", 0), (1002, None, None, None, None), (1003, "", "en", "s", 0),
             (None, "no id " + rows[3][1], "en", "s", 0), (1004, f'password = "{hashlib.sha1(b"made up").hexdigest()}" ' + rows[4][1][::-1], "en", "s", 0)]
    rows += [(1005, rows[i][1][::-1], "en", "s", 0) for i in (6, 8, 8)]  # two unrelated texts under one id, one of them twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert k == 4 or out.dtypes == docs.dtypes
        out.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert k > 3 or docs.where("doc_id = 1005").count() == (3 if k == 0 else 2)
        kept.append({} if k == 4 else {r.doc_id: r.text for r in docs.collect()})
    assert sum(i is not None and i < 300 and i % 5 == 0 for i in kept[0]) <= 3 and len(kept[0]) > 230
    assert {1000, 1001} <= set(kept[0]) and not {1000, 1001} & set(kept[1]) and None in kept[1]
    assert sum(passage in (t or "") for t in kept[2].values()) == 1
    assert "password" in kept[2][1004] and "[SECRET]" in kept[3][1004]
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == set(kept[3])


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

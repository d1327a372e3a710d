"""License scans against a plain search over made-up texts."""

import random
import re

from pyspark.sql import functions as F

from moodlens.llm import licenses
from moodlens.llm.jobs import license_labels

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    starts = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = sorted(i for i, _ in starts)
    return len(words), len(places), *((places[0], places[-1]) if places else (None, None)), ",".join(sorted({label for _, label in starts}))


def test_names_are_found_exactly(spark, tmp_path):
    rng = random.Random(5)
    pool = ["MIT", "mit", "License", "license", "apache", "General", "public", "GPL", "wort", "é", "Kelvin", "Licİense", "x2", "\n", "--", "."]
    rows = [(i, " ".join(rng.choices(pool, k=rng.randint(0, 60))), 7) for i in range(300)]
    rows += [(300, None, 7), (301, "", 7), (None, "the MIT License", 7), rows[0], (302, "mit " * 50_000 + "license", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, row int").write.parquet(f"{tmp_path}/documents.parquet")
    got = license_labels(spark, str(tmp_path)).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(((r.doc_id, *r[1:6]) for r in got), key=key) == sorted(((r[0], *plain(r[1])) for r in rows), key=key)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got if r.base_labels)


def test_notices_need_their_key_phrases_in_place(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    texts = {
        f"# {bsd}:": ["bsd"], bsd.replace("permitted", "allowed"): ["bsd"], bsd.replace("binary", "other"): [], " ".join(reversed(bsd.split())): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"], "Licensed under CC BY 4.0.": ["cc-by"], "written by nc and cc": [],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [f.label for f in r.licenses] for r in licenses.scan_licenses(df).collect()}
    assert got == dict(enumerate(texts.values()))


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_text_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    df = spark.createDataFrame([(i, f"text {i} under the MIT License") for i in range(50)], "doc_id long, text string")
    found = licenses.scan_licenses(df.withColumn("text", counted("text"))).collect()
    assert [len(r.licenses) for r in found] == [1] * 50 and reads.value == 50

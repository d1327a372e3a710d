"""Text statistics against plain counting; robust distances against planted junk."""

import random
import re

from moodlens.llm import outliers


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered), len(lines)


def test_counts_match_plain_ones():
    rng = random.Random(2)
    bits = ["a", "b", "é\x1c", " ", " ", " ", "\n", "\x0b", "\r", "#", "|", "\xa0"]
    for text in [None, "", " \n", "a b c a b c", *("".join(rng.choices(bits, k=rng.randint(1, 80))) for _ in range(800))]:
        assert outliers.text_counts(text) == plain_counts(text)


def test_junk_is_rejected_per_source_and_odd_rows_have_a_verdict(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(60, 300))), rng.choice(["en", None]), "s", 0) for i in range(900)]
    # Another source where every word carries a mark: normal there, junk elsewhere.
    rows += [(i, " ".join(w + "#" for w in rng.choices(words, k=80)), "en", "marks", 0) for i in range(1000, 1300)]
    rows += [(i, " ".join(w + "$$$" for w in rng.choices(words, k=80)), "en", "s", 0) for i in range(2000, 2100)]
    rows += [(3000, None, "en", "s", 0), (3001, "", None, None, 0), (3002, "one two three " * 90, "en", "s", 0),
             (3003, rows[0][1], "xx", "rare", 0), (None, rows[1][1], "en", "s", 0), rows[2]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int")
    got = outliers.quality_verdicts(df).collect()
    assert len(got) == len(rows)
    rejected = {r.doc_id for r in got if not r.kept}
    assert rejected == {*range(2000, 2100), 3000, 3001, 3002}
    assert {r.doc_id for r in got if r.base_failed} == {3000, 3001, 3002}
    assert outliers.quality_verdicts(df.where("false")).count() == 0


def test_a_small_source_is_judged_by_its_own_style(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000)]
    text = lambda mark="": " ".join(w + mark for w in rng.choices(words, k=rng.randint(60, 300)))
    rows = [(i, text(), "de", f"s{i % 5}") for i in range(400)]
    # Made-up source of few documents where every word carries a mark, one of them with far more marks.
    rows += [(i, text("|"), "de", "marks") for i in range(1000, 1040)] + [(2000, text("|||||||||"), "de", "marks"), (2001, text("|"), "de", "s1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.quality_verdicts(df).collect() if not r.kept} == {2000, 2001}

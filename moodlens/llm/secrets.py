"""Secret scans: a random forest removes false positives from pattern findings.

A wide pattern finds every long run of key-like characters with a digit in it,
every AWS key id, whatever is assigned to a name like ``password``, and the
password in an address like ``scheme://user:password@host``.
What a finding looks like (length, changes between kinds of characters, how much
of it dictionary words cover) and where it stands (path, words before and after)
then decides.  The forest learns from findings whose surroundings settle what
they are; each of them also appears without its surroundings, so that the
characters alone must suffice for findings in unfamiliar places.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.session import written

NAMES = "token|secret|passw(?:or)?d|api.?key|access.?key|private.?key|credential|auth|bearer"
LONG_RUN = r"(?=[A-Za-z_+/=-]*[0-9])[\w+/=-]{16,}"
AWS_ID = r"A[KS]IA[A-Z2-7]{16}(?![\w+/=-])"
# A quoted value ends at its quote.  Another one ends at white space, a quote, closing signs, a tag or the next name.
QUOTED = "|".join(rf"(?<={q})(?:[^{q}\\\n]++|\\.)++(?={q})" for q in "\"'`")
BARE = r"(?:[^\s\"'`&.,;)\]}<]++|[&.,;)\]}<]++(?![\s\"'`]|\z|/?[\w.-]{1,40}\s?[=:>]))++"
ASSIGNED = (
    r"(?<=[=:>\s\"'`])(?<=(?i:" + NAMES + r")[\"'`]?[ \t]{0,3}(?::=|=>|==|=|:)[ \t]{0,3}[\"'`]?)(?!(?<=[=:])[=>])"
    rf"(?:{QUOTED}|{BARE})"
)
IN_ADDRESS = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@\"'`<>]++(?=@)"
# A run that begins with the name of a credential and "=" is left to its value.
CANDIDATE = rf"(?:{ASSIGNED}|{IN_ADDRESS}|(?<![\w+/=-])(?![A-Za-z_-]*(?i:{NAMES})=)(?:{LONG_RUN}|{AWS_ID}))"
# Words before a value that name it a credential, or something harmless.
CREDENTIAL = rf"(?i)({NAMES})\W{{0,6}}$"
HARMLESS = r"(?i)(sha\d*|md5|hash|digest|checksum|commit|uuid|etag|example|sample|phone|card|order|invoice)\W{0,6}$"
TEST_PATH = r"(?i)(test|example|sample|fixture|doc|mock|demo)"
CHANGES = r"(?<=[0-9])[^0-9]|(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Za-z]"
ALTERNATIONS = r"(?i)(?<=[aeiou])[b-df-hj-np-tv-z]"
FEATURES = [
    "length", "digits", "changes", "alternations", "distinct", "covered", "test_path", "assigned", "quoted", "credential", "harmless",
    "in_address",
]
# Findings of each label in the documents that the forest is fitted on at most, and dictionary words.
SAMPLE = 10_000
DICTIONARY = 300
MARK = "[SECRET]"
# What often follows the name of a credential without being one.
PLAIN_WORDS = (
    "required string none optional null true false missing expired invalid the it a he she they we this that never always "
    "changed reset hidden unknown empty number value text see use your my not is love people about after before nothing something"
).split()


def frequent_words(documents: DataFrame) -> list[str]:
    """The most frequent words of four or more letters, counted over all texts."""
    words = documents.select(F.explode(F.expr(r"regexp_extract_all(lower(text), '[a-z]{4,}', 0)")).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY)
    return [r["word"] for r in top.collect()]


def findings(documents: DataFrame, path: Column | None = None) -> DataFrame:
    """All candidates: their row's ``row`` key and ``path``, ``start`` from 0, ``value``, text ``before`` and ``after``."""
    # Each match starts where the last one ended, so that a text is read once, however long its rest.
    pattern = F.lit(f"(?s)\\G(.*?)({CANDIDATE})(?=(.{{0,20}}))")
    parts = F.arrays_zip(*(F.regexp_extract_all("text", pattern, F.lit(i)).alias(n) for i, n in ((1, "gap"), (2, "value"), (3, "after"))))
    found = documents.select("row", (F.lit("") if path is None else path).alias("path"), F.posexplode(parts).alias("at", "part"))
    so_far = Window.partitionBy("row").orderBy("at")
    end = F.sum(F.length("part.gap") + F.length("part.value")).over(so_far)
    return found.select(
        "row", "path", (end - F.length("part.value")).cast("long").alias("start"), "part.value", "part.after",
        F.expr("right(part.gap, 40)").alias("before"),
    )


def features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with one number per entry of ``FEATURES``."""
    size = F.length("value")
    rest = F.regexp_replace(F.lower("value"), "|".join(dictionary) or "(?!)", "")
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    return found.withColumns({
        "length": size.cast("double"),
        "digits": F.regexp_count("value", F.lit("[0-9]")) / size,
        "changes": F.regexp_count("value", F.lit(CHANGES)) / size,
        "alternations": F.regexp_count("value", F.lit(ALTERNATIONS)) / size,
        "distinct": F.size(F.array_distinct(F.split("value", ""))) / size,
        "covered": 1 - F.length(rest) / size,
        "test_path": flag("path", TEST_PATH),
        "assigned": flag("before", r"[=:]\W{0,3}$"),
        "quoted": (F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).cast("double"),
        "credential": flag("before", CREDENTIAL),
        "harmless": flag("before", HARMLESS),
        "in_address": (flag("before", "://[^\\s/:@]*:$") * flag("after", "^@")),
    })


def example_findings(spark: SparkSession, rows: int = 3000) -> DataFrame:
    """Made-up labelled findings in common forms, so that both classes are known on any corpus."""
    key = F.sha2(F.concat(F.lit("example "), F.col("id").cast("string")), 256)
    digits = F.regexp_replace(key, "[^0-9]", "")
    letters = F.translate(key, "0123456789", "GHKLMNPQRS")
    mixed = F.base64(F.unhex(F.substring(key, 1, 48)))
    signs = F.concat(F.substring(mixed, 1, 4), F.lit("!"), F.substring(mixed, 5, 3), F.lit("&"), F.substring(digits, 1, 2))
    plain = F.element_at(F.array(*map(F.lit, PLAIN_WORDS)), (F.crc32(key.cast("binary")) % len(PLAIN_WORDS) + 1).cast("int"))
    forms = [  # value, text before it, label
        (F.substring(key, 1, 40), "token = \"", 1), (F.base64(F.unhex(F.substring(key, 1, 48))), "password: ", 1),
        (F.concat(F.lit("AKIA"), F.upper(F.substring(key, 1, 16))), "aws access key ", 1),
        (F.substring(key, 1, 40), "commit ", 0), (F.rpad(F.substring(digits, 1, 16), 16, "0"), "paid by card ", 0),
        (F.concat(F.lit("release-candidate-"), F.substring(digits, 1, 3)), "see ", 0),
        (F.substring(mixed, 1, 10), "password: ", 1), (signs, "password = \"", 1), (F.substring(letters, 1, 24), "api_key=", 1),
        (F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))), "aws access key ", 1),
        (plain, "password: ", 0), (plain, "token = \"", 0),
        (F.substring(mixed, 1, 11), "store://app:", 1), (signs, "store://app:", 1), (plain, "store://app:", 0),
    ]
    value, before, label = (F.element_at(F.array(*(F.lit(f[i]) if i else f[i] for f in forms)), (F.col("id") % len(forms) + 1).cast("int")) for i in range(3))
    after = F.when(before.endswith("\""), "\"").when(before.endswith("app:"), "@host").otherwise(" ")
    return spark.range(rows).select(value.alias("value"), before.alias("before"), after.alias("after"), F.lit("").alias("path"), label.cast("double").alias("label"))


def labelled_findings(found: DataFrame) -> DataFrame:
    """Long runs that their surroundings settle: named as a credential, or as harmless, or plain numbers."""
    label = F.when(F.col("before").rlike(HARMLESS) | F.col("value").rlike("^[0-9]+$"), 0.0).when(F.col("before").rlike(CREDENTIAL), 1.0)
    settled = found.where(F.col("value").rlike(f"^{LONG_RUN}$"))
    return settled.select("value", "before", "after", "path", label.alias("label")).where("label is not null")


def train(labelled: DataFrame, examples: DataFrame, dictionary: list[str]) -> RandomForestClassificationModel:
    """A forest fitted on all ``examples`` and a bounded sample of ``labelled``, with and without their surroundings.

    The sample has at most ``SAMPLE`` different values of each label, so neither
    a large corpus nor a value copied many times crowds out the other forms.
    """
    names = ["value", "before", "after", "path", "label"]
    place = F.min(F.struct("before", "after", "path")).alias("place")
    distinct = labelled.groupBy("label", "value").agg(place).select("value", "place.*", "label")
    one = [distinct.where(f"label = {c}").orderBy(F.xxhash64("value"), "value").limit(SAMPLE) for c in (0, 1)]
    sample = examples.select(names).union(one[0]).union(one[1])
    alone = sample.withColumns({"before": F.lit(""), "after": F.lit(""), "path": F.lit("")})
    rows = written(examples.sparkSession, features(sample.union(alone), dictionary).select(*FEATURES, "label"), "secret-examples")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return RandomForestClassifier(numTrees=40, maxDepth=7, seed=7).fit(rows.select("features", "label"))


def judged(found: DataFrame, dictionary: list[str], forest: RandomForestClassificationModel) -> DataFrame:
    """``found`` with ``score``, the forest's probability that a finding is a secret, and ``is_secret``."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features(found, dictionary))
    scored = forest.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*found.columns, "score", (F.col("score") >= 0.5).alias("is_secret"))


def _scan(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with candidates, whole in ``document`` and under a ``row`` key, and their judged findings."""
    spark = documents.sparkSession
    path = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in documents.columns else F.lit("")
    hits = documents.where(F.col("text").rlike(CANDIDATE)).select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"), path.alias("path")
    )
    hits = written(spark, hits, "secret-candidates")
    found = written(spark, findings(hits.select("row", "document.text", "path"), F.col("path")), "secret-findings")
    dictionary = frequent_words(documents)
    forest = train(labelled_findings(found), example_findings(spark), dictionary)
    return hits, written(spark, judged(found, dictionary, forest), "secret-verdicts")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Every candidate of every text with its place, digest and verdict.

    ``start`` and ``length`` count characters, from 0.  The value itself is not
    repeated in the result.  Texts without candidates, null and empty ones give
    no rows; repeated rows repeat their findings.
    """
    hits, verdicts = _scan(documents.select("doc_id", "text", *(c for c in documents.columns if c == "source")))
    return verdicts.join(hits.select("row", "document.doc_id"), "row").select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret"
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by a mark; all rows and columns stay.

    Only rows with candidates are joined with their findings; the others pass
    through unshuffled.  Columns of any name are kept as they are; null and empty
    texts stay, and an empty table gives no rows.
    """
    plain = documents.where(F.coalesce(~F.col("text").rlike(CANDIDATE), F.lit(True)))
    hits, verdicts = _scan(documents)
    spans = verdicts.where("is_secret").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.length("value")).alias("end")))).alias("spans")
    )
    text = F.expr(
        f"""case when spans is null then text else concat(
            array_join(transform(spans, (s, i) -> concat(substring(
                text, cast(if(i = 0, 0, spans[i - 1].end) + 1 as int),
                cast(s.start - if(i = 0, 0, spans[i - 1].end) as int)), '{MARK}')), ''),
            substring(text, cast(spans[size(spans) - 1].end + 1 as int))) end"""
    )
    masked = hits.select("row", "document", "document.text").join(spans, "row", "left").select("document", text.alias("text"))
    return plain.union(masked.select(*("text" if c == "text" else F.col(f"document.`{c}`") for c in documents.columns)))

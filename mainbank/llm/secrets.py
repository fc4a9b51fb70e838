"""Secret scan: patterns propose strings, a random forest removes the false positives.

A candidate is a long run of the characters that keys are made of, with a digit in it, or a shorter
value that is assigned to a name or follows a secret word, such as a password. Patterns alone also match mail addresses, card numbers, versions and file names. So each candidate is described by
its length, how often the kind of character changes, how much of it common word parts cover, the
path it lies in and the words around it, and a forest trained on labelled findings decides.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainbank.llm.tables import kept

#: Characters that keys are made of, and the fewest of them in a candidate.
KEY_CHARS = r"[A-Za-z0-9_\-/+@.]"
MIN_LENGTH = 16
#: A longer value after a name is reported by its first characters.
MAX_VALUE = 200
#: A name with a value in quotes or after a sign, and the word after it. It takes up no text, so a value may hold the next name.
_VALUE = rf"""(?:"[^"\n]{{6,{MAX_VALUE}}}+|'[^'\n]{{6,{MAX_VALUE}}}+)["']?+"""
_NAMED = (
    rf"""(?<![\w.\-])(?=([\w.\-]{{1,100}}+["'\])]?\s{{0,20}}+(?:[:=]+>?\s{{0,20}}+(?:{_VALUE}|[^\s"',;&]{{6,{MAX_VALUE}}}+)|{_VALUE})"""
    r"""[^\s&]{0,20}+(?:\s{1,20}+\S{1,100}+)?))"""
)
_LEAD = r"""^[\w.\-]+["'\])]?\s*(?:[:=]+>?\s*)?["']?"""
#: Parts of words that random strings rarely hold.
WORD_PARTS = (
    "about after again also and are but com example file for from has have http image index info into its local mail name net not one org other page "
    "part sample some test that the their them then there these they this time user was were which will with www you your tion ing ment"
).split()
SECRET_WORDS = ("access", "api", "apikey", "auth", "bearer", "credential", "key", "passwd", "password", "private", "secret", "token")
HARMLESS_WORDS = ("checksum", "commit", "digest", "doi", "example", "hash", "id", "isbn", "md5", "revision", "sha1", "sha256", "uuid", "version")
HARMLESS_PATHS = ("doc", "example", "fixture", "lock", "mock", "sample", "test")
FEATURES = ("length", "changes", "covered", "hex", "mail", "harmless_path", "assigned", "quoted", "secret_before", "harmless_before", "harmless_after")
#: Labelled findings that the forest learns from, at most: those with the smallest hashes.
FIT_ROWS = 10_000


def _one_of(word: Column, words: tuple[str, ...]) -> Column:
    return F.lower(word).rlike(r"(^|[^a-z0-9])(" + "|".join(words) + r")([^a-z0-9]|$)")


def _named_values(docs: DataFrame) -> DataFrame:
    """(doc_id, path, lead, finding, after) per value of 6 characters or more that is quoted or assigned.

    A value without quotes counts after "=" or a secret word, one without a sign only after a secret
    word. Values with a long run that is a candidate of its own are left to it.
    """
    found = docs.select("doc_id", "path", F.explode(F.regexp_extract_all("text", F.lit(_NAMED), F.lit(1))).alias("match"))
    found = found.withColumn("lead", F.regexp_extract("match", _LEAD, 0))
    found = found.withColumn("rest", F.expr("substring(match, length(lead) + 1)"))
    quote = F.regexp_extract("lead", r"""["']$""", 0)
    value = F.when(quote != "", F.expr("substring_index(rest, right(lead, 1), 1)")).otherwise(F.regexp_extract("rest", rf"""^[^\s"',;&]{{1,{MAX_VALUE}}}""", 0))
    found = found.withColumn("finding", value)
    signed = F.col("lead").rlike(r"[:=]")
    secret = _one_of(F.regexp_extract("lead", r"^[\w.\-]+", 0), SECRET_WORDS)
    found = found.filter(secret | signed & ((quote != "") | F.col("lead").contains("=")))
    long_runs = F.regexp_extract_all("finding", F.lit(f"{KEY_CHARS}{{{MIN_LENGTH},}}"), F.lit(0))
    found = found.filter(~F.exists(long_runs, lambda run: run.rlike("[0-9]")))
    after = F.regexp_extract(F.expr("substring(rest, length(finding) + 1)"), r"^\S*\s+(\S+)", 1)
    # The name's own closing quote or bracket, and the tip of an arrow, tell nothing.
    lead = F.regexp_replace(F.translate("lead", ">", ""), r"""^([\w.\-]+)["'\])](?=\s*[:=])""", "$1")
    return found.select("doc_id", "path", lead.alias("lead"), "finding", after.alias("after"))


def candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """(doc_id, finding, path, before, after and the features) per candidate in every whole text.

    The table is written to the shared folder, since training and judging both read it. A string that
    occurs several times gives several rows; null and empty texts give none. path_col names the column that says
    where a text lies; null paths count as harmful as any.
    """
    words = F.split("text", r"\s+")
    # Most words are short, so only a few are looked at closely and keep their neighbours.
    near = lambda place: F.coalesce(F.get("words", place), F.lit(""))
    long_words = F.filter(
        F.transform(
            "words",
            lambda word, i: F.when(
                (F.length(word) >= MIN_LENGTH) & word.rlike("[0-9]"),
                F.struct(F.concat_ws(" ", near(i - 2), near(i - 1), F.lit("")).alias("lead"), word.alias("word"), near(i + 1).alias("after")),
            ),
        ),
        lambda place: place.isNotNull(),
    )
    texts = docs.select("doc_id", F.col(path_col).cast("string").alias("path"), "text")
    found = texts.select("doc_id", "path", words.alias("words")).select("doc_id", "path", F.explode(long_words).alias("place")).select("doc_id", "path", "place.*")
    run = F.lit(f"{KEY_CHARS}{{{MIN_LENGTH},}}")
    # A run's lead is the text between it and the run before, so a long word costs no more than its length.
    found = found.select("doc_id", "path", "lead", "after", F.regexp_extract_all("word", run, F.lit(0)).alias("runs"), F.split("word", run).alias("gaps"))
    lead = lambda i: F.concat(F.when(i == 0, F.col("lead")).otherwise(F.get("runs", i - 1)), F.get("gaps", i))
    runs = F.transform("runs", lambda finding, i: F.when(finding.rlike("[0-9]"), F.struct(lead(i).alias("lead"), finding.alias("finding"))))
    found = found.select("doc_id", "path", "after", F.explode(F.filter(runs, lambda place: place.isNotNull())).alias("place"))
    found = found.select("doc_id", "path", "place.lead", "place.finding", "after").unionByName(_named_values(texts))
    found = found.withColumns(
        {
            "before": F.regexp_extract("lead", r"""([^\s"'=:]+)[\s=:]*["']?$""", 1),
            "sign": F.regexp_extract("lead", r"""([=:])\s*["']?$""", 1),
            "quote": F.regexp_extract("lead", r"""(["'])$""", 1),
        }
    )
    text = F.lower("finding")
    length = F.length("finding")
    changes = F.regexp_count("finding", F.lit(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[^A-Za-z0-9])[A-Za-z0-9]"))
    number = {
        "length": length,
        "changes": changes / length,
        "covered": 1 - F.length(F.regexp_replace(text, "|".join(WORD_PARTS), "")) / length,
        "hex": text.rlike("^[0-9a-f]+$"),
        "mail": text.contains("@"),
        "harmless_path": F.coalesce(_one_of(F.col("path"), HARMLESS_PATHS), F.lit(False)),
        "assigned": F.col("sign") != "",
        "quoted": F.col("quote") != "",
        "secret_before": _one_of(F.col("before"), SECRET_WORDS),
        "harmless_before": _one_of(F.col("before"), HARMLESS_WORDS),
        "harmless_after": _one_of(F.col("after"), HARMLESS_WORDS),
    }
    features = (value.cast("double").alias(name) for name, value in number.items())
    return kept(found.select("doc_id", "finding", "path", "before", "after", *features), "secret-candidates")


def _assembled(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings)


def fit(labelled: DataFrame, trees: int = 20, seed: int = 7) -> RandomForestClassificationModel | None:
    """Learns from candidates with a column real (1 secret, 0 false positive); FIT_ROWS at most.

    None without labelled findings of both kinds.
    """
    known = labelled.filter("real is not null").withColumn("real", F.col("real").cast("double"))
    sample = kept(known.orderBy(F.xxhash64("doc_id", "finding"), "doc_id", "finding").limit(FIT_ROWS), "labelled-findings")
    if sample.select("real").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="real", featuresCol="features", numTrees=trees, maxDepth=6, seed=seed)
    return forest.fit(_assembled(sample).select("features", "real"))


def secrets(findings: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """(doc_id, finding, before, after, probability, secret) for every candidate.

    Without a model every candidate counts as a secret, so that nothing is let through unseen.
    """
    shown = ("doc_id", "finding", "before", "after")
    if model is None:
        return findings.select(*shown, F.lit(1.0).alias("probability"), F.lit(True).alias("secret"))
    judged = model.transform(_assembled(findings)).withColumn("probability", vector_to_array("probability")[1])
    return judged.select(*shown, "probability", (F.col("probability") > 0.5).alias("secret"))

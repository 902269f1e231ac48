"""Scan texts for secrets such as access tokens, with a random forest against false alarms.

Strings that could be a secret are cut out of the text by one pattern.  A random
forest decides from their length, character transitions, share covered by
dictionary words, nearby file paths and neighbouring words which are real.  The
forest is fitted on labelled findings and then written as a SQL expression, so
scanning is one pass of built-in functions over whole texts, without a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.common import match_starts, stored
from panelfx.sources.tables import read_table

# What follows the name of a credential and "=" or ":" (after ": " only with a digit); a run of 16 or more key characters
# with a digit among them; or a quoted value that is assigned.  "=" ends a value as padding; elsewhere it assigns one, and
# the name before it is no value.  No value starts within a word; short looks back come first, as they rule out most places.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?:"
             r"(?:(?<=[=:])(?<=(?i:passw(?:or)?d|pwd|secret|token|key|credential|auth)[=:])"
             r"|(?<=: )(?<=(?i:passw(?:or)?d|pwd|secret|token|key|credential|auth): )"
             r"(?=[^\s\"'<>&,;]{0,99}[0-9]))[^\s\"'<>&,;=]{8,}+(?![=\"'])"
             r"|(?=[A-Za-z+/_-]{0,99}[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=\"'-])|(?! ?=))"
             r"|(?<=[\"'])(?<=[=:] ?[\"'])[^\s\"']{8,}+(?=[\"']))")
CREDENTIAL_WORDS = ["access", "api", "auth", "bearer", "credential", "key", "passwd", "password", "private", "pwd", "secret", "token"]
PLACEHOLDER_WORDS = ["changeme", "demo", "dummy", "example", "fake", "placeholder", "sample", "test", "your", "xxxx"]
DIGEST_WORDS = ["checksum", "commit", "digest", "etag", "integrity", "md5", "revision", "sha1", "sha256", "sha512", "uuid"]
# Short everyday and technical words; a value that they cover is rarely random.
DICTIONARY = ["admin", "and", "app", "base", "build", "cache", "class", "client", "code", "config", "data", "date", "default",
              "error", "file", "for", "from", "group", "hello", "home", "host", "http", "image", "index", "info", "input", "item",
              "lib", "list", "local", "main", "master", "message", "model", "module", "name", "node", "object", "order", "output",
              "page", "path", "port", "product", "project", "public", "query", "report", "request", "result", "server", "service",
              "session", "set", "site", "source", "start", "state", "static", "string", "system", "table", "text", "that", "the",
              "time", "type", "update", "user", "value", "version", "view", "web", "with", "world", *PLACEHOLDER_WORDS]
FEATURES = ["length", "transitions", "letters", "distinct", "dictionary", "path", "assigned", "quoted", "credential", "placeholder", "digest"]
SURROUNDINGS = ["assigned", "quoted", "credential"]
MAX_LABELLED_FINDINGS = 20_000
REDACTED = "[REDACTED]"


def _share_removed(value: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def candidates(text: Column) -> Column:
    """Array of possible secrets of a text: ``value``, its ``start`` and the features of the forest."""
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    between = F.split(text, CANDIDATE, -1)

    def describe(value: Column, i: Column) -> Column:
        # The value before this one may be its name.
        previous = F.when(i > 0, F.get(values, i - 1)).otherwise("")
        before, after = F.right(F.concat(previous, F.get(between, i)), F.lit(60)), F.left(F.get(between, i + 1), F.lit(30))
        near = F.lower(F.concat(before, F.lit(" "), after))
        low = F.lower(value)
        flag = lambda condition: condition.cast("double")
        return F.struct(
            value.alias("value"),
            F.length(value).cast("double").alias("length"),
            (F.regexp_count(value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])")) / F.length(value)).alias("transitions"),
            _share_removed(value, "[A-Za-z]").alias("letters"),
            (F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value), F.lit(32))).alias("distinct"),
            _share_removed(low, "|".join(sorted(DICTIONARY, key=len, reverse=True))).alias("dictionary"),
            flag(value.contains("/") | before.rlike(r"[\w.-]*[/\\]$") | after.rlike(r"^([/\\]|\.[a-z]{2,4}\b)")).alias("path"),
            flag(before.rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
            flag(before.rlike("[\"']$") & after.rlike("^[\"']")).alias("quoted"),
            flag(near.rlike("|".join(CREDENTIAL_WORDS))).alias("credential"),
            flag(F.concat(near, low).rlike("|".join(PLACEHOLDER_WORDS))).alias("placeholder"),
            flag(near.rlike("|".join(DIGEST_WORDS))).alias("digest"))

    return F.transform(values, describe)


def train_forest(findings: DataFrame, *, label: str = "is_secret", trees: int = 12, depth: int = 4) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings: the columns ``FEATURES`` and a 0/1 ``label``."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(findings).select("_features", F.col(label).cast("double").alias("_label"))
    return RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=trees, maxDepth=depth, seed=11).fit(rows)


def forest_probability(forest: RandomForestClassificationModel, finding: Column) -> Column:
    """The forest's probability of a secret as an expression over a struct with the fields ``FEATURES``."""

    def score(node) -> Column:
        if node.subtreeDepth() == 0:
            counts = list(node.impurityStats().stats())
            return F.lit(counts[1] / sum(counts))
        split = node.split()
        feature = finding[FEATURES[split.featureIndex()]]
        return F.when(feature <= split.threshold(), score(node.leftChild())).otherwise(score(node.rightChild()))

    votes = [score(tree._java_obj.rootNode()) for tree in forest.trees]
    return reduce(lambda a, b: a + b, votes) / len(votes)


def judged(text: Column, forest: RandomForestClassificationModel | None) -> Column:
    """Candidates of a text with the field ``probability``; without a forest it is 1 for each."""
    return F.transform(candidates(text), lambda c: c.withField("probability", forest_probability(forest, c) if forest else F.lit(1.0)))


def redact(text: Column, findings: Column, threshold: float = 0.5) -> Column:
    """The text with every secret replaced by a mark; everything else stays, and a null text stays null."""
    between = F.split(text, CANDIDATE, -1)
    parts = F.transform(findings, lambda f, i: F.concat(
        F.get(between, i), F.when(f.probability >= threshold, REDACTED).otherwise(f.value)))
    return F.concat(F.array_join(parts, ""), F.element_at(between, -1))


def labelled_findings(docs: DataFrame, max_rows: int = MAX_LABELLED_FINDINGS) -> DataFrame:
    """Up to ``max_rows`` different candidates of ``docs``, labelled by how they are used.

    A value assigned near a credential word is a secret.  A value without any
    letter or next to a placeholder word is not, nor, away from credential words,
    one that is named as a digest or consists mostly of dictionary words.  Others
    stay out.  Repeated values count once, and the sample is stable.

    Each secret is repeated without its surroundings: it stays one where nothing
    around it says so, and then its form has to tell.
    """
    found = docs.where(F.col("text").rlike(CANDIDATE)).select(F.explode(candidates(F.col("text"))).alias("f")).select("f.*")
    secret = (F.col("assigned") == 1) & (F.col("credential") == 1) & (F.col("placeholder") == 0) & (F.col("letters") > 0)
    harmless = (F.col("letters") == 0) | (F.col("placeholder") == 1) | (
        (F.col("credential") == 0) & ((F.col("digest") == 1) | (F.col("dictionary") >= 0.5)))
    labelled = found.withColumn("is_secret", F.when(secret, 1).when(harmless, 0)).where("is_secret is not null")
    unique = labelled.groupBy("value").agg(F.max(F.struct("is_secret", *FEATURES)).alias("f"))
    sample = unique.orderBy(F.xxhash64("value"), "value").limit(max_rows).select("f.*")
    copies = F.when(F.col("is_secret") == 1, F.array(F.lit(1.0), F.lit(0.0))).otherwise(F.array(F.lit(1.0)))
    return sample.withColumn("_seen", F.explode(copies)).withColumns({c: F.col(c) * F.col("_seen") for c in SURROUNDINGS}).drop("_seen")


def forest_from(docs: DataFrame) -> RandomForestClassificationModel | None:
    """Forest fitted on the labelled findings of ``docs``; none if they are not of both kinds."""
    findings = stored(labelled_findings(docs), "findings")
    return train_forest(findings) if findings.agg(F.count_distinct("is_secret")).first()[0] == 2 else None


def secrets_in_documents(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """One row per secret found: place and length of the value, its probability, and a digest instead of the value."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", match_starts(F.col("text"), CANDIDATE).alias("starts"), F.posexplode(judged(F.col("text"), forest_from(docs))).alias("i", "f"))
    return found.where(F.col("f.probability") >= threshold).select(
        "doc_id", F.get("starts", F.col("i")).alias("start"), F.length("f.value").alias("length"),
        F.col("f.probability").alias("probability"), F.sha2("f.value", 256).alias("digest"))

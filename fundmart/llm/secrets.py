"""Secret scans: candidate strings judged by a random forest that is trained from labelled findings.

Long unbroken strings with a digit are candidates, and so is any longer word assigned to a name for secrets. Most are
harmless (account numbers, file names, checksums), so a forest on their length, their changes between letters and digits,
the share of dictionary words in them, signs of a path and the neighbouring words tells secrets from false alarms.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.text import free_name
from fundmart.storage import materialize

#: Characters of text kept on each side of a candidate.
CONTEXT = 40
SECRET_WORDS = "token|secret|password|passwd|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|auth"
#: A name for secrets and what stands between it and its value.
_ASSIGNED = f"(?i:{SECRET_WORDS})[\"'`]? ?[:=][ \"'`]{{0,3}}"
#: A value ends at a quote, and a name at the sign that assigns to it. Without a quote before it a value needs a digit, or it
#: is prose. The short look back comes first since it is cheap.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
    f"|(?<=[:=][ \"'`]{{0,3}})(?<={_ASSIGNED})(?:(?<=[\"'`])|(?=[^\\s\"'`:=,;<>()0-9]*[0-9]))[^\\s\"'`:=,;<>()]{{6,}}"
)
#: Words that make up names, paths and placeholders rather than random strings.
DICTIONARY = (
    "access|account|admin|article|backup|build|client|code|config|content|data|date|default|demo|download|dummy|email|error|"
    "example|file|final|image|index|item|local|long|main|model|module|name|number|order|page|part|photo|placeholder|port|"
    "post|product|project|report|sample|server|service|session|settings|state|style|system|table|test|text|time|type|"
    "update|upload|user|value|version|video|xxxx|year|your"
)
#: Labelled findings that the forest is trained on at most, chosen by hash.
TRAINING_ROWS = 20_000
FEATURES = ["length", "changes", "letters", "upper", "in_dictionary", "slashes", "dashes", "secret_word", "assigned", "quoted"]
THRESHOLD = 0.5
REDACTED = "<secret>"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text: doc_id, place (1 for a text's first), candidate, and the text before and after."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.split(text, CANDIDATE).alias("between"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found")
    )
    ends = F.transform("between", lambda text: F.right(text, F.lit(CONTEXT)))
    starts = F.transform("between", lambda text: F.left(text, F.lit(CONTEXT)))
    placed = found.select("doc_id", ends.alias("ends"), starts.alias("starts"), F.posexplode("found").alias("place", "candidate"))
    return placed.select(
        "doc_id",
        (F.col("place") + 1).alias("place"),
        "candidate",
        F.element_at("ends", F.col("place") + 1).alias("before"),
        F.element_at("starts", F.col("place") + 2).alias("after"),
    )


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` (candidate, before, after) with one column per entry of FEATURES."""
    candidate, before = F.col("candidate"), F.lower("before")
    length = F.length(candidate)
    kinds = F.regexp_replace(F.regexp_replace(candidate, "[A-Za-z]+", "a"), "[0-9]+", "9")
    features = {
        "length": length,
        "changes": F.length(kinds) / length,
        "letters": _share(candidate, "[^A-Za-z]"),
        "upper": _share(candidate, "[^A-Z]"),
        "in_dictionary": 1 - F.length(F.regexp_replace(F.lower(candidate), DICTIONARY, "")) / length,
        "slashes": _share(F.concat(F.right("before", F.lit(8)), candidate), "[^/.]"),
        "dashes": _share(candidate, "[^_-]"),
        "secret_word": before.rlike(f"({SECRET_WORDS})[^a-z]*$"),
        "assigned": before.rlike("[=:] ?[\"'`]?$"),
        "quoted": before.rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]"),
    }
    return findings.withColumns({name: value.cast("double") for name, value in features.items()})


def _share(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, "")) / F.length(text)


def label_by_context(findings: DataFrame) -> DataFrame:
    """The findings whose context settles what they are, with a ``secret`` label of 1 or 0.

    A quoted string assigned to a name for secrets is one. Pure numbers, strings inside a path and strings made up mostly
    of dictionary words are not. The others stay unlabelled and are left to the forest. Settings files have no quotes, so
    each secret of letters and digits counts a second time without them.
    """
    is_assigned = (F.col("secret_word") == 1) & (F.col("assigned") == 1)
    secret = is_assigned & (F.col("quoted") == 1) & (F.col("letters") > 0) & (F.col("in_dictionary") < 0.3)
    harmless = (F.col("letters") == 0) | (F.col("slashes") > 0.1) | (F.col("in_dictionary") > 0.6)
    labelled = findings.withColumn("secret", F.when(secret, 1.0).when(harmless & (F.col("assigned") == 0), 0.0)).where("secret IS NOT NULL")
    return labelled.unionByName(labelled.where("secret = 1 AND letters < 1").withColumn("quoted", F.lit(0.0)))


def score_findings(findings: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``findings`` with the forest's ``score``, the probability that a finding is a secret.

    ``labelled`` has the same features and ``secret`` (1 or 0); at most ``rows`` of each label are used. If a label is
    missing nothing can be learned, and every finding gets the only label there is, or 0 without any.
    """
    order = [F.xxhash64("candidate", "before"), "candidate", "before", "quoted"]
    chosen = [labelled.where(F.col("secret") == kind).select("secret", "candidate", "before", *FEATURES).orderBy(*order).limit(rows) for kind in (0, 1)]
    training = materialize(chosen[0].union(chosen[1]), "secret_training")
    kinds = [row[0] for row in training.select("secret").distinct().collect()]
    if len(kinds) < 2:
        return findings.withColumn("score", F.lit(kinds[0] if kinds else 0.0))
    forest = RandomForestClassifier(labelCol="secret", numTrees=30, maxDepth=6, seed=7)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # A fitted model holds on to its session, which cannot be sent to executors once a job has observed metrics in it.
    # A copy leaves that behind.
    model = forest.fit(vectors.transform(training)).copy()
    scored = model.transform(vectors.transform(findings))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*findings.columns, "score")


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of ``docs`` (doc_id, text): doc_id, place, candidate, score, is_secret.

    Without ``labelled`` findings the forest learns from those that their context settles. Null and empty texts have
    no candidates. Repeated rows give repeated findings.
    """
    findings = materialize(with_features(find_candidates(docs)), "secret_findings")
    scored = score_findings(findings, label_by_context(findings) if labelled is None else labelled)
    return scored.select("doc_id", "place", "candidate", "score", (F.col("score") >= THRESHOLD).alias("is_secret"))


def redact(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in a text replaced by a mark and every other document as it is, in its own columns.

    Null and empty texts stay as they are, and repeated rows are redacted alike.
    """
    secrets, key = free_name(docs, "secrets"), free_name(docs, "secret_doc")
    found = scan(docs.select("doc_id", "text"), labelled).where("is_secret")
    found = found.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("candidate").alias(secrets))
    clean = F.aggregate(F.array_sort(secrets, _longest_first), F.col("text"), lambda text, secret: F.replace(text, secret, F.lit(REDACTED)))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found[key]), "left")
    return joined.withColumn("text", F.when(F.col(secrets).isNull(), F.col("text")).otherwise(clean)).select(*[F.col(f"`{c}`") for c in docs.columns])


def _longest_first(a: Column, b: Column) -> Column:
    return F.length(b) - F.length(a)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per candidate: doc_id, its place in the text, its length and SHA-256 instead of the string itself, score, verdict."""
    found = scan(docs.select("doc_id", "text"))
    return found.select(
        "doc_id", "place", F.length("candidate").alias("length"), F.sha2(F.col("candidate").cast("binary"), 256).alias("sha256"), "score", "is_secret"
    )

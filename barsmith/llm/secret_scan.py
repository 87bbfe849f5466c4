"""Find credentials in texts: a wide pattern proposes candidates, a random forest drops the false ones.

The forest looks at a candidate's length, its changes between letters, capitals and digits,
how much of it common words of the corpus cover, the path it was found under and the words
around it. Everything runs in built-in column functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.joins import broadcast_if_small
from barsmith.llm.common import documents, free_name, staged

_C = r"[A-Za-z0-9_+/\-]"
_NAME = r"(?i:passw(?:or)?d|pwd|secret|token|key)"
_NAMED = rf"(?<=[=:][\"' ]{{0,2}})(?<={_NAME}[\"' ]{{0,2}}[=:][\"' ]{{0,2}})[^\s\"'<>,;]{{6,}}+"
CANDIDATE = rf"{_NAMED}|(?<!{_C})(?:(?=[A-Za-z_+/\-]*+[0-9]){_C}{{8,}}+|{_C}{{16,}}+)"
"""A whole value of 6 characters or more that is assigned to a name such as ``password``, or a run
of key characters: 8 or more with a digit, or 16 or more."""

AROUND = 40
NAMING = r"(?i)passw|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer"
HARMLESS = r"(?i)commit|checksum|sha-?\d|md5|digest|revision|uuid|order|invoice|phone|isbn|card|version"
EXAMPLE_PATH = r"(?i)test|example|sample|fixture|mock|doc"
DICTIONARY_WORDS = 800
EXAMPLES = 300
"""Labelled findings of each kind."""

EXAMPLE_WORDS = ["about", "after", "auch", "because", "como", "dans", "eine", "from", "have", "information", "jahre", "leur",
                 "mehr", "nicht", "number", "other", "para", "people", "pour", "public", "report", "sobre", "state",
                 "that", "their", "there", "todos", "under", "water", "which", "with", "zeit"]
REDACTED = "[SECRET]"


def find_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """``doc_id, nth, value, before, after, path``: every candidate of every whole text, with what stands around it."""
    path = F.lit("") if path is None else F.coalesce(path.cast("string"), F.lit(""))
    found = docs.select("doc_id", path.alias("path"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"),
                        F.split("text", CANDIDATE, -1).alias("gaps"))
    each = F.transform("values", lambda value, i: F.struct(
        i.alias("nth"), value.alias("value"), F.right(F.get("gaps", i), F.lit(AROUND)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(AROUND)).alias("after")))
    return found.select("doc_id", "path", F.explode(each).alias("found")).select("doc_id", "found.*", "path")


def common_words(docs: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The ``most`` frequent words of three to eight letters in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\p{L}])[a-z]{3,8}+(?![\p{L}])"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def words_pattern(words: list[str]) -> str:
    """A pattern that fits any of ``words`` and branches letter by letter, so its cost doesn't grow with them."""
    branches: dict[str, list[str]] = {}
    for word in words:
        if word:
            branches.setdefault(word[0], []).append(word[1:])
    if not branches:
        return ""
    inner = "|".join(letter + words_pattern(rest) for letter, rest in sorted(branches.items()))
    return f"(?:{inner})" + ("?" if "" in words else "")


def finding_features(dictionary: list[str]) -> Column:
    """Features of a finding (``value, before, after, path``) as a vector."""
    value, size = F.col("value"), F.char_length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    uncovered = F.regexp_replace(F.lower(value), words_pattern(dictionary) or "(?!)", "")
    flag = lambda condition: condition.cast("double")
    near = F.concat(F.col("before"), F.lit(" "), F.col("after"))
    return array_to_vector(F.array(*[f.cast("double") for f in (
        size,
        share(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        share("[0-9]"), share("[A-Z]"), share("[aeiouAEIOU]"), share(r"[/\-_+]"),
        1 - F.char_length(uncovered) / size,
        flag(F.col("path").rlike(EXAMPLE_PATH)),
        flag(F.col("before").rlike(NAMING)), flag(near.rlike(HARMLESS)),
        flag(F.col("before").rlike(r"[=:]\s*[\"']?$")), flag(F.col("before").rlike(r"(?:/|\.|@|www)$")),
    )]))


def labelled_findings(spark: SparkSession, count: int = EXAMPLES) -> DataFrame:
    """Findings with a ``label`` (1: secret): ``count`` of each kind of credential and of what only looks like one.

    They follow a rule and not the corpus, so the same forest judges every corpus. True ones are
    keys, tokens and passwords, mostly where a text names them; false ones are phone, card and
    order numbers, dates, paths, checksums, and words.
    """
    seed = lambda k: F.xxhash64("id", F.lit(k))
    pick = lambda values, k: F.get(F.array(*map(F.lit, values)), F.pmod(seed(k), F.lit(len(values))).cast("int"))
    word = lambda k: pick(EXAMPLE_WORDS, k)
    digest = lambda k: F.sha2(F.concat_ws(" ", "id", F.lit(k)).cast("binary"), 256)
    digits = lambda n, k: F.right(F.concat(F.lit("0" * n), F.abs(seed(k)).cast("string")), F.lit(n))
    mixed = lambda k: F.regexp_replace(F.base64(F.unhex(digest(k))), "[=+/]", "")
    some = lambda text, low, high, k: F.left(text, (F.lit(low) + F.pmod(seed(k), F.lit(high - low + 1))).cast("int"))
    cased = lambda text, k: F.when(F.pmod(seed(k), F.lit(3)) == 0, F.upper(text)).otherwise(text)
    joined = lambda mark, *parts: F.concat_ws(mark, *[F.lit(p) if isinstance(p, str) else p for p in parts])

    prose = F.concat(word(1), F.lit(" "), word(2), F.lit(" "))
    naming = F.concat(F.lit("the "), pick(["password=", 'token = "', "secret: ", 'api_key="', "auth ", "Bearer ", "pwd: "], 3))
    marked = F.concat(F.lit("the "), pick(["commit ", "checksum ", "sha256: ", "md5 ", "digest = ", "revision "], 4))
    numbered = F.concat(word(1), pick([" order ", " phone ", " card ", " invoice ", " +1 (017) ", " ", " ", " "], 5))
    true = [
        (cased(some(digest(1), 16, 64, 1), 2), naming), (cased(some(digest(2), 20, 64, 2), 3), prose),
        (some(mixed(3), 16, 43, 3), naming), (some(mixed(4), 24, 43, 4), prose),
        (F.concat(F.lit("AKIA"), F.left(F.upper(mixed(5)), F.lit(16))), prose),
        (F.concat(pick(["sk_live_", "ghp_", "xox-"], 6), some(mixed(6), 20, 36, 5)), naming),
        (joined("", word(7), pick(["!", "#", "$", "@", "%"], 7), some(mixed(7), 3, 8, 6)), naming),
    ]
    false = [
        (joined("-", digits(3, 10), digits(4, 11)), numbered), (joined("-", digits(3, 12), digits(3, 13), digits(4, 14)), numbered),
        (some(digits(16, 15), 8, 16, 10), numbered), (joined("-", digits(4, 16), digits(4, 17), digits(4, 18), digits(4, 19)), numbered),
        (joined("-", "2024", digits(2, 20), digits(2, 21)), prose), (joined("/", word(20), word(21), digits(4, 22)), prose),
        (joined("_", word(22), digits(6, 23)), prose), (some(digest(20), 32, 64, 11), marked),
        (cased(joined("", word(23), word(24), word(25), word(26)), 12), prose), (F.initcap(joined("", word(27), word(28), word(29), word(30))), prose),
        (joined("", word(31), some(word(32), 1, 4, 13)), naming), (joined("-", word(33), word(34), word(35), word(36)), prose),
    ]
    rows = F.array(*[F.struct(value.alias("value"), before.alias("before"), F.lit(label).alias("label"))
                     for label, kinds in ((1.0, true), (0.0, false)) for value, before in kinds])
    return (spark.range(0, count, 1, 1).select(F.explode(rows).alias("made"), F.concat(F.lit('" '), word(8), F.lit(" "), word(9)).alias("after"))
            .select("made.*", "after", F.lit("").alias("path")))


def train_forest(findings: DataFrame, dictionary: list[str]) -> RandomForestClassificationModel:
    """Fit a forest to labelled findings (``value, before, after, path, label``)."""
    rows = findings.where("length(value) > 0").select("label", finding_features(dictionary).alias("features"))
    return RandomForestClassifier(numTrees=25, maxDepth=7, seed=11).fit(rows)


def scan_secrets(docs: DataFrame, path: Column | None = None, labelled: DataFrame | None = None,
                 threshold: float = 0.5) -> DataFrame:
    """``doc_id, nth, value, before, after, score``: the secrets of every text.

    ``nth`` counts a text's candidates from 0. The forest learns from ``labelled`` findings
    (``value, before, after, path, label``), by default those of :func:`labelled_findings`. Null and
    empty texts have no secrets; repeated rows and values return as often as they stand there.
    """
    findings = labelled_findings(docs.sparkSession) if labelled is None else labelled
    dictionary = common_words(docs)
    model = train_forest(findings, EXAMPLE_WORDS if labelled is None else dictionary)
    candidates = staged(find_candidates(docs, path), "secret-candidates")
    scored = model.transform(candidates.withColumn("features", finding_features(dictionary)))
    return (scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= threshold)
            .select("doc_id", "nth", "value", "before", "after", "score"))


def redact_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs`` with every value in ``secrets`` (``doc_id, value``) replaced in its document's text."""
    new = free_name(docs, "secret_values")
    longest_first = F.array_sort(F.collect_set("value"), lambda a, b: F.char_length(b) - F.char_length(a))
    values = staged(secrets.groupBy("doc_id").agg(longest_first.alias(new)), "secret-values")
    clean = F.aggregate(new, F.col("text"), lambda text, value: F.replace(text, value, F.lit(REDACTED)))
    return (docs.join(broadcast_if_small(values), "doc_id", "left")
            .withColumn("text", F.when(F.col(new).isNull(), F.col("text")).otherwise(clean)).drop(new))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(documents(spark, data_dir, "doc_id", "text", "source"), F.col("source"))

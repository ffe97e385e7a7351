"""Passwords, tokens and keys left in texts.

Candidates are long strings of letters, digits and key characters that hold a
digit, and whatever is assigned to a credential's name. A random forest tells
real secrets from order numbers, addresses, identifiers and plain words. It
sees the candidate's length, kinds of characters, share covered by common
words, whether it is part of a path, and the words before it. It learns from
labelled findings.

All steps are DataFrame operations on JVM functions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import matched_rows, read_parquet, with_text, written

# Names that credentials are assigned to, and such an assignment up to its value.
NAMES = r"(?i:(?:token|passw(?:or)?d|pwd|secret|api[_-]?key|access[_-]?key|auth|credential)s?)"
ASSIGNMENT = NAMES + r"[\"']?\s{0,9}[=:]{1,2}\s{0,9}"
# An assigned value ends at its closing quote; without quotes at white space, a further URL parameter or a closing tag.
# A long string that ends in a credential's name and is assigned to is no value, but holds the name of one.
# Possessive loops need no stack, however long a value is.
CANDIDATE = (ASSIGNMENT + r"""(?:"(?:[^"\\\n]|\\.)++"|'(?:[^'\\\n]|\\.)++'|["']?(?:(?!&[\w-]{1,40}=|</)[^\s"'])++)"""
             r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?!(?<=" + NAMES + r")[\"']?\s{0,9}[=:])")
CONTEXT_CHARS = 40
# Most labelled findings of each class that the forest learns from.
SAMPLE_ROWS = 10_000
MASK = "[secret]"
# Shorter secrets are masked only where they stand by themselves, not inside other words.
LONG_SECRET = 16

# Published formats of keys: cloud access key, code-host token, chat token, payment key.
FORMATS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|xox[abpr]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{16,})$"
# Common words of three letters or more in English, German, French and Spanish.
COMMON_WORDS = ("the", "and", "for", "with", "that", "this", "from", "have", "was", "are", "und", "der", "die", "das",
                "mit", "ein", "nicht", "les", "des", "une", "est", "dans", "pour", "que", "los", "las", "del", "una", "para", "por")
# Placeholders, variables, calls and constants of programs, which stand for a secret but are none.
REFERENCE = r"^(?:<.*>|\$?\{.*\}|\$[A-Z_]+|(?i:none|null|nil|true|false|undefined|str|string))$|^[\w.]+[(\[]"
FEATURES = ["size", "changes", "digits", "uppers", "marks", "spaces", "common", "path", "assigned", "named", "quoted",
            "tight", "reference"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place of a candidate: row (a number of the input row), doc_id, text_hash, value, before (what stands in front)."""
    text = F.coalesce(text_col, F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).alias("text"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("matches")) \
        .where(F.size("matches") > 0)
    # The text between the matches: the piece with a match's number stands right before it.
    places = found.select("row", "doc_id", "text_hash", "matches", F.split("text", CANDIDATE, -1).alias("between")) \
        .select("row", "doc_id", "text_hash", F.explode(F.transform("matches", lambda m, i: F.struct(
            m.alias("match"), F.concat(F.when(i > 0, F.get("matches", i - 1)).otherwise(""), F.get("between", i)).alias("front")))).alias("x")) \
        .select("row", "doc_id", "text_hash", "x.*") \
        .withColumn("name", F.regexp_extract("match", f"^{ASSIGNMENT}[\"']?", 0))
    rest = F.substring("match", F.length("name") + 1, F.length("match"))
    value = F.when(F.col("name") == "", F.col("match")).when(F.col("name").rlike("[\"']$"), F.regexp_replace(rest, "[\"']$", "")) \
        .otherwise(F.regexp_replace(rest, "[,;.)]+$", ""))
    return places.withColumn("value", value).where("value != '' AND (name != '' OR value RLIKE '[0-9]')").select(
        "row", "doc_id", "text_hash", "value", F.concat(F.right("front", F.lit(CONTEXT_CHARS)), "name").alias("before"))


def _described(found: DataFrame) -> DataFrame:
    value, before = F.col("value"), F.col("before")
    size = F.length(value)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "9")
    without = lambda pattern: F.length(F.regexp_replace(value, pattern, ""))
    flag = lambda column: column.cast("double")
    return found.withColumns({
        "size": flag(size), "changes": F.length(kinds) / size, "digits": 1 - without("[0-9]") / size,
        "uppers": 1 - without("[A-Z]") / size, "marks": without("[A-Za-z0-9]") / size, "spaces": 1 - without(" ") / size,
        "common": 1 - without(f"(?i)(?:{'|'.join(COMMON_WORDS)})") / size,
        "path": flag(value.contains("/") | before.rlike(r"[/.@]$")), "assigned": flag(before.rlike(r"[=:]\s*[\"']?$")),
        "named": flag(before.rlike(NAMES + r"\W*$")), "quoted": flag(before.rlike("[\"']$")),
        "tight": flag(before.rlike("[=:][\"']?$")), "reference": flag(value.rlike(REFERENCE))})


def labelled_findings(found: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Clear cases among the candidates: ``value``, ``before``, ``label``; of each label at most ``limit`` distinct values.

    Values in a published key format or assigned to a credential's name are
    secrets. Plain numbers, parts of paths and addresses, and values with no
    assignment before them are not, nor are references and plain words that
    follow a credential's name in a sentence. Everything else has no label.
    The values with the smallest hash are taken, so a rerun takes the same.
    """
    value, before = F.col("value"), F.col("before")
    named = before.rlike(ASSIGNMENT + "[\"']?$")
    word = named & value.rlike(r"^\p{L}+$") & before.rlike(r"\s$")
    secret = value.rlike(FORMATS) | (named & ~word & ~value.rlike(REFERENCE))
    harmless = value.rlike(r"^[0-9_-]+$") | before.rlike(r"[/.@]$") | ~before.rlike(r"[=:]\s*[\"']?$") | word | value.rlike(REFERENCE)
    distinct = written(found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label IS NOT NULL")
                       .groupBy("value", "label").agg(F.min("before").alias("before")).select("value", "before", "label"))
    # Each label has its own share, or rare secrets would be missing among very many harmless values.
    one, other = [distinct.where(F.col("label") == x).orderBy(F.xxhash64("value"), "value").limit(limit) for x in (1.0, 0.0)]
    return one.unionByName(other)


def secret_scores(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score``, the forest's chance of a secret; with labels of one class only, that class."""
    sample = written(_described(labelled))
    mean, kinds = sample.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return found.withColumn("score", F.lit(float(mean or 0.0)))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=6, seed=7).fit(assembler.transform(sample))
    return forest.transform(assembler.transform(_described(found))) \
        .select(*found.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Secrets of all whole texts: ``doc_id``, ``text_hash``, ``value``, ``score``.

    A value is reported once for each row that holds it, if it is a secret at
    any of its places there. ``labelled`` (value, before, label) defaults to the clear cases of the same texts. Null and
    empty texts hold none. Other columns are ignored.
    """
    found = written(candidates(docs, id_col, text_col))
    scored = secret_scores(found, labelled_findings(found) if labelled is None else labelled)
    return scored.where("score >= 0.5").groupBy("row", "doc_id", "text_hash", "value").agg(F.max("score").alias("score")).drop("row")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``[secret]``, with all their columns and rows."""
    found = find_secrets(docs, None, id_col, text_col).groupBy("doc_id", "text_hash").agg(F.collect_set("value").alias("values"))
    rows, text = matched_rows(docs, written(found), id_col, text_col), F.col("row")[text_col]
    # Longer values first, so that a value inside another leaves no rest of it.
    ordered = F.transform(F.sort_array(F.transform("values", lambda v: F.struct(-F.length(v), v.alias("v")))), lambda x: x["v"])
    alone = lambda v: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    masked = F.aggregate(ordered, text, lambda text, v: F.when(
        F.length(v) >= LONG_SECRET, F.replace(text, v, F.lit(MASK))).otherwise(F.regexp_replace(text, alone(v), F.lit(MASK))))
    return with_text(rows, docs, text_col, F.when(F.col("values").isNull(), text).otherwise(masked))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all ``documents``."""
    return find_secrets(read_parquet(spark, root, "documents")).drop("text_hash")

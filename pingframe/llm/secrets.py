"""Find credentials in documents, with a random forest to drop false alarms.

A pattern finds values assigned to a credential's name, also in lists, and long
tokens that hold a digit; most such tokens are harmless.
A random forest judges each by its length, its changes between letters and
digits, how much of it words of the corpus cover, the path of its document and
the words around it. It learns from labelled findings and alone decides.

Candidates are stored only in encrypted form while a job runs.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.llm.columns import free_names, landed
from pingframe.llm.findings import labelled_findings
from pingframe.operators.common import lookup

# Names that credentials are given, and words that mark harmless tokens.
CREDENTIAL = (r"(?i)(token|secret|passw(or)?d|pwd|api[_\-]?key|access[_\-]?key|private[_\-]?key|credential"
              r"|auth(?!or(?!i[sz])))")
HARMLESS = r"(?i)(sha1|sha256|md5|checksum|digest|commit|uuid|phone|card|order|invoice|version|isbn)"
ASSIGNED = r"""[=:]>?\s*((?i)(bearer|basic)\s+)?[\[({]?\s*["'`]?$"""
# A credential's name up to its value, with a type or an authorization scheme.
NAMED = (rf"(?:{CREDENTIAL})" r"""[\w\-]{0,30}["'`\])]{0,2}[ \t]{0,8}(?::[ \t]?[\w\[\]., |]{1,30}(?==))?[:=]{1,3}>?[ \t]{0,8}"""
         r"(?:(?i)(?:bearer|basic)[ \t]+)?")
# Possessive repeats need no stack, however long the value.
QUOTED = r"""(?:"(?:[^"\\\n]|\\.)++"|'(?:[^'\\\n]|\\.)++'|`(?:[^`\\\n]|\\.)++`)"""
ITEM = rf"(?:{QUOTED}" r"""|[^\s"'`,\[\](){}]++)"""
LIST = rf"[\[({{]\s*+(?:{ITEM}\s*+(?:,\s*+|(?=[\])}}])))++"
BARE = r"""[^\s"'`,;][^\s"'`]*(?<![,;:.()\[\]{}<>])"""
ASSIGNMENT = rf"{NAMED}(?:{LIST}|{QUOTED}|{BARE})"
# Tokens of 16 or more characters with at least one digit, and what dots join
# to them. A longer name that ends in a credential's is not one.
TOKEN = (r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])(?=[A-Za-z0-9+/_\-]{16})" rf"(?![A-Za-z0-9+/_\-]{{0,60}}?{ASSIGNMENT})"
         r"[A-Za-z0-9+/_\-]{16,}+(?:\.[A-Za-z0-9+/_\-]{8,}+)*+")
CANDIDATE = rf"(?:{ASSIGNMENT}|{TOKEN})"
# Characters of context kept on each side, and the fewest in a candidate.
BEFORE, AFTER, LEAST = 48, 16, 5
# Unquoted values that are words, short numbers or references in code, and
# settings (NAME=value), where a word is a value like any other.
PLAIN = r"^([A-Za-z]?[a-z]*|[a-z_]+([._][a-z_]+)*|[0-9.]{1,5}|None|True|False|NULL|\$\{?\w+|\$\(.*|<.*|[{(]+\w+|[A-Za-z_][\w.]*[(\[].*)$"
SETTING = r"(^|\s)[A-Z0-9_]+=$"
# A word of the corpus: one that at least this many documents use.
DOCUMENTS_WITH_WORD, LEAST_LETTERS = 2, 3
# Documents whose words stand in labelled findings, and findings made of them.
SAMPLE_DOCUMENTS, FINDINGS = 200, 4_000
# Words for findings where the documents have none.
SPARE_WORDS = ("example", "user", "name", "value", "number", "order", "page", "house", "letter", "summer")
# The forest is fitted on at most this many findings.
FIT_ROWS = 20_000
TREES, DEPTH, SEED = 40, 9, 11
LEAST_PROBABILITY = 0.5
MASK = "[secret removed]"

FEATURES = ["length", "changes", "digit_share", "covered", "path_depth", "sample_path", "named", "assigned", "quoted",
            "harmless", "plain"]


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """key, path, value, before, after, passage and masked of every candidate.

    before and after are the running text around a value, other candidates
    included; all values of a list have what stands before the list. passage
    is the value with its assignment, masked the same without the value. Null
    and empty texts have no candidates.
    """
    around = BEFORE // LEAST + 1
    parts = docs.filter(F.col(text).rlike(CANDIDATE)).select(
        F.col(key).alias("key"), F.col(path).cast("string").alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("passages"),
        # Both ends of what lies between candidates.
        F.transform(F.split(text, CANDIDATE), lambda s: F.struct(F.right(s, F.lit(BEFORE)).alias("end"),
                                                                F.left(s, F.lit(AFTER)).alias("start"))).alias("gaps"))
    parts = parts.select(
        "key", "path", "passages", "gaps",
        F.transform("passages", lambda p, i: F.right(F.concat(F.get("gaps", i)["end"], p), F.lit(BEFORE))).alias("earlier"),
        F.transform("passages", lambda p, i: F.left(F.concat(p, F.get("gaps", i + 1)["start"]), F.lit(AFTER))).alias("later"))
    placed = F.transform("passages", lambda p, i: F.struct(
        p.alias("passage"),
        F.concat(F.array_join(F.slice("earlier", F.greatest(i - around + 1, F.lit(1)), F.least(i, F.lit(around))), ""),
                 F.get("gaps", i)["end"]).alias("before"),
        F.concat(F.get("gaps", i + 1)["start"], F.array_join(F.slice("later", i + 2, AFTER // LEAST + 1), "")).alias("after")))
    rows = (parts.select("key", "path", F.explode_outer(placed).alias("at")).select("key", "path", "at.*")
            .withColumn("name", F.regexp_extract("passage", f"^{NAMED}", 0))
            .withColumn("body", F.expr("substring(passage, length(name) + 1)")))
    listed = (F.col("name") != "") & F.col("body").rlike(f"^{LIST}")
    items = F.when(listed, F.regexp_extract_all("body", F.lit(ITEM), F.lit(0))).otherwise(F.array("body"))
    masked = (F.when(listed, F.regexp_replace("body", ITEM, f'"{MASK}"'))
              .otherwise(F.concat(F.col("quote"), F.lit(MASK), F.col("quote"))))
    quote = F.regexp_extract("item", "^[\"'`]", 0)
    return (rows.withColumn("item", F.explode_outer(items)).withColumn("quote", quote)
            .select("key", "path", F.expr("substring(item, length(quote) + 1, length(item) - 2 * length(quote))").alias("value"),
                    F.right(F.concat("before", "name", "quote"), F.greatest(F.lit(BEFORE), F.length("name") + 1)).alias("before"),
                    F.left(F.concat("quote", "after"), F.lit(AFTER)).alias("after"), "passage",
                    F.concat("name", masked).alias("masked")))


def sealed(df: DataFrame, *columns: str) -> DataFrame:
    """df, checkpointed so that these columns are stored encrypted only."""
    key = F.lit(os.urandom(16).hex())
    hidden = df.withColumns({c: F.aes_encrypt(c, key) for c in columns}).checkpoint()
    return hidden.withColumns({c: F.aes_decrypt(c, key).cast("string") for c in columns})


def word_parts(value: Column) -> Column:
    """The parts of a value that may be words: runs of letters, each of one
    case or capitalised, in lower case."""
    parts = F.regexp_extract_all(value, F.lit(rf"\p{{Lu}}?\p{{Ll}}{{{LEAST_LETTERS - 1},}}|\p{{Lu}}{{{LEAST_LETTERS},}}"), F.lit(0))
    return F.transform(parts, F.lower)


def corpus_words(docs: DataFrame, text: str, findings: DataFrame) -> DataFrame:
    """Which parts of the findings' values are words that documents use."""
    parts = lookup(findings.select(F.explode(F.array_distinct(word_parts(F.col("value")))).alias("part")).distinct())
    used = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"[\s.,;:!?()]+"))).alias("word"))
    return lookup(used.join(parts, F.col("word") == F.col("part")).groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
                  .filter(F.col("documents") >= DOCUMENTS_WITH_WORD).select("part"))


def describe(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Add the numbers that the forest judges findings by. words: the parts of
    values that are words (see corpus_words)."""
    value, before, path = F.col("value"), F.col("before"), F.coalesce("path", F.lit(""))
    known = (findings.select("value").distinct().select("value", F.explode(word_parts(value)).alias("part")).join(words, "part")
             .groupBy(F.sha2("value", 256).alias("value_digest")).agg(F.sum(F.length("part")).alias("letters")))
    findings = (findings.join(known, F.sha2("value", 256) == F.col("value_digest"), "left").drop("value_digest"))
    numbers = {
        "length": F.length(value),
        "changes": F.regexp_count(value, F.lit(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])")) / F.length(value),
        "digit_share": F.regexp_count(value, F.lit("[0-9]")) / F.length(value),
        "covered": F.col("letters") / F.length(value),
        "path_depth": F.regexp_count(path, F.lit("/")),
        "sample_path": path.rlike(r"(?i)test|example|sample|fixture|docs?/"),
        "named": before.rlike(CREDENTIAL),
        "assigned": before.rlike(ASSIGNED),
        "quoted": before.rlike("[\"'`]$") & F.coalesce(F.col("after").rlike("^[\"'`]"), F.lit(False)),
        "harmless": before.rlike(HARMLESS),
        "plain": (value.rlike(PLAIN) | F.coalesce(F.col("after").rlike(r"^[(\[]"), F.lit(False)))
                 & ~before.rlike("[\"'`]$") & ~(before.rlike(SETTING) & value.rlike("^[A-Za-z]+$")),
    }
    return findings.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in numbers.items()}).drop("letters")


def made_findings(docs: DataFrame, key: str, text: str, seed: int = SEED) -> DataFrame:
    """Labelled findings around words of a bounded sample of the documents."""
    sample = docs.select(key, text).orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(SAMPLE_DOCUMENTS)
    words = (sample.select(F.explode(F.split(F.lower(text), r"\s+")).alias("word")).filter(F.col("word").rlike(r"^\p{Ll}{3,12}$"))
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(500))
    rows = labelled_findings([r["word"] for r in words.collect()] or list(SPARE_WORDS), FINDINGS, seed)
    return docs.sparkSession.createDataFrame(rows, "path string, before string, value string, after string, is_secret int").withColumns(
        {"before": F.right("before", F.lit(BEFORE)), "after": F.left("after", F.lit(AFTER))})


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text",
                 path: str = "source") -> DataFrame:
    """Secrets in all documents: key, value, before, probability, passage and
    masked (see find_candidates).

    labelled: reviewed findings (path, value, before, after, is_secret as 0 or
    1), of which at most FIT_ROWS are used; without them, made ones (see
    findings). Labels of one class only make every candidate that class. A
    value is reported as often as it occurs.
    """
    candidates = sealed(find_candidates(docs, key, text, path), "value", "before", "after", "passage")
    labelled = made_findings(docs, key, text) if labelled is None else labelled
    labelled = (labelled.select(F.col("path").cast("string"), "before", "value", "after", F.col("is_secret").cast("double").alias("label"))
                .filter(F.col("label").isNotNull()).orderBy(F.xxhash64("value", "before", F.lit(SEED)), "value", "before", "label")
                .limit(FIT_ROWS))
    words = corpus_words(docs, text, candidates.select("value").union(labelled.select("value")))
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = gather.transform(describe(labelled, words)).select("label", "features").coalesce(2).checkpoint()
    classes = [r["label"] for r in examples.select("label").distinct().collect()]
    described = gather.transform(describe(candidates, words))
    if len(classes) < 2:
        found = described.withColumn("chance", F.lit(classes[0] if classes else 0.0))
    else:
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(examples)
        found = forest.transform(described).withColumn("chance", F.get(vector_to_array("probability"), F.lit(1)))
    return (found.filter(F.col("chance") >= LEAST_PROBABILITY)
            .select(F.col("key").alias(key), "value", "before", F.col("chance").alias("probability"), "passage", "masked"))


def remove_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source",
                   length: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """All documents, with every secret in their texts replaced by MASK.

    Long tokens are replaced wherever they occur in the document, other values
    only where they are assigned, as they may be common words.

    Columns and rows stay as they are, but for `length`, if named, which gets
    the new number of characters of changed texts.
    """
    owner, values = free_names(docs, "secret_owner", "secret_values")

    def change(old: str, new: Column) -> Column:
        return F.struct(F.length(old).alias("size"), F.col(old).alias("old"), new.alias("new"))

    changes = F.array(change("passage", F.col("masked")),
                      F.when(F.col("value").rlike(f"^{TOKEN}$"), change("value", F.lit(MASK))))
    # Longest first, as a passage holds its value.
    found = (find_secrets(docs, labelled, key, text, path).select(F.col(key).alias(owner), F.explode(changes).alias("change"))
             .filter(F.col("change").isNotNull()).groupBy(owner).agg(F.sort_array(F.collect_set("change"), asc=False).alias(values)))
    shape, secret = found.schema[values].dataType, F.lit(os.urandom(16).hex())
    found = lookup(found.withColumn(values, F.aes_encrypt(F.to_json(values), secret)))
    changed = F.from_json(F.aes_decrypt(values, secret).cast("string"), shape)
    cleaned = F.when(F.col(values).isNull(), F.col(text)).otherwise(
        F.aggregate(changed, F.col(text), lambda done, v: F.replace(done, v["old"], v["new"])))
    joined = docs.join(found, docs[key].eqNullSafe(found[owner]), "left").withColumn(text, cleaned)
    if length is not None:
        joined = joined.withColumn(length, F.when(F.col(values).isNull(), F.col(length))
                                   .otherwise(F.length(text)).cast(docs.schema[length].dataType))
    return joined.select(*docs.columns)


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the landed documents, by digest rather than in clear."""
    found = find_secrets(landed(spark, folder, "documents").select("doc_id", "text", "source"))
    return found.select("doc_id", F.sha2("value", 256).alias("secret_sha256"), F.length("value").alias("secret_chars"),
                        F.left("value", F.least(F.length("value") / 4, F.lit(4)).cast("int")).alias("starts_with"), "probability")

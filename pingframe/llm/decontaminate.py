"""Find benchmark passages in training documents by spaced-seed hashing.

A mask picks some of a few consecutive words and ignores the others, so the
hash of the picked words survives substitutions at ignored places. Documents
and benchmark items are hashed at every position under several masks; where
hashes meet, both texts are laid over each other at that alignment and
compared word by word. Items too short for that are found as exact word
sequences: their mask picks all of their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.llm.columns import free_names, landed
from pingframe.operators.common import lookup

# Word offsets that each mask picks. Whichever words of a passage (below) are
# substituted, some mask at some position in it picks none of them.
MASKS = ((0, 1, 2, 5, 6), (0, 1, 5, 7, 8), (0, 3, 6, 7, 8))
# Positions hashed in one piece of a text.
PIECE = 8
# A passage is found where, of WINDOW words in a row, at least AGREEING agree.
WINDOW, AGREEING = 13, 10


def words(text: Column) -> Column:
    """Lower-cased words: runs of letters and digits, without punctuation."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def seeds(df: DataFrame, key: str, tokens: str, place: str, seed: str, masks: dict[int, tuple[int, ...]]) -> DataFrame:
    """One row per position and mask with the hash of the words it picks.

    masks: word offsets in ascending order, by a number that is hashed with
    the words. Where a mask reaches past the end of a text, the hash is null.
    A text is first cut into short overlapping pieces, so that no row carries
    a whole text. Positions get rows of their own before they are hashed: one
    expression for all hashes of a piece is so long that the JVM never
    compiles it. Outer explodes keep the optimizer from computing the arrays
    once more to test for empty ones.
    """
    shortest, span = (pick(mask[-1] for mask in masks.values()) + 1 for pick in (min, max))
    hashed = F.transform(F.array(F.transform(tokens, lambda w: F.xxhash64(w))), lambda h: F.when(
        F.size(h) >= shortest, F.transform(F.sequence(F.lit(0), F.size(h) - shortest, F.lit(PIECE)),
                                           lambda i: F.slice(h, i + 1, PIECE + span - 1))))
    pieces = df.select(F.col(key), F.posexplode_outer(F.get(hashed, F.lit(0))).alias("piece_no", "piece"))
    positions = (pieces.filter(F.col("piece").isNotNull())
                 .select("*", F.explode(F.sequence(F.lit(0), F.lit(PIECE - 1))).alias("within")))
    masked = [F.when(F.get("piece", F.col("within") + mask[-1]).isNotNull(),
                     F.xxhash64(F.lit(k), *[F.get("piece", F.col("within") + offset) for offset in mask]))
              for k, mask in masks.items()]
    return positions.select(key, (F.col("piece_no") * PIECE + F.col("within")).cast("int").alias(place),
                            F.explode_outer(F.array(*masked)).alias(seed))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Passages of benchmark items in documents.

    One row per document key and item with agreeing_words (the most words that
    agree at one alignment) and first_word (where the item's first word lies
    or would lie in the document). An item of fewer than WINDOW words is found
    where all its words follow each other. Null and empty texts match nothing.
    Repeated rows of a key count once; rows with a null key are reported under
    null.
    """
    tokens = docs.select(F.col(key).alias("key"), words(F.col(text)).alias("ours"))
    items = lookup(benchmark.select(F.col(item).alias("item"), words(F.col(item_text)).alias("theirs"))
                   .withColumn("n_words", F.size("theirs")))
    short = [r.n_words for r in items.filter(F.col("n_words").between(1, WINDOW - 1)).select("n_words").distinct().collect()]
    spaced = dict(enumerate(MASKS))
    whole = {len(MASKS) + n: tuple(range(n)) for n in sorted(short)}
    marks = seeds(items.filter(F.col("n_words") >= WINDOW), "item", "theirs", "there", "their_seed", spaced)
    for k, mask in whole.items():
        marks = marks.unionByName(seeds(items.filter(F.col("n_words") == len(mask)), "item", "theirs", "there", "their_seed",
                                        {k: mask}))
    marks = lookup(marks.filter(F.col("their_seed").isNotNull()))
    hits = (seeds(tokens, "key", "ours", "here", "seed", spaced | whole)
            .join(marks, F.col("seed") == F.col("their_seed")))
    shifts = lookup(hits.select(F.col("key").alias("hit_key"), F.col("item").alias("hit_item"),
                                (F.col("here") - F.col("there")).alias("shift")).distinct())

    start = F.greatest(F.col("shift"), F.lit(0))
    skipped = start - F.col("shift")
    length = F.least(F.size("ours") - start, F.size("theirs") - skipped)
    window = F.least("n_words", F.lit(WINDOW))
    needed = F.when(F.col("n_words") < WINDOW, F.col("n_words")).otherwise(AGREEING)
    laid = (tokens.join(shifts, F.col("key").eqNullSafe(F.col("hit_key")))
            .join(items, F.col("item").eqNullSafe(F.col("hit_item"))).filter(length >= window)
            .select("key", "item", "n_words", F.col("shift").alias("first_word"),
                    F.zip_with(F.slice("ours", start + 1, length), F.slice("theirs", skipped + 1, length),
                               lambda a, b: (a == b).cast("int")).alias("same")))

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda a, b: a + b)

    agreed = F.exists(F.sequence(F.lit(1), F.size("same") - window + 1),
                      lambda i: total(F.slice(F.col("same"), i, window)) >= needed)
    return (laid.filter(agreed).withColumn("agreeing_words", total(F.col("same")))
            .groupBy("key", "item").agg(F.max(F.struct("agreeing_words", "first_word")).alias("best"))
            .select(F.col("key").alias(key), F.col("item").alias(item), "best.agreeing_words", "best.first_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    (found,) = free_names(docs, "found_key")
    overlaps = lookup(find_overlaps(docs, benchmark, key).select(F.col(key).alias(found)).distinct())
    return docs.join(overlaps, docs[key].eqNullSafe(overlaps[found]), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a benchmark passage, and which item it is from."""
    return find_overlaps(landed(spark, folder, "documents").select("doc_id", "text"),
                         landed(spark, folder, "benchmark"))

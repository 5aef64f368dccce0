"""Score the quality of documents with a small network over word vectors.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of the random vectors of its
neighbours throughout the corpus. A document is the pool of its words'
vectors; a two-layer network, trained on labelled documents, turns it into a
probability, which a temperature fitted on unseen labels calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.llm.columns import free_names, landed, send_few_texts
from pingframe.llm.hashing import TokenHasher, mix, text_slices

# Words share this many hashed vectors of this many dimensions: a table of
# 4 MB at any corpus size.
BUCKETS, DIMENSIONS = 1 << 14, 64
# A word's random vector has this many entries of +1 or -1.
ENTRIES = 2
# Neighbours on each side that count as context.
REACH = 2
# Rows of the word table that travel together while tasks' tables are added up.
BLOCK = 256
# The network is fitted on at most this many labelled documents.
FIT_ROWS = 20_000
HIDDEN = 32
# Lowest score at which a document is kept.
GOOD = 0.7

# Tokens are runs of word characters or runs of punctuation, case kept.
_KINDS = np.full(256, 2, dtype=np.uint8)
_KINDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CODES = np.arange(1, 257, dtype=np.uint64)


def random_index() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of every bucket's sparse random vector."""
    drawn = mix(np.arange(1, BUCKETS * ENTRIES + 1, dtype=np.uint64)).reshape(BUCKETS, ENTRIES)
    return (drawn % np.uint64(DIMENSIONS)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def _buckets(hasher: TokenHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = hasher(data, offsets)
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64), bounds


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors of all words of the corpus, scaled to unit length."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (position, sign) = TokenHasher(_KINDS, _CODES), random_index()
        table, cells, signs = np.zeros(BUCKETS * DIMENSIONS), [], []

        def add_up() -> None:
            if cells:
                np.add(table, np.bincount(np.concatenate(cells), np.concatenate(signs), len(table)), out=table)
                cells.clear()
                signs.clear()

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words, bounds = _buckets(hasher, data, offsets)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for step in range(1, REACH + 1):
                    near = np.flatnonzero(row[step:] == row[:-step])
                    for a, b in ((words[near], words[near + step]), (words[near + step], words[near])):
                        cells.append((a[:, None] * DIMENSIONS + position[b]).ravel())
                        signs.append(sign[b].ravel())
                if sum(map(len, cells)) > len(table):
                    add_up()
        add_up()
        yield _blocks(dict(enumerate(table.reshape(-1, BLOCK * DIMENSIONS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums = np.frombuffer(sums.as_buffer(), dtype=np.float32)
                total[block] = total.get(block, 0.0) + sums.astype(np.float64)
        yield _blocks(total)

    schema = "block int, sums binary"
    blocks = (docs.select(text).mapInArrow(gather, schema).repartition("block").mapInArrow(add, schema).collect())
    table = np.zeros((BUCKETS // BLOCK, BLOCK * DIMENSIONS), dtype=np.float32)
    for row in blocks:
        table[row["block"]] = np.frombuffer(row["sums"], dtype=np.float32)
    table = table.reshape(BUCKETS, DIMENSIONS)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def _blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()),
         pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary())], names=["block", "sums"])


def pool(texts: pa.Array, vectors: np.ndarray, hasher: TokenHasher) -> np.ndarray:
    """Per text: mean and spread of its word vectors, the mean's length, and
    the logarithm of the word count. A text without words is all zeros."""
    pooled = np.zeros((len(texts), 2 * DIMENSIONS + 2), dtype=np.float32)
    for first, _, data, offsets in text_slices(texts):
        words, bounds = _buckets(hasher, data, offsets)
        counts = np.diff(bounds)
        some = np.flatnonzero(counts)
        if not len(some):
            continue
        seen = vectors[words]
        n = counts[some, None]
        mean = np.add.reduceat(seen, bounds[some], axis=0) / n
        square = np.add.reduceat(np.square(seen, out=seen), bounds[some], axis=0) / n
        pooled[first + some] = np.hstack([
            mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.linalg.norm(mean, axis=1, keepdims=True), np.log1p(n)])
    return pooled


class Network:
    """Two layers: standardised inputs, rectified hidden units, one logit."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.p = parameters

    def logits(self, x: np.ndarray) -> np.ndarray:
        p = self.p
        hidden = np.maximum(((x - p["mean"]) / p["scale"]) @ p["w1"] + p["b1"], 0)
        return hidden @ p["w2"] + p["b2"]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.p["temperature"], -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 5) -> Network:
    """Fit by Adam on four fifths of the rows, the temperature on the rest.

    Without examples of both classes the score is the share of good ones.
    """
    rng = np.random.default_rng(seed)
    p = {"mean": x.mean(axis=0) if len(x) else np.zeros(x.shape[1]),
         "scale": x.std(axis=0) + 1e-3 if len(x) else np.ones(x.shape[1]),
         "w1": rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), "b1": np.zeros(HIDDEN),
         "w2": np.zeros(HIDDEN), "b2": np.zeros(1), "temperature": np.ones(1)}
    if len(np.unique(y)) < 2:
        p["b2"][:] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return Network(p)
    p["w2"] = rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN)
    order = rng.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    names = ["w1", "b1", "w2", "b2"]
    first, second = ({k: np.zeros_like(p[k]) for k in names} for _ in range(2))
    step = 0
    for _ in range(epochs):
        rng.shuffle(used)
        for batch in np.array_split(used, max(1, len(used) // 128)):
            inputs = (x[batch] - p["mean"]) / p["scale"]
            hidden = np.maximum(inputs @ p["w1"] + p["b1"], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ p["w2"] + p["b2"], -30, 30))) - y[batch]) / len(batch)
            back = np.outer(error, p["w2"]) * (hidden > 0)
            slopes = {"w1": inputs.T @ back + 1e-4 * p["w1"], "b1": back.sum(axis=0),
                      "w2": hidden.T @ error + 1e-4 * p["w2"], "b2": np.array([error.sum()])}
            step += 1
            for k in names:
                first[k] = 0.9 * first[k] + 0.1 * slopes[k]
                second[k] = 0.999 * second[k] + 0.001 * slopes[k] ** 2
                p[k] = p[k] - 0.003 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model = Network(p)
    if len(held):
        logit = model.logits(x[held])
        options = np.geomspace(1, 8, 60)
        loss = [np.logaddexp(0, -np.where(y[held] == 1, 1, -1) * logit / t).mean() for t in options]
        p["temperature"] = options[[int(np.argmin(loss))]]
    return model


def is_held_out(key: Column) -> Column:
    """Every fourth document by checksum of its id; its label is never learnt."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  labelled: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Add a quality score between 0 and 1 to every document.

    labels: key and quality (1 good, 0 bad; others are ignored, and so are
    documents with both). labelled are
    the documents that labels refer to, docs by default. Only texts enter the
    score; null and empty texts get a score like any other. Returns the
    documents and the score's column name.
    """
    (score,) = free_names(docs, "score")
    labelled = docs if labelled is None else labelled
    spark = docs.sparkSession
    send_few_texts(spark)
    vectors = spark.sparkContext.broadcast(word_vectors(labelled, text))

    @F.arrow_udf("array<float>")
    def pooled(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = TokenHasher(_KINDS, _CODES)
        for texts in parts:
            yield pa.array(list(pool(texts, vectors.value, hasher)), pa.list_(pa.float32()))

    sample = (labels.filter(F.col("quality").isin(0, 1) & ~is_held_out(F.col(key)))
              .groupBy(F.col(key).alias("labelled_key")).agg(F.min("quality").alias("good"), F.max("quality").alias("other"))
              .filter(F.col("good") == F.col("other")).drop("other").orderBy(F.xxhash64("labelled_key")).limit(FIT_ROWS))
    examples = (labelled.select(F.col(key).alias("example_key"), F.col(text).alias("example"))
                .join(F.broadcast(sample), F.col("example_key") == F.col("labelled_key"))
                .select("example_key", "good", pooled("example").alias("x"))
                .orderBy(F.xxhash64("example_key")).limit(FIT_ROWS).toPandas())
    x = np.array(examples["x"].tolist(), dtype=np.float64).reshape(len(examples), 2 * DIMENSIONS + 2)
    network = spark.sparkContext.broadcast(fit_network(x, examples["good"].to_numpy(dtype=np.float64)).p)

    @F.arrow_udf("double")
    def scored(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, model = TokenHasher(_KINDS, _CODES), Network(network.value)
        for texts in parts:
            yield pa.array(model.scores(pool(texts, vectors.value, hasher)), pa.float64())

    return docs.withColumn(score, scored(F.col(text))), score


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    docs = landed(spark, folder, "documents").select("doc_id", "text")
    scored, score = score_quality(docs, landed(spark, folder, "labels"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= GOOD).cast("int").alias("predicted"))

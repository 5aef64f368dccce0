"""Find near duplicates: an exact Jaccard join on word shingles.

Two sets with a Jaccard similarity of at least SHARE percent must share a
token among the first few of each, in whichever order all tokens are put. The
join applies this under several orders before it compares whole sets: rarest
first, which leaves few documents and brings together only those that share a
rare shingle, then ascending and descending hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingframe.llm.columns import free_names, landed, send_few_texts
from pingframe.llm.components import connected_components
from pingframe.llm.hashing import mix, shingle_sets
from pingframe.operators.common import lookup

# Documents link at this similarity, in percent.
SHARE = 75
# Shingles whose frequencies one task counts, and shingles sent at a time.
COUNTED_TOGETHER, SENT_TOGETHER = 500_000, 1_000_000
# One in so many occurrences is looked at to find the most common shingles,
# which need so many hits there; no more than MOST_COMMON are treated as such.
LOOKED_AT, COMMON_HITS, MOST_COMMON = 1_000, 16, 1_000_000
# More holders than any counted shingle has.
ALL_OVER = 1 << 40
# Bits that mark the keys of chosen documents, 64 to a row.
MARKS = 1 << 26
# Clusters of up to so many documents are compared at once, larger ones in
# pairs of blocks of about this size.
BLOCK = 512


def prefix_length(size):
    """How many tokens, in any one order, must hold a shared one."""
    return size - (SHARE * size + 99) // 100 + 1


def _mostly_among(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is among keys, and a few others.

    Every key sets one of MARKS bits. These go to all tasks, however many keys
    there are, so that texts stay where they are instead of being shuffled. More
    keys only let more of the other documents through.
    """
    (key,) = keys.columns
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    marks = (keys.filter(F.col(key).isNotNull()).select(place.alias("place"))
             .groupBy(F.expr("place div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("marks")).checkpoint())
    own = F.pmod(F.xxhash64(docs["key"]), F.lit(MARKS))
    marked = F.getbit("marks", F.pmod(own, F.lit(64)).cast("int")) == 1
    return (docs.filter(docs["key"].isNotNull())
            .join(F.broadcast(marks), (own / 64).cast("long") == F.col("word")).filter(marked).select(*docs.columns))


def _profile(docs: DataFrame) -> DataFrame:
    """key, size of its shingle set, and a 128-bit digest of the set."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            for row, tokens in shingle_sets(batch.column(1)):
                sizes[row] = len(tokens)
                one[row] = np.sum(mix(tokens)).astype(np.int64)
                two[row] = np.sum(mix(tokens ^ np.uint64(0x5851F42D4C957F2D))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (sizes, one, two))],
                                             names=["key", "size", "digest_a", "digest_b"])

    return docs.mapInArrow(measure, "key long, size long, digest_a long, digest_b long")


def _most_common(docs: DataFrame) -> np.ndarray:
    """The shingles held by the most documents, sorted.

    They are found among one in LOOKED_AT occurrences. Which ones are found
    decides only how shingles are counted, never which documents link.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for row, tokens in shingle_sets(batch.column(1)):
                seen = tokens[mix(tokens ^ mix(keys[row:row + 1])) % np.uint64(LOOKED_AT) == 0]
                if len(seen):
                    yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64))], names=["token"])

    hits = docs.mapInArrow(look, "token long").groupBy("token").agg(F.count(F.lit(1)).alias("hits"))
    most = hits.filter(F.col("hits") >= COMMON_HITS).orderBy(F.desc("hits"), "token").limit(MOST_COMMON)
    return np.sort(most.select("token").toPandas()["token"].to_numpy(dtype=np.int64).view(np.uint64))


def _to_planes(values: np.ndarray) -> bytes:
    """Whole numbers as all their first bytes, then all their second bytes and
    so on: the upper bytes of small numbers are runs of zeros, which shuffles
    compress away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_shingles(keys: list[int], sets: list[np.ndarray], bits: int, common: np.ndarray) -> pa.RecordBatch:
    """The shingles of some documents, one row per part of the hash space.

    Each shingle brings its document's key, as the step from the key before it,
    so what travels grows with the shingles alone, however many parts there
    are. A document's size goes with its first shingle only.
    """
    names = np.array(keys, dtype=np.int64)
    by_key = np.argsort(names, kind="stable")
    names, lengths = names[by_key], np.array([len(sets[i]) for i in by_key], dtype=np.int32)
    tokens, owner = np.concatenate([sets[i] for i in by_key]), np.repeat(np.arange(len(sets), dtype=np.int32), lengths)
    sizes = np.zeros(len(tokens), dtype=np.int32)
    some = lengths > 0
    sizes[(np.cumsum(lengths) - lengths)[some]] = lengths[some]
    part = (tokens >> np.uint64(64 - bits)).astype(np.int32)
    short = (tokens >> np.uint64(32 - bits)).astype(np.uint32)
    if len(common):
        number = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        everywhere = common[number] == tokens
        short[everywhere] = number[everywhere]
        part[everywhere] = (1 << bits) + int(mix(names[:1].view(np.uint64))[0] >> np.uint64(64 - bits))
    order = np.argsort(part, kind="stable")
    part, short, held_by, sizes = part[order], short[order], names[owner[order]], sizes[order]
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    rows = [(short[a:b].tobytes(), _to_planes(np.diff(held_by[a:b], prepend=0)), _to_planes(sizes[a:b]))
            for a, b in zip(starts, np.append(starts[1:], len(part)))]
    return pa.RecordBatch.from_arrays([pa.array(part[starts]), *(pa.array(column, pa.binary()) for column in zip(*rows))],
                                      names=["part", "tokens", "steps", "sizes"])


def _shared_shingles(docs: DataFrame, total: int) -> DataFrame:
    """key, size, token and holders for the shingles that several documents
    hold, and for the first shingle of every document; size is 0 but there.

    Shingles travel packed, many to a row, to the task that counts their part
    of the hash space. Within a part 32 bits tell them apart; the few
    that collide only seem more frequent than they are. The most common ones
    are not counted but put last, ALL_OVER; they are spread over parts of their
    own by where they come from, so that no task gets all holders of one.
    """
    bits = max(4, int(total // COUNTED_TOGETHER).bit_length())
    common = docs.sparkSession.sparkContext.broadcast(_most_common(docs))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, held = [], [], 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, tokens in shingle_sets(batch.column(1)):
                keys.append(names[row])
                sets.append(tokens)
                held += len(tokens)
                if held >= SENT_TOGETHER:
                    yield pack_shingles(keys, sets, bits, common.value)
                    keys, sets, held = [], [], 0
        if held:
            yield pack_shingles(keys, sets, bits, common.value)

    def count(table: pa.Table) -> pa.Table:
        tokens = np.concatenate([np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in table.column("tokens")])
        keys = np.concatenate([np.cumsum(_from_planes(v, np.int64)) for v in table.column("steps")])
        sizes = np.concatenate([_from_planes(v, np.int32) for v in table.column("sizes")]).astype(np.int64)
        if table.column("part")[0].as_py() >= 1 << bits:
            return pa.table({"key": keys, "size": sizes, "token": (np.int64(1 << bits) << 32) | tokens.astype(np.int64),
                             "holders": np.full(len(keys), ALL_OVER)})
        order = np.argsort(tokens, kind="stable")
        ranked = tokens[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        lengths = np.diff(np.append(starts, len(ranked)))
        holders = np.repeat(lengths, lengths)
        kept = (holders > 1) | (sizes[order] > 0)
        order = order[kept]
        token = (np.int64(table.column("part")[0].as_py()) << 32) | ranked[kept].astype(np.int64)
        return pa.table({"key": keys[order], "size": sizes[order], "token": token, "holders": holders[kept]})

    return (docs.mapInArrow(send, "part int, tokens binary, steps binary, sizes binary")
            .groupBy("part").applyInArrow(count, "key long, size long, token long, holders long"))


def _rare_prefixes(shingles: DataFrame) -> DataFrame:
    """key and token for shared shingles in the first places, rarest first.

    Shingles of a single document come first of all and take no place. A
    document with too few shared ones cannot resemble any other and drops out
    here.
    """
    own, shared = Window.partitionBy("key"), F.col("holders") > 1
    ranked = (shingles.withColumn("common", F.count_if(shared).over(own))
              .withColumn("own_size", F.min(F.when(F.col("size") > 0, F.col("size"))).over(own))
              .withColumn("place", F.count_if(shared).over(
                  own.orderBy("holders", "token").rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    needed = F.expr(f"({SHARE} * own_size + 99) div 100")
    return ranked.filter(shared & (F.col("common") >= needed) & (F.col("place") <= F.col("common") - needed + 1)).select("key", "token")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    starts = np.append(True, tokens[1:] != tokens[:-1])
    column = np.cumsum(starts) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for low in range(0, int(column.max()) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        counts += held @ held.T
    return counts.astype(np.int64)


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, the index of the first set that it is linked with, directly or
    through others. Sets must be non-empty and sorted."""
    sizes = np.array([len(s) for s in sets])
    lengths = prefix_length(sizes)
    candidates = ((common_counts([s[:n] for s, n in zip(sets, lengths)]) > 0)
                  & (common_counts([s[-n:] for s, n in zip(sets, lengths)]) > 0))
    np.fill_diagonal(candidates, False)
    group = np.arange(len(sets))
    compared = np.flatnonzero(candidates.any(axis=1))
    if not len(compared):
        return group
    common = common_counts([sets[i] for i in compared])
    union = sizes[compared][:, None] + sizes[compared] - common
    linked = candidates[np.ix_(compared, compared)] & (100 * common >= SHARE * union)
    waiting = np.ones(len(compared), dtype=bool)
    for first in range(len(compared)):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        while reached:
            i = reached.pop()
            group[compared[i]] = compared[first]
            found = np.flatnonzero(linked[i] & waiting)
            waiting[found] = False
            reached.extend(found)
    return group


def _in_blocks(members: DataFrame, prefixes: DataFrame) -> DataFrame:
    """node, component, low and high: the pairs of blocks in which to compare
    the documents of large clusters.

    members: node, component and members, the size of its component. Documents
    that share a prefix token come into the same block as far as it has room,
    and only blocks with a common prefix token are paired. So a cluster that
    hangs together by long chains takes work by its links, not by its size
    squared.
    """
    held = prefixes.join(members, F.col("key") == F.col("node")).select("node", "component", "members", "token").checkpoint()
    first = held.groupBy("token").agg(F.min("node").alias("first"))
    near = held.join(first, "token").groupBy("node", "component", "members").agg(F.min("first").alias("first"))
    together = near.groupBy("first").agg(F.count(F.lit(1)).alias("together"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("together") / BLOCK))
    shared = F.pmod(F.xxhash64("first"), F.ceil(2 * F.col("members") / BLOCK))
    blocks = near.join(together, "first").select("node", "component", F.when(
        4 * F.col("together") >= BLOCK, F.xxhash64("first", part)).otherwise(shared).alias("block")).checkpoint()
    meeting = held.select("node", "token").join(blocks, "node").select("component", "token", "block").distinct().checkpoint()
    pairs = (meeting.withColumnRenamed("block", "low").join(meeting.withColumnRenamed("block", "high"), ["component", "token"])
             .filter(F.col("low") <= F.col("high")).select("component", "low", "high").distinct())
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    return blocks.join(sides, ["component", "block"]).select("node", "component", "low", "high")


def _verified_links(docs: DataFrame, clusters: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Links that hold a cluster's similar documents together.

    Every pair of documents with a common prefix token is compared, and each
    comparison of a cluster or of two blocks returns one link per document at
    most.
    """
    large = lookup(clusters.groupBy("component").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > BLOCK))
    whole = clusters.join(large, "component", "left_anti").select(
        "node", "component", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
    places = whole.union(_in_blocks(clusters.join(large, "component"), prefixes))
    clustered = _mostly_among(docs, clusters.select("node"))
    rows = clustered.join(lookup(places), F.col("key") == F.col("node")).select("key", "text", "component", "low", "high")

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table.column("key").to_numpy()
        sets = [tokens for _, tokens in shingle_sets(table.column("text").chunk(0))]
        group = linked_groups(sets)
        linked = group != np.arange(len(keys))
        return pa.table({"a": keys[linked], "b": keys[group[linked]]})

    return rows.groupBy("component", "low", "high").applyInArrow(verify, "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles and component_id of every document.

    A document is the set of its runs of five words (A-Z lower-cased), or its
    whole word sequence if shorter. component_id is the smallest key that
    links lead to, the document's own included. Texts without words, null ones
    among them, are linked with nothing. Documents with equal sets, however
    many, are joined as one. Repeated rows of a key are one document and come
    back as often as they came. A document with a null key belongs to the
    component of documents with an equal set, and has none without such.
    """
    send_few_texts(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    profile = _profile(rows).checkpoint()
    digest = ["digest_a", "digest_b", "size"]
    classes = profile.filter(F.col("size") > 0).groupBy(*digest).agg(F.min("key").alias("first_key")).checkpoint()
    total = classes.agg(F.sum("size")).first()[0] or 0
    # Some copies may stay among these; they link with the first like any other text.
    distinct_rows = _mostly_among(rows, classes.select("first_key"))
    prefixes = _rare_prefixes(_shared_shingles(distinct_rows, total)).checkpoint()
    meeting = prefixes.groupBy("token").agg(F.min("key").alias("lowest"))
    clusters = connected_components(prefixes.join(meeting, "token").select("key", "lowest").distinct()).checkpoint()
    components = connected_components(_verified_links(distinct_rows, clusters, prefixes))
    named = (classes.join(components, F.col("first_key") == F.col("node"), "left")
             .select(*digest, F.coalesce("component", "first_key").alias("component_id")))
    return (profile.join(named, digest, "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "key").alias("component_id")))


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their near duplicates: of each group, the one
    with the smallest key stays, as often as it is repeated. Documents with a
    null key stay too."""
    (kept,) = free_names(docs, "kept_key")
    groups = group_near_duplicates(docs, key, text)
    dropped = lookup(groups.filter(F.col(key) != F.col("component_id")).select(F.col(key).alias(kept)).distinct())
    return docs.join(dropped, docs[key] == dropped[kept], "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all landed documents."""
    return group_near_duplicates(landed(spark, folder, "documents").select("doc_id", "text"))

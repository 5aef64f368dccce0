"""Mix sources to target weights by weighted fair queueing.

Every source has a share of the word budget. Its documents stand in shuffled
order in a queue; a document's virtual finish time is the number of its
source's words up to and including it, divided by the source's target. Taking
documents of all sources by ascending finish time serves the sources in
proportion to their targets, until the running total of words over all sources
reaches the budget. That is about virtual time 1; a document that is being
served then is cut in two there, so that one long document cannot displace
other sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingframe.llm.columns import free_names, landed, word_count

# A source's queue is cut into slots of about this many documents by hash, so
# that no source, however large, has to be summed up in one task.
SLOT_DOCUMENTS = 1_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   max_epochs: int = 3) -> DataFrame:
    """Share the total size among sources by weight.

    sizes: one row per source (source, source_size). Sources in code-point
    order, null last, weigh `weights` in turn. No target exceeds max_epochs
    times its source's size; what is cut off goes to the other sources by
    weight. This is the water level at which min(limit, level * weight) adds
    up to the total: the highest level that leaves its own source unlimited.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / left
    levels = weighed.withColumn("level", level)
    unlimited = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (levels.withColumn("water", F.max(unlimited).over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit"), F.col("water") * F.col("weight")).alias("target")))


def queue_documents(docs: DataFrame, key: str = "doc_id", source: str = "source",
                    size: Column | None = None, weights: tuple[int, ...] = (1, 2, 3),
                    max_epochs: int = 3, seed: int = 17) -> tuple[DataFrame, dict[str, str]]:
    """Place every document in its source's shuffled queue.

    Returns docs with working columns and their names by role: size,
    source_size, target, ahead (the source's words before the document) and
    spot (its place in the shuffle).
    The shuffle is a hash of the key, so reruns agree; repeated rows keep
    places of their own. Null keys, sources and texts are ordinary values.
    """
    roles = ["size", "source_size", "target", "ahead", "spot", "slot"]
    name = dict(zip(roles, free_names(docs, *roles)))
    size = word_count(F.col("text")) if size is None else size
    slots = docs.count() // SLOT_DOCUMENTS + 1
    placed = (docs.withColumn(name["size"], size)
              .withColumn(name["spot"], F.xxhash64(F.lit(seed), F.col(key)))
              .withColumn(name["slot"], F.pmod(F.col(name["spot"]), F.lit(slots))))
    slots = (placed.groupBy(F.col(source).alias("source"), F.col(name["slot"]).alias("slot"))
             .agg(F.sum(name["size"]).alias("slot_size")).checkpoint())
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")),
                             weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slots.withColumn("offset", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
    offsets = (offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
               .select(F.col("o.source").alias("q_source"), F.col("slot").alias("q_slot"), F.col("offset").alias("q_offset"),
                       F.col("source_size").alias("q_size"), F.col("target").alias("q_target")))
    inner_names = free_names(placed, *offsets.columns)
    offsets = offsets.toDF(*inner_names)
    q_source, q_slot, q_offset, q_size, q_target = inner_names
    within = (Window.partitionBy(F.col(q_source), F.col(q_slot))
              .orderBy(name["spot"], key, name["size"]).rowsBetween(Window.unboundedPreceding, -1))
    queued = (placed.join(offsets, placed[source].eqNullSafe(offsets[q_source])
                          & (placed[name["slot"]] == offsets[q_slot]))
              .withColumn(name["ahead"], F.col(q_offset) + F.coalesce(F.sum(name["size"]).over(within), F.lit(0)))
              .withColumn(name["source_size"], F.col(q_size)).withColumn(name["target"], F.col(q_target))
              .drop(*inner_names, name["slot"]))
    return queued, name


def _packets(name: dict[str, str], epoch: int) -> list[tuple[Column, Column]]:
    """Words and finish time of a document's serving in an epoch: what is
    served until virtual time 1, and the rest."""
    words, total, target, ahead = (F.col(name[k]) for k in ("size", "source_size", "target", "ahead"))
    start = (epoch - 1) * total + ahead
    finish = F.when(target > 0, (start + words) / target)
    timely = F.greatest(F.lit(0), F.least(words, F.floor(target - start))).cast("long")
    return [(timely, F.least(finish, F.lit(1.0))), ((words - timely).cast("long"), finish)]


def _cut(queued: DataFrame, name: dict[str, str], max_epochs: int, budget: int) -> tuple[float, int, int] | None:
    """Where the budget is used up when all sources are served by ascending
    finish time: that packet's finish time and spot, and its words within the
    budget. None if all packets fit."""
    every = F.array(*[F.struct(finish.alias("finish"), F.col(name["spot"]).alias("spot"), words.alias("words"))
                      for epoch in range(1, max_epochs + 1) for words, finish in _packets(name, epoch)])
    packets = queued.select(F.explode(every).alias("packet")).select("packet.*").filter("words > 0 and finish is not null")
    ranges = (packets.repartitionByRange("finish", "spot")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    before = 0
    # One row per partition.
    for total in ranges.groupBy("range").agg(F.sum("words").alias("words")).orderBy("range").collect():
        if before + total["words"] > budget:
            so_far = F.sum("words").over(Window.orderBy("finish", "spot").rowsBetween(Window.unboundedPreceding, 0)) + before
            last = (ranges.filter(F.col("range") == total["range"]).withColumn("so_far", so_far)
                    .filter(F.col("so_far") > budget).orderBy("so_far").first())
            return last["finish"], last["spot"], budget - last["so_far"] + last["words"]
        before += total["words"]
    return None


def _served(name: dict[str, str], epoch: int, cut: tuple[float, int, int] | None) -> Column:
    """Words of a document that the mix takes in an epoch."""
    served = F.lit(0).cast("long")
    for words, finish in _packets(name, epoch):
        taken = words
        if cut is not None:
            place, end = F.struct(finish, F.col(name["spot"])), F.struct(F.lit(cut[0]), F.lit(cut[1]).cast("long"))
            taken = F.when(place < end, words).when(place == end, F.least(words, F.lit(cut[2]))).otherwise(0)
        served = served + F.when(finish.isNotNull(), taken).otherwise(0)
    return served


def queue_and_cut(docs: DataFrame, key: str, source: str, size: Column | None, weights: tuple[int, ...], max_epochs: int,
                  seed: int) -> tuple[DataFrame, dict[str, str], tuple[float, int, int] | None]:
    """The queued documents, and where the words of all of them are used up."""
    queued, name = queue_documents(docs, key, source, size, weights, max_epochs, seed)
    budget = queued.agg(F.sum(name["size"])).first()[0] or 0
    return queued, name, _cut(queued, name, max_epochs, budget)


def mix_documents(docs: DataFrame, key: str = "doc_id", source: str = "source",
                  size: Column | None = None, weights: tuple[int, ...] = (1, 2, 3),
                  max_epochs: int = 3, seed: int = 17) -> tuple[DataFrame, dict[str, str]]:
    """The mix: one row per serving of a document, by ascending finish time.

    A source larger than its target gives part of its documents; a smaller one
    is served again in further epochs. Of the documents that are being served
    when the budget is used up, `served` words belong to the mix. Documents
    without words finish at once and are kept in the first epoch if their
    source has a target. Repeated rows are served as often as they occur.
    Returns the servings and their column names by role.
    """
    queued, name, cut = queue_and_cut(docs, key, source, size, weights, max_epochs, seed)
    epoch, served, finish = free_names(queued, "epoch", "served", "finish_time")
    words, total, target, ahead = (F.col(name[k]) for k in ("size", "source_size", "target", "ahead"))
    in_mix = F.array_compact(F.array(*[
        F.when((amount > 0) | ((words == 0) & (ahead < target) if e == 1 else F.lit(False)), F.struct(F.lit(e).alias("epoch"), amount.alias("served")))
        for e in range(1, max_epochs + 1) for amount in [_served(name, e, cut)]]))
    (serving,) = free_names(queued, "serving")
    servings = (queued.withColumn(serving, F.explode(in_mix)).withColumn(epoch, F.col(serving)["epoch"])
                .withColumn(served, F.col(serving)["served"])
                .withColumn(finish, ((F.col(epoch) - 1) * total + ahead + words) / target).drop(serving))
    return servings.orderBy(finish, name["spot"], epoch), name | {"epoch": epoch, "served": served, "finish_time": finish}


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes.

    One row per document, by its first finish time; `taken` counts repeats,
    and is 0 for documents that the budget does not reach.
    """
    docs = landed(spark, folder, "documents").select("doc_id", "text", "source")
    epochs = 3
    queued, name, cut = queue_and_cut(docs, "doc_id", "source", None, (1, 2, 3), epochs, 17)
    taken = sum((_served(name, e, cut) for e in range(1, epochs + 1)), F.lit(0))
    finish = F.when(F.col(name["target"]) > 0, (F.col(name["ahead"]) + F.col(name["size"])) / F.col(name["target"]))
    return (queued.select("doc_id", F.col(name["size"]).alias("size"), F.col(name["source_size"]).cast("long").alias("source_size"),
                          F.col(name["target"]).alias("target"), taken.cast("long").alias("taken"), finish.alias("finish_time"))
            .orderBy(F.col("finish_time").asc_nulls_last(), "doc_id"))

"""Mix sources to target weights by drawing fixed-length blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.llm.common import WORD, read, staged

BLOCK_WORDS = 128
PACK_WORDS = 1 << 22
SHARD_BLOCKS = 1024
STRETCH_SHARDS = 4096
MAX_REPEATS = 3
TICKETS = 1 << 16
# Multipliers of the index permutations; a prime that does not divide the
# number of blocks reaches every block once.
PRIMES = [1000003, 1000033, 1000037, 1000039, 1000081, 1000099, 1000117, 1000121]


def source_targets(sizes: DataFrame, weights: list[int], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source of ``sizes (source, size)``: its id, size and target in words.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size by weight.  A target stops at ``max_repeats`` times the
    source's size; what exceeds it is shared by weight among the others, so
    every target is min(limit, level * weight) for one common level.  Going
    through the sources by limit per weight, the level is the highest of the
    shares left over after filling the sources before.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    ranked = per.withColumn("source_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_id") - 1, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * max_repeats
    before = Window.orderBy(limit / F.col("weight"), "source_id").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    share = ((F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (ranked.withColumn("weight", turn).withColumn("share", share)
            .withColumn("target", F.least(limit.cast("double"), F.max("share").over(every) * F.col("weight")))
            .select("source", "source_id", "source_size", "target"))


def _blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Pieces ``(source_id, block, row, first_word, n_words)`` of documents laid end to end.

    The documents of a source are dealt into packs of about ``PACK_WORDS``
    words, each packed by its own running sum, so a large source needs no
    single task.
    """
    packs = F.ceil(F.col("source_size") / PACK_WORDS)
    order = Window.partitionBy("source_id", "pack").orderBy("doc_id", "size", "row")
    laid = (docs.filter("size > 0").withColumn("pack", F.pmod(F.xxhash64("doc_id"), packs))
            .withColumn("end", F.sum("size").over(order)).withColumn("start", F.col("end") - F.col("size")))
    per_pack = laid.groupBy("source_id", "pack").agg(F.ceil(F.max("end") / block_words).alias("n"))
    first = F.sum("n").over(Window.partitionBy("source_id").orderBy("pack")) - F.col("n")
    per_pack = per_pack.select("source_id", "pack", first.alias("first_block"))
    at = F.floor(F.col("start") / block_words)
    pieces = laid.withColumn("k", F.explode(F.sequence(at, F.floor((F.col("end") - 1) / block_words))))
    low = F.greatest("start", F.col("k") * block_words)
    # One row per pack; the pieces are many more than Spark expects of a table that is unfolded.
    return (pieces.join(F.broadcast(per_pack), ["source_id", "pack"])
            .select("source_id", (F.col("first_block") + F.col("k")).alias("block"), "row",
                    (low - F.col("start")).alias("first_word"),
                    (F.least("end", (F.col("k") + 1) * block_words) - low).alias("n_words")))


def _slots(targets: DataFrame, seed: int) -> DataFrame:
    """``(shard, source_id, slot, blocks)``: which slots of each source every output shard holds.

    Each slot of a shard draws a ticket, and each source holds tickets in
    proportion to its target, so a shard's counts follow the multinomial
    distribution.  A source stops at its quota; what the draws left short
    follows in further shards.
    """
    every, upto = Window.partitionBy(), Window.orderBy("source_id")
    total = F.sum("quota").over(every)
    held = F.ceil(F.sum("quota").over(upto) * TICKETS / total)
    tickets = (targets.filter("quota > 0")
               .withColumn("held", held).withColumn("from", F.coalesce(F.lag("held").over(upto), F.lit(0)))
               .filter("held > from")
               .select("source_id", F.explode(F.sequence("from", F.col("held") - 1)).alias("ticket")))
    shards = (targets.agg(F.ceil(F.sum("quota") / SHARD_BLOCKS).alias("n")).filter("n > 0")
              .select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("shard")))
    drawn = staged(shards.select("shard", F.explode(F.sequence(F.lit(1), F.lit(SHARD_BLOCKS))).alias("i"))
                   .withColumn("ticket", F.pmod(F.xxhash64(F.lit(seed), "shard", "i"), F.lit(TICKETS)))
                   .join(F.broadcast(tickets), "ticket").groupBy("shard", "source_id").agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("stretch", F.floor(F.col("shard") / STRETCH_SHARDS)), "draws")
    # Running sums within stretches of shards and over the stretches, so that
    # no task goes through all shards.
    stretches = drawn.groupBy("source_id", "stretch").agg(F.sum("n").alias("all"))
    ahead = F.sum("all").over(Window.partitionBy("source_id").orderBy("stretch")) - F.col("all")
    running = F.sum("n").over(Window.partitionBy("source_id", "stretch").orderBy("shard"))
    spans = (drawn.withColumn("running", running)
             .join(F.broadcast(stretches.select("source_id", "stretch", ahead.alias("ahead"))), ["source_id", "stretch"])
             .withColumn("to", F.col("ahead") + F.col("running")).withColumn("from", F.col("to") - F.col("n")))
    drawn_all = stretches.groupBy("source_id").agg(F.sum("all").alias("from"))
    short = (targets.join(drawn_all, "source_id", "left").withColumn("from", F.coalesce("from", F.lit(0)))
             .select(F.lit(None).cast("long").alias("shard"), "source_id", "from", F.col("quota").alias("to")))
    every_span = spans.select("shard", "source_id", "from", "to").unionByName(short)
    return (every_span.join(F.broadcast(targets.select("source_id", "quota", "n_blocks")), "source_id")
            .withColumn("to", F.least("to", "quota")).filter("from < to")
            .select("shard", "source_id", "n_blocks", F.explode(F.sequence("from", F.col("to") - 1)).alias("slot"))
            .withColumn("shard", F.coalesce("shard", -1 - F.floor(F.col("slot") / SHARD_BLOCKS))))


def _permuted(slot: Column, n: Column, source: Column, seed: int) -> Column:
    """The block that a slot shows: a pseudorandom permutation of 0..n-1 for every pass over the source."""
    turn, i = F.floor(slot / n), F.pmod(slot, n)
    chosen = F.xxhash64(F.lit(seed), source, turn)
    usable = F.filter(F.array(*[F.lit(p).cast("long") for p in PRIMES]), lambda p: F.pmod(n, p) != 0)
    factor = F.element_at(usable, (F.pmod(chosen, F.size(usable)) + 1).cast("int"))
    return F.pmod(factor * i + F.pmod(F.shiftright(chosen, 8), n), n)


def mix(docs: DataFrame, weights: list[int], block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS,
        seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Plan a mixture of ``docs`` (doc_id, source, text); returns the documents and the plan.

    Documents: ``row, doc_id, size, source_id, source_size, target``, one per
    input row; size is the number of words, 0 for null.  Plan: ``shard,
    slot, source_id, row, first_word, n_words``, the word ranges to be written
    to each output shard.  No word is taken more than ``max_repeats`` times.
    Null sources form one source; repeated rows are documents of their own.
    The same input and seed give the same plan.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staged(docs.select("doc_id", "source", size.alias("size"), F.monotonically_increasing_id().alias("row")),
                   "sizes")
    targets = staged(source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "_source"), "targets")
    known = staged(sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source"), "known")
    blocks = staged(_blocks(known, block_words), "blocks")
    per_source = (blocks.groupBy("source_id").agg((F.max("block") + 1).alias("n_blocks"))
                  .join(targets, "source_id")
                  .withColumn("quota", F.round(F.col("target") / F.col("source_size") * F.col("n_blocks")).cast("long")))
    slots = _slots(staged(per_source.select("source_id", "n_blocks", "quota"), "quotas"), seed)
    shown = slots.withColumn("block", _permuted(F.col("slot"), F.col("n_blocks"), F.col("source_id"), seed))
    # Both sides grow with the corpus, so neither may be broadcast, however small its estimate.
    plan = shown.join(blocks.hint("merge"), ["source_id", "block"]).select(
        "shard", "slot", "source_id", "row", "first_word", "n_words")
    return known, plan


def mixture_report(docs: DataFrame, weights: list[int] | None = None) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words of each document the mixture takes."""
    known, plan = mix(docs, weights or [1, 2, 3])
    taken = plan.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return known.join(taken.hint("merge"), "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def weighted_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mixture of all documents, sources weighing 1, 2, 3 in turn, takes of each."""
    return mixture_report(read(spark, base_dir, "documents"))

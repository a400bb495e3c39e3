"""Character-level data for name generation, and a count-based model.

The corpus is the sorted list of distinct cleaned names, read as one text
with a newline after each name.  It is never assembled in one place: each
partition of the sorted names is a stretch of that text, and counts are
computed from per-character rows.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.sources.tables import materialize

# Characters a usable name may hold besides ASCII letters, digits and spaces.
NAME_PATTERN = r"^[A-Za-z0-9 !@#$%^&*_\-]+\z"
NO_NAME_CHARS = r"[^A-Za-z0-9 !@#$%^&*_\-]+"


def clean_names(rows: DataFrame, name: str = "name") -> DataFrame:
    """Distinct cleaned names: allowed characters only, lowered, runs of
    spaces collapsed, ends trimmed, empty results dropped."""
    n = F.col(name)
    cleaned = F.trim(F.regexp_replace(F.lower(n), " +", " "))
    return (rows.filter(n.isNotNull() & n.rlike(NAME_PATTERN)).select(cleaned.alias("name"))
            .filter(F.col("name") != "").distinct())


def name_chars(names: DataFrame) -> DataFrame:
    """``(name, i, ch)``: every character of every name, then its newline."""
    chars = F.concat(F.split("name", ""), F.array(F.lit("\n")))
    return names.select("name", F.posexplode(chars).alias("i", "ch"))


def char_vocabulary(names: DataFrame) -> DataFrame:
    """``(char_id, char, n, corpus_length)`` in code-point order."""
    counts = name_chars(names).groupBy("ch").agg(F.count("*").alias("n"))
    length = names.select(F.sum(F.length("name") + 1)).scalar()
    # distinct characters: bounded by the character set of the names
    return counts.select((F.row_number().over(Window.orderBy("ch")) - 1).cast("int").alias("char_id"),
                         F.col("ch").alias("char"), "n", length.cast("bigint").alias("corpus_length"))


def windows(names: DataFrame, vocab: DataFrame, length: int = 24, stride: int = 3,
            shifted_targets: bool = False) -> DataFrame:
    """``(offset, context, target)`` over the newline-joined sorted corpus.

    ``target`` is the id of the character after the window, or with
    ``shifted_targets`` the ids of the window moved on by one character
    (the preset of length 25 and stride 25 uses this form).

    The names are sorted into ordered partitions, each a stretch of the
    corpus.  Only the size of every stretch and its first characters are
    gathered; with the characters that follow its own, each partition cuts the
    windows that start in it by itself.
    """
    ordered = materialize(names.select("name").repartitionByRange("name").sortWithinPartitions("name"))
    parts = ordered.select(F.spark_partition_id().alias("part"), "name")
    text = lambda batch: "".join(name + "\n" for name in batch.column(1).to_pylist())

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size, head = None, 0, ""
        for b in batches:
            if b.num_rows:
                part, own = b.column(0)[0].as_py(), text(b)
                size, head = size + len(own), (head + own[:length + 1])[:length + 1]
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([size]), pa.array([head])],
                                             names=["part", "size", "head"])

    # One row per partition.
    stretches = parts.mapInArrow(measured, "part int, size long, head string").orderBy("part").collect()
    starts = dict(zip((r["part"] for r in stretches), accumulate((r["size"] for r in stretches), initial=0)))
    after, follows = "", {}
    for r in reversed(stretches):
        follows[r["part"]] = after
        after = (r["head"] + after)[:length + 1]
    ids = {r["char"]: r["char_id"] for r in vocab.select("char", "char_id").collect()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, rest = None, 0, []

        def complete(codes: list[int], own: int) -> pa.RecordBatch:
            """The windows of ``codes``, which begin at ``at``, that start in the first ``own`` characters."""
            first = -at % stride
            rows = np.lib.stride_tricks.sliding_window_view(np.array(codes, np.int32), length + 1)[first:own:stride]
            lists = lambda x: pa.FixedSizeListArray.from_arrays(np.ascontiguousarray(x).ravel(), length).cast(pa.list_(pa.int32()))
            target = lists(rows[:, 1:]) if shifted_targets else pa.array(rows[:, -1])
            return pa.RecordBatch.from_arrays([pa.array(at + first + stride * np.arange(len(rows))), lists(rows[:, :-1]), target],
                                              names=["offset", "context", "target"])

        for b in batches:
            if b.num_rows:
                if part is None:
                    part = b.column(0)[0].as_py()
                    at = starts[part]
                codes = rest + [ids[c] for c in text(b)]
                own = max(0, len(codes) - length)
                if own:
                    yield complete(codes, own)
                at, rest = at + own, codes[own:]
        codes = rest + [ids[c] for c in follows.get(part, "")]
        if len(codes) > length:
            yield complete(codes, len(rest))

    target = "array<int>" if shifted_targets else "int"
    return parts.mapInArrow(cut, f"offset long, context array<int>, target {target}")


def next_char_counts(names: DataFrame, order: int = 3, temperature: float = 0.8) -> DataFrame:
    """``(context, next_char, count, p, q)``: next-character probabilities
    given the ``order`` characters before, each name padded in front with
    ``order`` newlines; ``q`` is ``p^(1/T)`` renormalised per context."""
    padded = F.concat(F.lit("\n" * order), F.col("name"), F.lit("\n"))
    pos = F.sequence(F.lit(order + 1), F.length("_s"))
    pairs = names.select(padded.alias("_s")).select(
        F.explode(F.transform(pos, lambda i: F.struct(
            F.substring("_s", i - order, order).alias("context"),
            F.substring("_s", i, 1).alias("next_char")))).alias("_p")).select("_p.*")
    counts = pairs.groupBy("context", "next_char").agg(F.count("*").alias("count"))
    per = Window.partitionBy("context")
    p = F.col("count") / F.sum("count").over(per)
    sharp = F.pow(F.col("p"), 1.0 / temperature)
    return (counts.withColumn("p", p).withColumn("_s", sharp)
            .withColumn("q", F.col("_s") / F.sum("_s").over(per)).drop("_s"))


def _lookup(model: DataFrame) -> dict[str, tuple[list[float], str]]:
    """Per context the running sums of ``q`` and the characters they belong to."""
    rows = model.groupBy("context").agg(F.sort_array(F.collect_list(F.struct("next_char", "q"))).alias("d")).toArrow()
    return {context: (list(accumulate(x["q"] for x in d)), "".join(x["next_char"] for x in d))
            for context, d in zip(rows["context"].to_pylist(), rows["d"].to_pylist())}


def sample_names(model: DataFrame, seeds: DataFrame, order: int = 3, salt: int = 0) -> DataFrame:
    """``(seed_id, name)``: each seed ``(seed_id, text)`` continued, one sampled character after the other.

    The characters before select a context, and a random number, which
    depends on the seed's id and ``salt`` only, picks the next character by
    its ``q``; a newline or an unknown context ends the name.  The model is
    sent to the executors: names are made of a few dozen characters, so the
    number of contexts is bounded however many names it was learned from.
    """
    sent = model.sparkSession.sparkContext.broadcast(_lookup(model))

    @F.arrow_udf("string")
    def continued(ids: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for seed_id, text in zip(ids, texts):
            draw = Random(f"{salt} {seed_id.as_py()}").random
            name = "\n" * order + text.as_py()
            while True:
                upto, chars = sent.value.get(name[len(name) - order:], ((1.0,), "\n"))
                char = chars[min(bisect(upto, draw() * upto[-1]), len(chars) - 1)]
                if char == "\n":
                    break
                name += char
            out.append(name[order:])
        return pa.array(out, pa.string())

    return seeds.select("seed_id", continued("seed_id", "text").alias("name"))


def continue_seeds(model: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(seed_id, name)``: one sampled name for every row of ``seeds (seed_id, seed)``.

    A name begins with its seed, lowered and with single spaces; a space at
    the end of the seed asks for a new word.  Empty, blank and null seeds give
    names from scratch.  Characters that no name may hold stay in the seed,
    and the model reads past them.  A seed whose last characters the model has
    never seen is returned as it is.
    """
    tidy = lambda text: F.ltrim(F.regexp_replace(text, " +", " "))
    lowered = F.lower(F.coalesce("seed", F.lit("")))
    cleaned = seeds.select("seed_id", tidy(lowered).alias("_seed"),
                           tidy(F.regexp_replace(lowered, NO_NAME_CHARS, "")).alias("text"))
    sampled = sample_names(model, cleaned.select("seed_id", "text"))
    added = F.substring(F.col("name"), F.length("text") + 1, F.length("name"))
    return (cleaned.join(sampled, "seed_id")
            .select("seed_id", F.trim(F.concat("_seed", added)).alias("name")))

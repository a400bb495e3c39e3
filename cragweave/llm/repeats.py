"""Cut long passages that occur more than once, found with a sparse suffix array."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.llm.common import cells, discard, read, staged

LENGTH = 200
ANCHOR = 40
PIECE = 1 << 18
GROUP_SIZE = 5000


def _gram_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive bytes, built from hashes of doubling length."""
    n = len(data) - k + 1
    power, step, block, done = np.uint64(0x9E3779B97F4A7C15), 1, data.astype(np.uint64) + np.uint64(1), 0
    out = np.zeros(n, np.uint64)
    while True:
        if k & step:
            out = out * power + block[done:done + n]
            done += step
        if done == k:
            break
        block = block[:-step] * power + block[step:]
        power, step = power * power, 2 * step
    out ^= out >> np.uint64(31)
    return out * np.uint64(0xBF58476D1CE4E5B9)


def anchor_positions(data: bytes, length: int = LENGTH, k: int = ANCHOR) -> np.ndarray:
    """Places so chosen that equal strings of ``length`` bytes have equal places.

    In every window of ``length`` bytes, the ``k``-gram of the smallest hash is
    an anchor, the leftmost of equals.  About one byte in eighty is one.
    """
    with np.errstate(over="ignore"):
        width, found = length - k + 1, []
        for low in range(0, len(data) - length + 1, PIECE):
            part = np.frombuffer(data, np.uint8)[low:low + PIECE + length - 1]
            order = _gram_hashes(part, k) >> np.uint64(20) << np.uint64(20)
            order |= np.arange(len(order), dtype=np.uint64)
            n = len(part) - length + 1
            padded = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
            padded[:len(order)] = order
            rows = padded.reshape(-1, width)
            to_here = np.minimum.accumulate(rows, axis=1).ravel()
            from_here = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
            least = np.minimum(from_here[:n], to_here[width - 1:width - 1 + n]) & np.uint64((1 << 20) - 1)
            found.append(least[np.concatenate(([True], least[1:] != least[:-1]))].astype(np.int64) + low)
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")).bit_length() + 7) // 8


def _intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals ``(length, first, last)`` of a suffix array, by one
    scan with a stack.  ``prefixes[i]`` is what entry i shares with entry i - 1."""
    stack = [(0, 0)]
    for i in range(1, len(prefixes) + 1):
        here, first = prefixes[i] if i < len(prefixes) else 0, i - 1
        while stack[-1][0] > here:
            length, first = stack.pop()
            yield length, first, i - 1
        if stack[-1][0] < here:
            stack.append((here, first))


def maximal_repeats(contexts: list[tuple[bytes, bytes]], length: int = LENGTH,
                    covering: bool = False) -> list[tuple[int, int, int]]:
    """``(context, before, after)``: repeated strings of at least ``length`` bytes around a shared anchor.

    Each context is the text before and from its anchor on.  The texts from
    the anchor on are put in order as a suffix array.  The entries of each
    common-prefix interval are ordered by what precedes them, read backwards:
    where neighbours go on agreeing to the left the repeat is extended, and it
    is maximal where they differ.  Every occurrence is returned, or, if
    ``covering``, only those not inside a longer repeat.
    """
    order = sorted(range(len(contexts)), key=lambda i: contexts[i][1])
    back = [before[::-1] for before, _ in contexts]
    place = [0] * len(back)
    for k, i in enumerate(sorted(range(len(back)), key=back.__getitem__)):
        place[i] = k
    shared = [0] + [_common(contexts[a][1], contexts[b][1]) for a, b in zip(order, order[1:])]
    found, widest = set(), [-1] * len(back)
    # Inner intervals, which share more from the anchor on, come first.
    for after, first, last in _intervals(shared):
        need = length - after
        group = sorted((i for i in order[first:last + 1] if len(back[i]) >= need), key=place.__getitem__)
        for a, b in zip(group, group[1:]):
            before = _common(back[a], back[b])
            for i in (a, b) if before >= need else ():
                if not covering or before > widest[i]:
                    widest[i] = before
                    found.add((i, before, after))
    return sorted(found)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, twin, at, after, gram, context)``: the anchors of every document, up to ``length`` bytes
    that follow from there on, and hashes of the anchor and of the text around it."""
    fields = [("at", pa.int32()), ("after", pa.int32()), ("gram", pa.int64()), ("context", pa.int64())]

    @F.arrow_udf("array<struct<at:int,after:int,gram:long,context:long>>")
    def find(texts: pa.Array) -> pa.Array:
        at, after, grams, contexts, ends = [], [], [], [], [0]
        digest = xxhash.xxh3_64_intdigest
        for text in texts:
            data = text.as_buffer().to_pybytes()
            places = anchor_positions(data, length)
            at.append(places)
            after.append(np.minimum(len(data) - places, length))
            for p in places.tolist():
                low = max(0, p + ANCHOR - length)
                grams.append(digest(data[p:p + ANCHOR]))
                contexts.append(digest(data[low:p + length], p - low))
            ends.append(len(grams))
        columns = [pa.array(np.concatenate(x or [np.zeros(0)]).astype(np.int32)) for x in (at, after)]
        columns += [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (grams, contexts)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=[
            pa.field(*f) for f in fields]))

    return docs.select("doc_id", "twin", F.explode(find("text")).alias("a")).select("doc_id", "twin", "a.*")


def _documents(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("twin"), text.alias("text"))


def repeated_passages(docs: DataFrame, length: int = LENGTH, covering: bool = False) -> DataFrame:
    """``(doc_id, twin, start, size, repeat)``: every occurrence of the repeated passages of ``docs``.

    Together they cover exactly the bytes inside strings of ``length`` bytes
    that start at two or more places.  Passages of equal text around the same
    anchor share their ``repeat``; ``covering`` leaves out occurrences inside
    longer ones.  ``twin`` is a hash of the text and tells
    documents with the same ``doc_id`` apart.

    Anchors whose whole surroundings recur are repeats as they stand, so
    thousands of copies are settled by counting.  Only where one anchor has
    different surroundings is one example of each compared with the others,
    in groups of at most 2 * ``GROUP_SIZE``.
    """
    texts = _documents(docs)
    found = staged(_anchors(texts, length), "anchors")
    grams = (found.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("a"),
                                       F.max("context").alias("b"))
             .filter("n > 1").select("gram", (F.col("a") < F.col("b")).alias("mixed")))
    shared = staged(found.join(grams, "gram"), "shared-anchors")
    discard(found)
    kinds = (shared.groupBy("gram", "context", "mixed")
             .agg(F.count(F.lit(1)).alias("n"), F.min("after").alias("after"),
                  F.min(F.struct("doc_id", "twin", "at")).alias("example")))
    kinds = staged(kinds, "surroundings")

    wanted = (kinds.filter("mixed").select("example.*", "gram", "context")
              .groupBy("doc_id", "twin").agg(F.collect_list(F.struct("at", "gram", "context")).alias("w")))
    wanted = wanted.select(F.col("doc_id").alias("_doc"), F.col("twin").alias("_twin"), "w")
    joined = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("twin") == F.col("_twin")))
    low = lambda a: F.greatest(a["at"] + ANCHOR - length, F.lit(0))
    cut = F.transform("w", lambda a: F.struct(
        a["gram"].alias("gram"), a["context"].alias("context"),
        F.substring("body", low(a) + 1, a["at"] - low(a)).alias("before"),
        F.substring("body", a["at"] + 1, F.lit(length)).alias("after")))
    examples = staged(joined.withColumn("body", F.col("text").cast("binary")).select(F.explode(cut).alias("c"))
                      .select("c.gram", F.struct("c.context", "c.before", "c.after").alias("c")).distinct(), "examples")

    kind = pa.list_(pa.struct([("context", pa.int64()), ("before", pa.int32()), ("after", pa.int32()),
                               ("repeat", pa.int64())]))

    @F.arrow_udf("array<struct<context:long,before:int,after:int,repeat:long>>")
    def compare(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            members = group.as_py()
            texts = [(m["before"], m["after"]) for m in members]
            out.append([{"context": members[i]["context"], "before": b, "after": a, "repeat": xxhash.xxh3_64_intdigest(
                texts[i][0][len(texts[i][0]) - b:] + texts[i][1][:a]) - (1 << 63)}
                for i, b, a in maximal_repeats(texts, length, covering)])
        return pa.array(out, kind)

    compared = (cells(examples, ["gram"], "c", GROUP_SIZE)
                .select("gram", F.explode(compare("members")).alias("r")).select("gram", "r.*").distinct())
    whole = kinds.filter("n > 1").select(
        "gram", "context", F.lit(length - ANCHOR).alias("before"), "after", F.col("context").alias("repeat"))
    ranges = compared.select("gram", "context", "before", "after", "repeat").unionByName(whole)
    start = F.greatest(F.col("at") - F.col("before"), F.lit(0))
    return (shared.drop("after").join(ranges, ["gram", "context"])
            .select("doc_id", "twin", start.alias("start"), (F.col("at") + F.col("after") - start).alias("size"), "repeat"))


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` what is left after removing all repeated passages.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``; sizes
    are in bytes of UTF-8 and ``kept`` is binary, as a cut may split a
    character.  A null text counts as empty.  Of repeated rows each is a
    document, so both lose the text they share.
    """
    spans = (repeated_passages(docs, length, covering=True).groupBy(F.col("doc_id").alias("_doc"), F.col("twin").alias("_twin"))
             .agg(F.collect_set(F.struct("start", "size")).alias("spans")))
    joined = _documents(docs).join(
        spans, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("twin") == F.col("_twin")), "left")
    fields = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
              ("kept_sha256", pa.string()), ("kept", pa.binary())]

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            data, kept, end, runs = text.as_buffer().to_pybytes(), [], 0, 0
            for start, size in sorted((s["start"], s["size"]) for s in found.as_py() or ()):
                if start > end or not runs:
                    kept.append(data[end:start])
                    runs += 1
                end = max(end, start + size)
            rest = b"".join([*kept, data[end:]])
            out.append({"n_bytes": len(data), "n_removed": len(data) - len(rest), "n_spans": runs,
                        "kept_sha256": hashlib.sha256(rest).hexdigest(), "kept": rest})
        return pa.array(out, pa.struct(fields))

    return joined.select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses to passages of 200 bytes that occur elsewhere."""
    return cut_repeats(read(spark, base_dir, "documents")).drop("kept")

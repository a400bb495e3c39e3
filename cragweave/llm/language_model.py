"""Score texts by how well a word model, learned from the corpus, foretells them.

The model is a hashed maximum-entropy model.  The previous word and the one
before it, skipping one, each select a row of weights in a table of fixed
size.  A word's probability is that of its class times that within the class,
so each step weighs a few dozen choices, not the whole vocabulary.  The most
frequent words have a place of their own.  All others, however many, are dealt
into groups by a checksum: context foretells the group in the same way, and
counts tell its words apart.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cragweave.llm.common import discard, read, staged

FOLDS, HELD_FOLD = 7, 2
CLASSES = MEMBERS = 32
GROUPS = FIRST_GROUP = CLASSES * MEMBERS
ROW_BITS = 14
ROUNDS = 6
RATE, CAUTION = 0.7, 3.0
FREQUENT_WORDS = 1 << 18
COUNTED_AT_ONCE = 300_000
LEARNED_AT_ONCE = 1 << 20
POSITIONS, ROWS_AT_ONCE = 1 << 14, 64
LONG_WORD = 40
END = b""
NOT_A_WORD = -1e9
UNIT = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees: one in seven, by checksum of the id; never one without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_FOLD, F.lit(False))


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _key(word: bytes) -> bytes:
    """What stands for a word in tables: itself, or a 128-bit digest of a long one."""
    return word if len(word) <= LONG_WORD else b"\0" + xxhash.xxh3_128_digest(word)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n_all, n)``: how often each token occurs in ``docs (text, held_out)``, and how often outside held-out ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()

        def flushed() -> pa.RecordBatch:
            out = [(_key(w), n, 0 if held else n) for held in (0, 1) for w, n in found[held].items()]
            found[0].clear()
            found[1].clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=["word", "n_all", "n"])

        kinds = pa.binary(), pa.int64(), pa.int64()
        for b in batches:
            for text, held in zip(b.column(0), b.column(1)):
                found[held.as_py()].update(tokens(text.as_py()))
                if len(found[0]) + len(found[1]) > COUNTED_AT_ONCE:
                    yield flushed()
        if found[0] or found[1]:
            yield flushed()

    return (docs.select("text", "held_out").mapInArrow(run, "word binary, n_all long, n long")
            .groupBy("word").agg(F.sum("n_all").alias("n_all"), F.sum("n").alias("n")))


class Vocabulary(NamedTuple):
    """Frequent words with their training counts; the first of them have an id in the model, from 1 on.

    The id of any other word is that of its group.  ``groups`` says what the
    words of each come to: their occurrences, their number, and one for the unknown.
    """

    words: list[bytes]
    counts: np.ndarray
    n_model: int
    total: int
    distinct: int
    groups: np.ndarray = np.ones(GROUPS, np.int64)


def _group(word: bytes) -> int:
    return zlib.crc32(word) % GROUPS


def vocabulary(counts: DataFrame, most: int = FREQUENT_WORDS) -> Vocabulary:
    """The most frequent words of ``counts``, at most ``most``; any other word makes up less than one in ``most`` of all tokens.

    Words are taken by levels of frequency, a few hundred in all, so that no task ranks the whole vocabulary.
    """
    groups, total, distinct = np.ones(GROUPS, np.int64), 0, 0
    for r in counts.groupBy((F.crc32("word") % GROUPS).alias("at")).agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("words")).collect():
        groups[r["at"]] += r["n"] + r["words"]
        total, distinct = total + r["n"], distinct + r["words"]
    level = F.floor(F.log2("n_all") * 16)
    lowest, taken = None, 0
    for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("level")).collect():
        taken += r["n"]
        if taken > most:
            break
        lowest = r["level"]
    top = counts.filter(level >= F.lit(lowest)).orderBy(F.desc("n"), "word").toArrow()
    n = top["n"].to_numpy()
    n_model = min(int((n > 0).sum()), CLASSES * MEMBERS - 1)
    words = top["word"].to_pylist()
    np.subtract.at(groups, np.array([_group(w) for w in words[:n_model]], int), n[:n_model] + 1)
    return Vocabulary(words, n, n_model, total, distinct, groups)


def encoded(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """Per row of ``docs (doc_id, text, held_out)`` the model's ids of its tokens,
    two bytes each, and what its frequent words come to; ``rest`` lists the others, and ``times`` their numbers.

    ``known`` counts tokens seen in training, ``logs`` adds up log10(count + 1),
    ``other_logs`` the same over words of the groups, less log10 of what their group comes to.
    """
    sent = docs.sparkSession.sparkContext.broadcast(words)
    fields = ("n_tokens long, known long, logs double, other_logs double, ids binary, "
              "rest array<binary>, times array<long>")
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("held_out", docs.schema["held_out"].dataType),
                         *StructType.fromDDL(fields)])
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(),
             pa.list_(pa.binary()), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = sent.value
        place = {w: i for i, w in enumerate(vocab.words)}
        # The last entry is for words that are not in the list.
        logs = np.append(np.log10(vocab.counts + 1.0), 0)
        known = np.append(vocab.counts > 0, False)
        ids = np.zeros(len(logs), np.uint16)
        ids[:vocab.n_model] = np.arange(1, vocab.n_model + 1)
        ids[vocab.n_model:-1] = [FIRST_GROUP + _group(w) for w in vocab.words[vocab.n_model:]]
        sizes = np.log10(vocab.groups)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, rows = whole.slice(start, ROWS_AT_ONCE), []
                for text in batch.column(2):
                    found = tokens(text.as_py())
                    at = np.array([place.get(w, -1) for w in found])
                    missing = np.flatnonzero(at < 0)
                    if any(len(found[i]) > LONG_WORD for i in missing.tolist()):
                        found = list(map(_key, found))
                        at = np.array([place.get(w, -1) for w in found])
                        missing = np.flatnonzero(at < 0)
                    others = [found[i] for i in missing.tolist()]
                    rest, coded, log = Counter(others), ids[at], logs[at]
                    coded[missing] = [FIRST_GROUP + _group(w) for w in others]
                    grouped = coded >= FIRST_GROUP
                    rows.append((len(at), int(known[at].sum()), log.sum(), (log[grouped] - sizes[coded[grouped] - FIRST_GROUP]).sum(),
                                 coded.tobytes(), list(rest), list(rest.values())))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                                  *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))], names=schema.names)

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, schema)


class Model(NamedTuple):
    """Weights of classes and of members within a class, a row per hashed
    context; ``bias``: log shares of the classes, and of the members of each."""

    classes: np.ndarray
    members: np.ndarray
    bias: tuple[np.ndarray, np.ndarray]

    @staticmethod
    def of(words: Vocabulary) -> Model:
        """Without context: shares as counted, with one added per word."""
        n = np.full(CLASSES * MEMBERS, 0.0)
        n[0] = words.total - words.counts[:words.n_model].sum() + 1
        n[1:words.n_model + 1] = words.counts[:words.n_model] + 1
        return Model.shares(n)

    @staticmethod
    def shares(n: np.ndarray) -> Model:
        """Without context, for choices that come up ``n`` times."""
        n = n.reshape(CLASSES, MEMBERS)
        with np.errstate(divide="ignore", invalid="ignore"):
            classes, members = np.log(n.sum(1) / n.sum()), np.log(n / n.sum(1, keepdims=True))
        bias = tuple(np.nan_to_num(b, nan=NOT_A_WORD, neginf=NOT_A_WORD).astype(np.float32) for b in (classes, members))
        return Model(np.zeros((1 << ROW_BITS, CLASSES), np.float32), np.zeros((1 << ROW_BITS, MEMBERS), np.float32), bias)

    def odds(self) -> Model:
        """The exponentials of all weights: a probability is then a plain product, before it is scaled."""
        return Model(np.exp(self.classes), np.exp(self.members), tuple(map(np.exp, self.bias)))

    def steps(self, contexts: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For the classes and then the members: ``(rows, probabilities, choices)`` at each position; for a model of odds."""
        group, member = np.divmod(ids.astype(np.int64), MEMBERS)
        within = (contexts ^ (group + 1).astype(np.uint64)) * MIX
        within ^= within >> np.uint64(29)
        for table, bias, hashes, choice in ((self.classes, self.bias[0], contexts, group),
                                            (self.members, self.bias[1][group], within, member)):
            rows = (hashes * MIX >> np.uint64(64 - ROW_BITS)).astype(np.uint16)
            p = np.take(table, rows[0], axis=0)
            p *= np.take(table, rows[1], axis=0)
            p *= bias
            p /= np.einsum("ij->i", p)[:, None]
            yield rows, p, choice


def _choices(models: list[Model], contexts: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, tuple]]:
    """The steps of the first model at all positions, where all groups share the id 0,
    then those of the second, which tells groups apart, at the positions of their words."""
    grouped = ids >= FIRST_GROUP
    for step in models[0].steps(contexts, np.where(grouped, 0, ids)):
        yield np.arange(len(ids)), step
    if grouped.any():
        for step in models[1].steps(contexts[:, grouped], ids[grouped] - FIRST_GROUP):
            yield np.flatnonzero(grouped), step


def _positions(ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some documents: their two contexts, their ids, and where each document starts."""
    parts = ids.to_pylist()
    starts = np.cumsum([0, *(len(p) // 2 for p in parts)])[:-1]
    found = np.frombuffer(b"".join(parts), np.uint16)
    back = np.concatenate(([0, 0], found)).astype(np.uint64) + np.uint64(2)
    one, two = back[1:-1].copy(), back[:-2].copy()
    one[starts] = two[starts] = 1
    two[starts[np.diff(starts, append=len(found)) > 1] + 1] = 1
    return np.stack([one, two << np.uint64(20)]), found, starts


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, tuple]]:
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            yield batch, _positions(batch.column(column))


def gradient(texts: DataFrame, models: list[Model]) -> tuple[np.ndarray, np.ndarray]:
    """``(slopes, uses)``: how the weights should change for the tokens of ``texts (ids)``, and how often each row was used.

    The rows of the class table come first, those of the first model before the second's.  Every task adds up its own
    tokens and sends each row once, in whole units, so that the sums do not
    depend on the order in which tasks end.
    """
    width = max(CLASSES, MEMBERS)
    names = ["row", "uses", *(f"g{i}" for i in range(width))]
    sent, n_rows = texts.sparkSession.sparkContext.broadcast([m.odds() for m in models]), 2 * len(models) << ROW_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slopes, uses = np.zeros((n_rows, width)), np.zeros(n_rows, np.int64)
        for _, (contexts, ids, _) in _slices(batches, 0):
            for i in range(0, len(ids), POSITIONS):
                part = ids[i:i + POSITIONS]
                for k, (_, (rows, p, choice)) in enumerate(_choices(sent.value, contexts[:, i:i + POSITIONS], part)):
                    p[np.arange(len(p)), choice] -= 1
                    order = np.argsort(rows.ravel(), kind="stable")
                    row = rows.ravel()[order].astype(np.int64) + (k << ROW_BITS)
                    first = np.flatnonzero(np.diff(row, prepend=-1))
                    slopes[row[first], :p.shape[1]] += np.add.reduceat(p[order % len(p)], first, axis=0)
                    uses[row[first]] += np.diff(first, append=len(row))
        row = np.flatnonzero(uses)
        units = np.rint(slopes[row] * UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(uses[row]), *map(pa.array, units.T.copy())], names=names)

    sums = staged(texts.select("ids").mapInArrow(run, "row int, " + ", ".join(f"{n} long" for n in names[1:]))
                  .groupBy("row").agg(*[F.sum(n).alias(n) for n in names[1:]]), "gradient")
    table = sums.toArrow()
    discard(sums)
    sent.destroy()
    slopes, uses = np.zeros((n_rows, width)), np.zeros(n_rows)
    at = table["row"].to_numpy()
    uses[at] = table["uses"].to_numpy()
    for i in range(width):
        slopes[at, i] = table[f"g{i}"].to_numpy() / UNIT
    return slopes, uses


def train(texts: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> list[Model]:
    """Learn from every token of ``texts (row, ids)``, a part of the rows each round: a model of the words, and one of the groups.

    A weight moves along its slope, measured against how often its row was
    used and its word is common, so by ``RATE`` at most.
    """
    models = [Model.of(words), Model.shares(words.groups.astype(float))]
    # A round reads a part of the rows, so it needs as many fewer tasks.  Each sends one set of sums, which a few tokens are not worth.
    tasks = max(texts.rdd.getNumPartitions() // rounds, texts.sparkSession.sparkContext.defaultParallelism)
    tasks = min(tasks, words.total // (rounds * LEARNED_AT_ONCE) + 1)
    for k in range(rounds):
        sums = gradient(texts.filter(F.pmod(F.xxhash64("row"), F.lit(rounds)) == k).coalesce(tasks), models)
        for j, (model, *of_model) in enumerate(zip(models, *(np.split(x, len(models)) for x in sums))):
            shares, tables = (np.exp(model.bias[0]), np.exp(model.bias[0]) @ np.exp(model.bias[1])), []
            for table, share, g, n in zip(model[:2], shares, *(np.split(x, 2) for x in of_model)):
                g = g[:, :table.shape[1]]
                tables.append((table - RATE * g / (n[:, None] * share + np.abs(g) + CAUTION)).astype(np.float32))
            models[j] = Model(*tables, model.bias)
    return models


def log_probabilities(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row of ``docs``.

    ``score`` is the log10 probability of the whole text under the model,
    ``base_score`` that under plain word counts with one added; both learn
    from the documents that are not held out.  A text ends with an end token,
    so that null and empty texts have one token.  Repeated rows are scored
    each, and count as often in training.
    """
    marked = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    counts = staged(word_counts(marked), "word-counts")
    words = vocabulary(counts)
    texts = staged(encoded(marked, words).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    models = train(texts.filter("not held_out"), words, rounds)
    sent = docs.sparkSession.sparkContext.broadcast([m.odds() for m in models])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (contexts, ids, starts) in _slices(batches, 1):
            logs = np.zeros(len(ids))
            for i in range(0, len(ids), POSITIONS):
                part = ids[i:i + POSITIONS]
                for at, (_, p, choice) in _choices(sent.value, contexts[:, i:i + POSITIONS], part):
                    logs[i + at] += np.log10(np.maximum(p[np.arange(len(p)), choice], 1e-30))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.add.reduceat(logs, starts))], names=["row", "model"])

    scored = texts.select("row", "ids").mapInArrow(run, "row long, model double")
    # Rare words are joined; none of them is a hot key.
    rare = (texts.select("row", F.explode(F.arrays_zip(F.col("rest").alias("word"), F.col("times").alias("times"))).alias("r"))
            .select("row", "r.*").join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_logs"),
                                F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more_known")))
    more = F.coalesce("more_logs", F.lit(0.0))
    size = float(np.log10(words.total + words.distinct + 1))
    return (texts.drop("ids", "rest", "times").join(scored, "row").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).cast("long").alias("n_known"),
                    F.lit(words.total).cast("long").alias("train_tokens"),
                    (F.col("logs") + more - F.col("n_tokens") * size).alias("base_score"),
                    (F.col("model") + F.col("other_logs") + more).alias("score")))


def document_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log probability of every document."""
    return log_probabilities(read(spark, base_dir, "documents"))

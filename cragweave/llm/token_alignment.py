"""Align the tokens that two tokenizers make of the same text.

Where tokens of both end at the same byte, the text falls into groups that
hold the same bytes in either vocabulary.  Tokens whose bytes overlap are
linked; how many documents link two ids tells which ids stand for each other.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from cragweave.llm.common import read, staged
from cragweave.llm.token_counts import PIECES, UNSURE

CACHED_STRETCHES = 150_000
CACHED_LETTERS = 40
FREQUENT_PAIRS = 1 << 18
ROWS_AT_ONCE = 256
SPACE, LEAD = "▁", "a"
# A text breaks after a visible character and before a space or line feed.
# Other white space, such as a carriage return, can share a token with what precedes it.
STRETCHES = regex.compile(r"\s*+\S++(?:[^\S \n]\s*+\S*+)*+|\s+")
INTO_SPACE = regex.compile(rb"[^\s][ \n]")


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes
    stand for themselves, the others for the letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def ranked(tokenizer: Tokenizer, token_bytes: list[bytes]) -> Encoding | None:
    """The same vocabulary for a faster encoder that merges by rank; None if
    the ids do not follow the order of the merges."""
    model = json.loads(tokenizer.to_str())["model"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [model["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
        return None
    ranks = {token_bytes[i]: i for i in range(256 + len(merged))}
    return Encoding("ranked", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})


class Stretch(NamedTuple):
    """What a piece of text comes to; a link is A's id times 2**32 plus B's."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: list[int]


class Aligner:
    """Cuts texts into groups of tokens; A is the byte-level vocabulary, B the one of pieces.

    No token of A reaches from a visible character into white space.  If no
    piece of B reaches into a space or line feed, which is checked, a word
    with the white space before it has the same tokens in any text.  Each such
    stretch is aligned once and remembered; new ones are aligned together.
    """

    def __init__(self, definition: str, pieces: bytes):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.library.no_truncation()
        self.library.no_padding()
        self.model = SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        names = (self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size()))
        self.bytes_a = [bytes(letters.get(c, 63) for c in name) for name in names]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        self.sizes_a, self.sizes_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.fast = ranked(self.library, self.bytes_a)
        self.apart = not any(INTO_SPACE.search(piece) for piece in self.bytes_b)
        self.lead = self.model.encode(LEAD)
        self.known: dict[str, Stretch] = {}

    def ids_a(self, text: str) -> list[int]:
        if self.fast is None or UNSURE.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def _aligned(self, stretches: list[str]) -> list[Stretch | None]:
        """The stretches, aligned as one text; None for those that either side cannot give back."""
        raws = [x.encode("utf-8", "surrogatepass") for x in stretches]
        text, raw = "".join(stretches), b"".join(raws)
        # The model puts a space before every text; behind a visible letter it makes no difference.
        a, b = self.ids_a(text), self.model.encode(LEAD + text, num_threads=1)[len(self.lead):]
        if b"".join(map(self.bytes_a.__getitem__, a)) != raw or b"".join(map(self.bytes_b.__getitem__, b)) != raw:
            return [None] if len(stretches) == 1 else [self._aligned([x])[0] for x in stretches]
        ends_a, ends_b = list(accumulate(map(self.sizes_a.__getitem__, a))), list(accumulate(map(self.sizes_b.__getitem__, b)))
        upto_a, upto_b = dict(zip(ends_a, range(1, len(a) + 1))), dict(zip(ends_b, range(1, len(b) + 1)))
        common = iter(sorted(upto_a.keys() & upto_b.keys()))
        out, i, j = [], 0, 0
        for stop in accumulate(map(len, raws)):
            groups, links, from_a, from_b = [], [], i, j
            for end in common:
                k, m = upto_a[end], upto_b[end]
                if k - i == 1 == m - j:
                    groups.append(f"{a[i]}|{b[j]}")
                    links.append(a[i] << 32 | b[j])
                    i, j = k, m
                else:
                    groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
                    while i < k:
                        links.append(a[i] << 32 | b[j])
                        over, under = ends_a[i] <= ends_b[j], ends_b[j] <= ends_a[i]
                        i, j = i + over, j + under
                if end == stop:
                    break
            out.append(Stretch(i - from_a, j - from_b, len(groups), ";".join(groups), links))
        return out

    def align(self, text: str | None) -> tuple[int, int, int, str, dict[int, int]]:
        """``(tokens of A, tokens of B, number of groups, groups, links)`` of a whole
        text; nothing for one that either side cannot give back."""
        nothing = 0, 0, 0, "", {}
        if not text:
            return nothing
        text = " " + text
        cut = STRETCHES.findall(text) if self.apart and not UNSURE.search(text) else [text]
        if len(self.known) > CACHED_STRETCHES:
            self.known.clear()
        times = Counter(cut)
        new = [x for x in times if x not in self.known]
        # White space at the end of a text belongs to no word.
        last = [new.pop()] if new and new[-1][-1].isspace() else []
        found = dict(zip(new + last, (self._aligned(new) if new else []) + (self._aligned(last) if last else [])))
        if None in found.values():
            return nothing
        self.known.update((x, f) for x, f in found.items() if len(x) <= CACHED_LETTERS)
        found = {x: found.get(x) or self.known[x] for x in times}
        links: dict[int, int] = {}
        n_a = n_b = n_groups = 0
        for x, n in times.items():
            a, b, groups, _, pairs = found[x]
            n_a, n_b, n_groups = n_a + n * a, n_b + n * b, n_groups + n * groups
            for pair in pairs:
                links[pair] = links.get(pair, 0) + n
        return n_a, n_b, n_groups, ";".join([found[x].groups for x in cut]), links


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times)`` per row of ``docs``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of both vocabularies in order.
    ``pairs`` has each two linked ids once, as A's times 2**32 plus B's, and
    ``times`` how often they are linked.  The text has a space put in front,
    as the vocabulary of pieces does.  Special strings are plain text.  Null
    and empty texts, and those that either vocabulary changes, have no tokens.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        sent = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    counts = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(counts)])
    types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*sent.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, rows = whole.slice(at, ROWS_AT_ONCE), []
                for text in batch.column(1):
                    *counts, groups, links = aligner.align(text.as_py())
                    rows.append((*counts, sum(links.values()), groups, list(links), list(links.values())))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_documents(aligned: DataFrame) -> DataFrame:
    """``(pair, n)``: in how many rows of ``aligned`` each two ids are linked."""
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))


def with_pair_counts(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned (row, pairs, times, ...)`` with ``n_best`` and ``count_sum`` in place of the pairs.

    Each link counts as many documents as hold its two ids linked:
    ``count_sum`` adds these counts up, and ``n_best`` is the number of links
    whose count is the highest of their A id.  Pairs that make up more than
    one in ``frequent`` of all are at most that many; they are sent to the
    executors.  Only the rare others are joined, none of which is a hot key.
    """
    counts = staged(pair_documents(aligned), "linked-pairs")
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * frequent > total
    top = counts.filter(often).orderBy("pair").toArrow()
    # One row per id of A's vocabulary.
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(1 + max(highest["a"].to_pylist(), default=0), np.int64)
    best[highest["a"].to_numpy()] = highest["n"].to_numpy()
    sent = aligned.sparkSession.sparkContext.broadcast((top["pair"].to_numpy(), top["n"].to_numpy(), best))
    rest_type = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))

    @F.arrow_udf("struct<n_best:long,count_sum:long,rest:array<struct<pair:long,times:long>>>")
    def counted(pairs: pa.Array, times: pa.Array) -> pa.Array:
        keys, n, best = sent.value
        row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
        pair, weight = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        at = np.searchsorted(keys, pair)
        found = np.append(keys, -1)[at] == pair
        count = np.where(found, np.append(n, 0)[at], 0)
        sums = np.zeros((2, len(pairs)), np.int64)
        np.add.at(sums[0], row, weight * (found & (count == best[pair >> 32])))
        np.add.at(sums[1], row, weight * count)
        ends = np.append(0, np.cumsum(np.bincount(row[~found], minlength=len(pairs))))
        rest = pa.StructArray.from_arrays([pa.array(pair[~found]), pa.array(weight[~found])], ["pair", "times"])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest).cast(rest_type)
        return pa.StructArray.from_arrays([pa.array(sums[0]), pa.array(sums[1]), lists], ["n_best", "count_sum", "rest"])

    summed = staged(aligned.withColumn("c", counted("pairs", "times")).drop("pairs", "times")
                    .select("*", "c.*").drop("c"), "counted-pairs")
    leaders = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("top"))
    rare = counts.filter(~often).join(leaders, F.shiftright("pair", 32) == F.col("a"))
    rest = (summed.select("row", F.explode("rest").alias("r")).select("row", "r.*").join(rare, "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    added = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).cast("long").alias(a)
    kept = [c for c in summed.columns if c not in ("n_best", "count_sum", "rest", "row")]
    return summed.join(rest, "row", "left").select(*kept, added("n_best", "more_best"), added("count_sum", "more_sum"))


def document_token_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document; ``TOKENIZER_DIR`` names their folder by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = aligned_tokens(read(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rows = staged(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs", "times")
                  .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    return with_pair_counts(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""Token counts per document, merging only what is not a token by itself."""

from __future__ import annotations

import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cragweave.llm.common import read

MAX_TOKENS = 1024
CACHED_PIECES = 500_000

# The split rule of byte-level BPE vocabularies: contractions, words, numbers,
# other marks, and white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Outside these blocks, letters of newer Unicode versions can be split
# differently by the tokenizer library; it then gets the whole text.
UNSURE = regex.compile(r"[^\u0000-ԯḀ-῿‐- ₠-₿℀-⅏←-⏿"
                       r"─-➿　-ヿ一-鿯가-힣＀-￯\U0001F300-\U0001F64F]")


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings proven to encode, alone, as exactly one token."""
    ids = range(tokenizer.get_vocab_size())
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if "�" not in t]
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, found) if t and len(e.ids) == 1]


class TokenCounter(dict):
    """Tokens per pre-token: 1 for whole tokens; others are merged once and remembered."""

    def __init__(self, definition: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = dict.fromkeys(whole, 1)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.update(self.whole)

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.whole) + CACHED_PIECES:
            self.clear()
            self.update(self.whole)
        n = self[piece] = self.merged(piece)
        return n

    def count(self, text: str) -> int:
        if UNSURE.search(text) or any(s in text for s in self.special):
            return self.merged(text)
        return sum(map(self.__getitem__, PIECES.findall(text)))


def count_tokens(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` per row of ``docs``.

    Counts equal those of the tokenizer library for ``tokenizer_file`` (a
    byte-level BPE definition in JSON), without begin, end or padding tokens;
    special strings inside a text count as the library counts them.  A null
    text counts as empty; repeated rows are counted each.  The definition and
    the whole tokens, bounded by the vocabulary, are sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    sent = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))
    counters: list[TokenCounter] = []

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(TokenCounter(*sent.value))
        return pa.array([counters[0].count(t.as_py() or "") for t in texts], pa.int64())

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; ``TOKENIZER_DIR`` names the folder of vocabularies by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))

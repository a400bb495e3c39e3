"""Text features of documents: terms with counts, then with weights.

A document's terms stay together in its row, ``(doc, terms)``, from counting to
weighting, so that no step groups, sorts or shuffles a row per term.  The
operators also take long tables, ``(doc, term, value)``, which they gather first.
Per-term statistics are partial aggregations: each task counts its own
documents before the small per-term shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.window import Window

from cragweave.functions.text import drop_words, tokens
from cragweave.operators.joins import bounded_broadcast
from cragweave.sources.sinks import stored

DOCUMENTS_AT_ONCE = 2048


def document_terms(docs: DataFrame, text_col: str = "description", key: str = "href",
                   stop_words: list[str] | None = None) -> DataFrame:
    """``(key, terms)``: unigrams and bigrams of each document, as ``(term, n)`` with their counts.

    Stop words are removed before bigrams are formed.  ``docs`` has one row
    per ``key`` (as deduplicated records have), so each row's terms are counted
    within its batch, in order of their text, and nothing is shuffled or spilled.
    """
    rows = docs.select(key, drop_words(tokens(text_col), stop_words or []).alias("terms"))
    schema = StructType([rows.schema[key], *StructType.fromDDL("terms array<struct<term:string,n:bigint>>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(start, DOCUMENTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([batch.column(0), _counted(batch.column(1))], names=[key, "terms"])

    return rows.mapInArrow(run, schema)


def _counted(texts: pa.ListArray) -> pa.ListArray:
    """Each text's words and pairs of consecutive words with their counts, ``(term, n)``, in order of the terms.

    A space sorts before every character of a word, so terms are in order of
    their first word, then of their second, a single word coming first.
    """
    doc = pc.list_parent_indices(texts).to_numpy()
    held = texts.flatten().dictionary_encode()
    order = pc.sort_indices(held.dictionary)
    words, place = held.dictionary.take(order), np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    word = place[held.indices.to_numpy()]
    paired = np.flatnonzero(doc[1:] == doc[:-1])
    width = len(words) + 1
    codes, at = np.unique(np.concatenate([word * width, word[paired] * width + word[paired + 1] + 1]), return_inverse=True)
    # one number per text and term: its text, then the place of its term
    found, n = np.unique(np.concatenate([doc, doc[paired]]).astype(np.int64) * len(codes) + at, return_counts=True)
    first, second = np.divmod(codes, width)
    single = words.take(pa.array(first))
    pair = pc.binary_join_element_wise(single, words.take(pa.array(second - 1, mask=second == 0)), " ")
    of, term = np.divmod(found, max(1, len(codes)))
    pairs = pa.StructArray.from_arrays([pc.coalesce(pair, single).take(pa.array(term)), pa.array(n, pa.int64())], names=["term", "n"])
    return pa.ListArray.from_arrays(pa.array(_ends(of, len(texts)), pa.int32()), pairs, mask=texts.is_null())


def term_counts(docs: DataFrame, text_col: str = "description", key: str = "href",
                stop_words: list[str] | None = None) -> DataFrame:
    """``(key, term, n)``: the terms of ``document_terms``, a row each."""
    return by_term(document_terms(docs, text_col, key, stop_words), key)


def by_term(table: DataFrame, key: str = "href") -> DataFrame:
    """The long form of ``table``: a row per document and term."""
    return table.select(key, _rows_of("terms")) if "terms" in table.columns else table


def _rows_of(terms: str) -> Column:
    """A row per element.  For a plain column Spark would first filter on its
    size, and so evaluate what the column is computed from again for every element."""
    return F.inline(F.transform(terms, lambda t: t))


def by_document(table: DataFrame, value: str, key: str = "href") -> DataFrame:
    """``(key, terms)``: a row per document, with its ``(term, value)`` pairs."""
    if "terms" in table.columns:
        return table
    return table.groupBy(key).agg(F.collect_list(F.struct("term", value)).alias("terms"))


def numbered(table: DataFrame, known: pa.Array, value: str, key: str = "href") -> DataFrame:
    """``(key, i, value)``: arrays with the places in ``known`` of each document's terms, and their values.

    Terms that are not in ``known``, a bounded list that every task gets, are left out.
    """
    rows = by_document(table, value, key)
    kind = next(f.dataType for f in rows.schema["terms"].dataType.elementType if f.name == value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column(1).flatten()
            at, doc = pc.index_in(pairs.field("term"), known), pc.list_parent_indices(batch.column(1))
            kept = pc.is_valid(at)
            ends = pa.array(_ends(doc.filter(kept).to_numpy(), batch.num_rows), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, x.filter(kept)) for x in (at, pairs.field(value))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=[key, "i", value])

    schema = StructType([rows.schema[key], *StructType.fromDDL(f"i array<int>, {value} array<{kind.simpleString()}>")])
    return rows.select(key, "terms").mapInArrow(run, schema)


def _ends(doc: np.ndarray, n: int) -> np.ndarray:
    """List offsets of ``n`` documents whose entries, in order, belong to the documents ``doc``."""
    return np.append(0, np.cumsum(np.bincount(doc, minlength=n)))


def document_frequency(counts: DataFrame) -> DataFrame:
    """``(term, df)``: number of documents holding each term."""
    terms = counts.select(_rows_of("terms")) if "terms" in counts.columns else counts
    return terms.groupBy("term").agg(F.count("*").alias("df"))


def vocabulary_by_share(counts: DataFrame, n_docs: Column, min_df: float = 0.01,
                        max_df: float | None = 0.2) -> DataFrame:
    """``(term_id, term, df)``: terms whose document share lies in the bounds,
    numbered from 0 in code-point order.

    At most ``1 / min_df`` times the mean number of terms per document can
    pass the lower bound, so the numbering window sees a set bounded by the
    parameters rather than by the corpus size.
    """
    share = F.col("df") / n_docs
    keep = share >= F.lit(min_df)
    if max_df is not None:
        keep = keep & (share <= F.lit(max_df))
    kept = document_frequency(counts).filter(keep)
    return kept.select((F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id"),
                       "term", "df")


def tfidf(counts: DataFrame, vocab_terms: DataFrame, n_docs: Column, key: str = "href",
          sublinear: bool = False) -> DataFrame:
    """``(key, term, weight)``: smoothed TF-IDF, L2-normalised per document (see ``document_weights``)."""
    return by_term(document_weights(counts, vocab_terms, n_docs, key, sublinear), key)


def document_weights(counts: DataFrame, vocab_terms: DataFrame, n_docs: Column, key: str = "href",
                     sublinear: bool = False) -> DataFrame:
    """``(key, terms)``: each document's terms with their TF-IDF weights ``(term, weight)``, L2-normalised.

    ``idf = ln((1 + N) / (1 + df)) + 1`` over the vocabulary terms only;
    ``tf`` is the count, or ``1 + ln(count)`` when ``sublinear``.  Terms of
    weight 0 are dropped.  The vocabulary is a fixed list or bounded by its
    document-share limits, so every task gets it.  The counts of its terms are stored as numbers
    before they are weighted: texts are read once, and weights can be read again at little cost.
    """
    known = vocab_terms.select("term").distinct().toArrow()["term"].combine_chunks()
    held = stored(numbered(counts, known, "n", key), "terms")
    df = held.select(F.explode("i").alias("i")).groupBy("i").agg(F.count("*").alias("df"))
    found = df.select("i", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf")).toArrow()
    idf = np.zeros(len(known))
    idf[found["i"].to_numpy()] = found["idf"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = pc.list_parent_indices(batch.column(1)).to_numpy()
            i, n = (batch.column(c).flatten().to_numpy() for c in (1, 2))
            raw = (1.0 + np.log(n) if sublinear else n) * idf[i]
            norm = np.sqrt(np.bincount(doc, raw * raw, batch.num_rows))[doc]
            weight = np.divide(raw, norm, out=np.zeros(len(raw)), where=norm > 0)
            kept = weight > 0
            pairs = pa.StructArray.from_arrays([known.take(pa.array(i[kept])), pa.array(weight[kept])], names=["term", "weight"])
            ends = pa.array(_ends(doc[kept], batch.num_rows), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pairs)], names=[key, "terms"])

    schema = StructType([StructField(key, held.schema[key].dataType), *StructType.fromDDL("terms array<struct<term:string,weight:double>>")])
    return held.mapInArrow(run, schema)


def query_idf(vocab: DataFrame, counts: DataFrame, n_docs: Column) -> DataFrame:
    """``(term_id, term, idf)``: ``ln(N / max(df, 1))`` for every vocabulary row."""
    terms = by_term(counts).select("term")
    df = document_frequency(terms.join(bounded_broadcast(vocab.select("term").distinct()), "term", "left_semi"))
    return (vocab.join(df, "term", "left")
            .select("term_id", "term",
                    F.log(n_docs / F.greatest(F.coalesce(F.col("df"), F.lit(0)), F.lit(1)))
                    .alias("idf")))


def ranked_terms(weights: DataFrame, docs: DataFrame, key: str = "href", top: int | None = 20,
                 sep: str = "  ", ties_descending: bool = True) -> DataFrame:
    """``(key, tokens, keyword)`` for every row of ``docs``.

    ``tokens``: terms by weight descending, ties by term descending (or
    ascending); ``keyword``: the first ``top`` (all when None) joined by
    ``sep`` ('' when none).  A document's list is bounded by the vocabulary
    size.
    """
    if ties_descending:
        ranked = F.sort_array(F.transform("terms", lambda s: F.struct(s["weight"], s["term"].alias("term"))), False)
    else:
        ranked = F.array_sort(
            "terms", lambda a, b: F.when(a["weight"] > b["weight"], -1).when(a["weight"] < b["weight"], 1)
            .when(a["term"] < b["term"], -1).when(a["term"] > b["term"], 1).otherwise(0))
    lists = by_document(weights, "weight", key).select(key, ranked.alias("_wt"))
    toks = F.coalesce(F.transform("_wt", lambda s: s["term"]), F.array().cast("array<string>"))
    chosen = F.col("tokens") if top is None else F.slice("tokens", 1, top)
    return (docs.select(key).join(lists, key, "left")
            .select(key, toks.alias("tokens"))
            .withColumn("keyword", F.array_join(chosen, sep)))


def blend_sparse(weights: DataFrame, parents: DataFrame, own_weight: float = 1.618,
                 key: str = "href") -> DataFrame:
    """``(key, term, weight)``: parent weights plus ``own_weight`` times own
    weights, L2-normalised per row; rows without a parent keep their own
    weights.  ``parents`` holds ``(key, parent_href)`` for every row.

    A row's terms meet its parent's as two lists, so that only rows are
    shuffled and never a row per term."""
    rows = by_document(weights, "weight", key)
    of_parent = rows.select(F.col(key).alias("parent_href"), F.col("terms").alias("_from"))
    both = (parents.filter(F.col("parent_href").isNotNull()).join(of_parent, "parent_href")
            .select(key, "_from").join(rows, key, "full"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, parent = batch.column(1), batch.column(2)
            doc = np.concatenate([pc.list_parent_indices(x).to_numpy() for x in (own, parent)]).astype(np.int64)
            pairs = [x.flatten() for x in (own, parent)]
            held = pa.concat_arrays([x.field("term") for x in pairs]).dictionary_encode()
            given = np.concatenate([pairs[0].field("weight").to_numpy() * own_weight, pairs[1].field("weight").to_numpy()])
            found, at = np.unique(doc * len(held.dictionary) + held.indices.to_numpy(), return_inverse=True)
            of, term = np.divmod(found, max(1, len(held.dictionary)))
            total = np.bincount(at, given, len(found))
            norm = np.sqrt(np.bincount(of, total * total, batch.num_rows))[of]
            kept = (total != 0) & (norm > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of[kept])), held.dictionary.take(pa.array(term[kept])),
                                              pa.array(total[kept] / norm[kept])], names=[key, "term", "weight"])

    schema = StructType([rows.schema[key], *StructType.fromDDL("term string, weight double")])
    return both.select(key, "terms", "_from").mapInArrow(run, schema)


def cooccurrence(weights: DataFrame, key: str = "href") -> DataFrame:
    """``(term_a, term_b, value)``: minus the summed products of weights of
    term pairs (a <= b) over the documents holding both.

    The pairs of one document are bounded by its vocabulary terms, which the
    document-share bounds of the vocabulary keep small; the partial sums
    are combined per pair before the shuffle.
    """
    rows = by_document(weights, "weight", key).select("terms")
    a = rows.select("terms", F.inline("terms").alias("term_a", "_wa"))
    pairs = a.select("term_a", "_wa", F.inline(F.filter("terms", lambda t: t["term"] >= F.col("term_a"))).alias("term_b", "_wb"))
    return pairs.groupBy("term_a", "term_b").agg((-F.sum(F.col("_wa") * F.col("_wb"))).alias("value"))

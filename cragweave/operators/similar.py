"""Rows that resemble each other by what they count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.operators.joins import scoring_grid
from cragweave.sources.tables import materialize


def _cell(top: int, chunk: int = 512):
    """A cogroup function: the most similar other rows of each row within one cell."""
    import numpy as np
    import pandas as pd

    from cragweave.operators.postings import BlockIndex, QueryTerms, best_documents

    def run(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        parts, ids = [], rows["id"].to_numpy(dtype=object)
        index = BlockIndex(rows["kinds"], rows["weights"])
        for s in range(0, len(wanted) if len(rows) else 0, chunk):
            part = wanted.iloc[s:s + chunk]
            own = part["own_id"].to_numpy(dtype=object)
            itself = lambda q, a, b: np.where(own[q][:, None] == ids[a:b], -np.inf, 0.0)
            q, d, score, _ = best_documents(index, QueryTerms(part["own_kinds"], part["own_weights"]), np.ones(len(part)), itself,
                                            np.zeros((len(part), len(index.starts))), top, above=0.0)
            parts.append(pd.DataFrame({"id": own[q], "similar_id": ids[d], "similarity": score}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["id", "similar_id", "similarity"])

    return run


def most_similar(counts: DataFrame, top: int = 10) -> DataFrame:
    """``(id, rank, similar_id, similarity)``: the ``top`` other ids whose counts point the same way.

    ``counts`` holds ``(id, kind, n)`` with ``kind`` an integer, no pair twice.
    Similarity is the cosine of two ids' counts, compared to 9 decimals, ties by ``similar_id``; ids
    that share no kind are never paired.  An inverted index skips
    blocks of ids that cannot be among the best.
    """
    norm = F.sqrt(F.sum(F.col("n") * F.col("n")).over(Window.partitionBy("id")))
    rows = (counts.select("id", "kind", (F.col("n") / norm).alias("w")).groupBy("id")
            .agg(F.collect_list(F.struct("kind", "w")).alias("_k"))
            .select("id", F.transform("_k", lambda k: k["kind"]).alias("kinds"),
                    F.transform("_k", lambda k: k["w"]).alias("weights")))
    rows = materialize(rows)
    wanted = rows.toDF("own_id", "own_kinds", "own_weights")
    best = scoring_grid(rows, "id", wanted, "own_id").applyInPandas(_cell(top), "id string, similar_id string, similarity double")
    order = Window.partitionBy("id").orderBy(F.bround("similarity", 9).desc(), "similar_id")
    return (best.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= top)
            .select("id", "rank", "similar_id", "similarity"))

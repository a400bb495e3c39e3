"""Content-based recommendation: score origins against the whole catalog.

The feature table holds, per row, six style flags as 0/1, percentile
features and a latent vector.  A pair score is a null-skipping weighted sum
of per-attribute similarities.  Origins are a bounded set (a top-n by votes,
or the distinct ids of a request batch), so pair scoring is a join of every
catalog row with the origin set; the top-k cut happens per origin with
``row_number`` (Spark plans it as a window group limit, so each task keeps
only its best rows before the final sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.operators.joins import bounded_broadcast, scoring_grid

# The six style flags the recommender compares.
RECOMMENDER_FLAGS = ["boulder", "sport", "trad", "aid", "alpine", "ice"]

# Weights of the catalog recommender: description cosine, stars, grade,
# feet, votes, pitches, then the style flags.
CATALOG_WEIGHTS = {
    "description": 35, "stars": 15, "grade": 12, "feet": 10, "votes": 5, "pitches": 3,
    "boulder": 2, "sport": 2, "trad": 2, "aid": 1, "alpine": 1, "ice": 1,
}

# Weights of the compact recommender: text cosine, grade, stars, style
# overlap, feet and votes.
COMPACT_WEIGHTS = {"text": 25, "grade": 15, "stars": 15, "overlap": 10, "feet": 5, "votes": 5}


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def with_norm(df: DataFrame, vec: str = "vec", out: str = "_norm") -> DataFrame:
    return df.withColumn(out, F.sqrt(dot(F.col(vec), F.col(vec))))


def origin_side(features: DataFrame, origins: DataFrame, cols: list[str]) -> DataFrame:
    """Origin rows (``origin_href`` plus ``o_<col>`` features and norm)."""
    o = with_norm(features.join(origins.select("href"), "href", "left_semi"))
    return o.select(F.col("href").alias("origin_href"),
                    *[F.col(c).alias(f"o_{c}") for c in cols], F.col("_norm").alias("o_norm"))


def pairs(features: DataFrame, origins: DataFrame, cols: list[str]) -> DataFrame:
    """Every (origin, candidate) pair with both sides' features.

    The origin side is bounded by the caller (a top-n, or one batch of
    requested ids) and is shipped whole to every task, so the catalog side
    is never shuffled.
    """
    o = origin_side(features, origins, cols)
    c = with_norm(features)
    return c.crossJoin(F.broadcast(o))


def cosine_column() -> Column:
    d = dot(F.col("o_vec"), F.col("vec"))
    return (F.when((F.col("o_norm") == 0) | (F.col("_norm") == 0), F.lit(0.0))
            .otherwise(d / (F.col("o_norm") * F.col("_norm"))))


def attribute_columns() -> dict[str, Column]:
    """Per-pair similarities: flags multiply, feet/pitches/grade as
    ``1 - |origin - candidate|``, stars and votes the candidate's own
    percentile.  Null inputs give null."""
    out = {f: (F.col(f"o_{f}") * F.col(f)).cast("int") for f in RECOMMENDER_FLAGS}
    for c in ["feet", "pitches", "grade"]:
        out[c] = F.lit(1.0) - F.abs(F.col(f"o_{c}") - F.col(c))
    out["stars"] = F.col("stars")
    out["votes"] = F.col("votes")
    return out


FEATURE_COLS = [*RECOMMENDER_FLAGS, "feet", "pitches", "grade", "stars", "votes", "vec"]


def scored_pairs(features: DataFrame, origins: DataFrame) -> DataFrame:
    """``(origin_href, href, description, <attribute scores>)`` for all pairs."""
    p = pairs(features, origins, FEATURE_COLS)
    cols = {"description": cosine_column(), **attribute_columns()}
    return p.select("origin_href", "href", *[v.alias(k) for k, v in cols.items()])


def weighted_sum(weights: dict[str, float]) -> Column:
    """Null-skipping weighted sum of score columns."""
    total = F.lit(0.0)
    for c, w in weights.items():
        total = total + F.coalesce(F.col(c).cast("double") * F.lit(float(w)), F.lit(0.0))
    return total


def top_per_origin(scored: DataFrame, keep: int, score_col: str = "sum") -> DataFrame:
    """Best ``keep`` rows per origin by score (rounded to 9 places, so that
    summation order cannot reorder near-ties), ties by href; adds ``rank``."""
    w = Window.partitionBy("origin_href").orderBy(F.bround(score_col, 9).desc(), F.col("href"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= keep))


def with_best(top: DataFrame, score_col: str = "sum") -> DataFrame:
    """``best = round_half_even(100 * sum / the origin's largest kept sum)``;
    null when that maximum is 0."""
    mx = F.max(score_col).over(Window.partitionBy("origin_href"))
    return top.withColumn("best", F.bround(F.try_divide(F.col(score_col) * 100.0,
                                                        F.when(mx != 0, mx)), 0).cast("int"))


def recommend(features: DataFrame, origins: DataFrame, top: int = 20,
              weights: dict[str, float] | None = None) -> DataFrame:
    """``(origin_href, rank, href, sum, best)``: the ``top + 1`` best rows per
    origin; the origin itself and areas are candidates."""
    scored = scored_pairs(features, origins).withColumn("sum", weighted_sum(weights or CATALOG_WEIGHTS))
    return with_best(top_per_origin(scored.select("origin_href", "href", "sum"), top + 1))


def overlap_counts(features: DataFrame, origins: DataFrame) -> DataFrame:
    """``(origin_href, href, overlap)``: shared style flags over the origin's
    best count; null when that best count is 0.

    The per-origin maximum is a partial aggregation (one row per origin
    leaves each task), joined back to the pairs by broadcast: the origin set
    is bounded, and no task ever holds one origin's whole candidate list.
    """
    p = pairs(features, origins, RECOMMENDER_FLAGS + ["vec"])
    count = sum((F.col(f"o_{f}") * F.col(f) for f in RECOMMENDER_FLAGS), F.lit(0))
    counted = p.select("origin_href", "href", count.alias("_cnt"))
    best = counted.groupBy("origin_href").agg(F.max("_cnt").alias("_mx"))
    return (counted.join(F.broadcast(best), "origin_href")
            .select("origin_href", "href",
                    F.try_divide(F.col("_cnt").cast("double"),
                                 F.when(F.col("_mx") != 0, F.col("_mx"))).alias("overlap")))


def asymmetric_similarity(ideal: Column, cand: Column, harder_power: float = 5,
                          easier_power: float = 2) -> Column:
    """Grade closeness that punishes harder candidates more than easier ones."""
    d = F.abs(ideal - cand)
    return (F.when(cand > ideal, F.pow(F.lit(1.0) - d, harder_power))
            .when(cand < ideal, F.pow(F.lit(1.0) - d, easier_power))
            .when(cand == ideal, F.lit(1.0)))


# --- Vectorised top-k scoring -------------------------------------------------

TOP_SCHEMA = "origin_href string, href string, sum double"


def _matrix(col, dim: int | None = None):
    import numpy as np
    rows = [None if v is None else np.asarray(v, dtype=float) for v in col]
    dim = dim or next((len(r) for r in rows if r is not None), 0)
    out = np.zeros((len(rows), dim))
    for i, r in enumerate(rows):
        if r is not None and len(r) == dim:
            out[i] = r
    return out


def _block_scorer(weights: dict[str, float], digits: int, chunk: int = 256):
    """A cogroup function scoring one cell of candidates and origins.

    Each origin keeps its rows whose rounded sum is at least its ``_keep``-th
    best in the cell, so ties at the cut all survive and the final ranking by
    (sum, href) is exact.  Blocks of similar candidates that cannot reach
    that are never scored.
    """
    import numpy as np
    import pandas as pd

    from cragweave.operators.candidates import CLOSE, OWN, CandidateBlocks

    def score(cands: pd.DataFrame, origins: pd.DataFrame) -> pd.DataFrame:
        if cands.empty or origins.empty:
            return pd.DataFrame(columns=["origin_href", "href", "sum"])
        number = lambda column: column.to_numpy(dtype=float, na_value=np.nan)
        names = [c for c in [*CLOSE, *OWN, *RECOMMENDER_FLAGS] if c in cands]
        vectors = _matrix(cands["vec"])
        blocks = CandidateBlocks(vectors, {c: number(cands[c]) for c in names}, RECOMMENDER_FLAGS)
        hrefs, parts = cands["href"].to_numpy(dtype=object), []
        for s in range(0, len(origins), chunk):
            part = origins.iloc[s:s + chunk]
            values = {c: number(part[f"o_{c}"]) for c in names}
            if "overlap" in weights:
                values["_omax"] = number(part["_omax"])
            o, c, total, _ = blocks.best(weights, _matrix(part["o_vec"], vectors.shape[1]), values,
                                         part["_keep"].to_numpy(dtype=int), digits)
            parts.append(pd.DataFrame({"origin_href": part["origin_href"].to_numpy(dtype=object)[o], "href": hrefs[c],
                                       "sum": total}))
        return pd.concat(parts, ignore_index=True)

    return score


def block_top_k(features: DataFrame, origins: DataFrame, weights: dict[str, float], digits: int = 9) -> DataFrame:
    """``(origin_href, rank, href, sum)``: the ``_keep`` best candidates per origin.

    ``origins`` holds ``origin_href``, ``_keep`` and the ``o_<feature>``
    columns (plus ``_omax`` when the weights use style overlap).  Candidates
    and origins meet in the bounded cells of a grid; each cell is
    scored in NumPy, without the blocks of similar candidates that cannot be among
    an origin's best, and keeps only its per-origin best rows, so at most origins x blocks x keep rows
    (plus exact ties) reach the final ranking window.
    """
    cand_cols = ["href", "vec"] + [c for c in ["feet", "pitches", "grade", "stars", "votes",
                                               *RECOMMENDER_FLAGS] if c in features.columns]
    scored = (scoring_grid(features.select(*cand_cols), "href", origins, "origin_href")
              .applyInPandas(_block_scorer(weights, digits), TOP_SCHEMA))
    keep = origins.select("origin_href", "_keep")
    w = Window.partitionBy("origin_href").orderBy(F.bround("sum", digits).desc(), F.col("href"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .join(keep, "origin_href")
            .filter(F.col("rank") <= F.col("_keep")).drop("_keep"))


def origin_features(features: DataFrame, origin_ids: DataFrame, keep, with_overlap: bool = False) -> DataFrame:
    """Origin rows for ``block_top_k``: ``origin_ids`` holds ``href`` (and
    ``_keep`` when ``keep`` is None).  With ``with_overlap`` the best shared
    flag count over all candidates is added as ``_omax``; it is computed
    from the distinct flag patterns of the catalog (at most 2^6 rows)."""
    o = features.join(origin_ids, "href")
    if keep is not None:
        o = o.withColumn("_keep", F.lit(int(keep)))
    cols = [c for c in FEATURE_COLS if c in features.columns]
    o = o.select(F.col("href").alias("origin_href"), "_keep", *[F.col(c).alias(f"o_{c}") for c in cols])
    if with_overlap:
        patterns = features.select(*RECOMMENDER_FLAGS).distinct()
        shared = sum((F.col(f"o_{f}") * F.col(f) for f in RECOMMENDER_FLAGS), F.lit(0))
        omax = (o.select("origin_href", *[f"o_{f}" for f in RECOMMENDER_FLAGS])
                .crossJoin(bounded_broadcast(patterns))
                .groupBy("origin_href").agg(F.max(shared).alias("_omax")))
        o = o.join(omax, "origin_href")
    return o

"""Percentile scaling: each value -> share of non-null values at or below it.

Exact version: values are counted per distinct value (partial aggregation
before the shuffle) and a running sum over the distinct values gives each
value's share; ties share the upper value because the running sum covers
every copy of a value.  Approximate version: a fixed-size quantile sketch
per column, for columns with very many distinct values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.sources.sinks import stored


def _long_values(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """(``_c`` output name, ``_v`` double value) for non-null, non-NaN inputs."""
    pairs = F.array(*[F.struct(F.lit(out).alias("_c"), F.col(src).cast("double").alias("_v"))
                      for out, src in cols.items()])
    return df.select(F.inline(pairs)).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))


def ecdf_table(values: DataFrame) -> DataFrame:
    """``(_c, _v, _s)``: the exact ECDF of every distinct value of each column.

    ``values`` holds ``(_c, _v)`` rows.  Values are first counted per
    distinct value (partial aggregation before the shuffle, so a value held
    by a third of all rows costs one row per task); the running share is a
    window over the distinct values of one column.  The columns scaled this
    way (grades, stars, votes, lengths, pitch counts) have small value
    domains; columns with very many distinct values use
    ``approx_ecdf_scale``, whose state is a fixed-size sketch.
    """
    dist = values.groupBy("_c", "_v").agg(F.count("*").alias("_n"))
    run = Window.partitionBy("_c").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_c")
    return dist.select("_c", "_v", (F.sum("_n").over(run) / F.sum("_n").over(whole)).alias("_s"))


def ecdf_scale(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add one percentile column per ``out -> source`` pair of ``cols``.

    The shares of the distinct values are written once, for all columns, so
    that their size is known: each column then looks its values up in a
    broadcast table if that is small, else in a shuffle join.  Null (and NaN)
    inputs stay null; the maximum gets 1.0.
    """
    shares = stored(ecdf_table(_long_values(df, cols)), "shares")
    for name, src in cols.items():
        value = F.col(src).cast("double")
        of_column = shares.filter(F.col("_c") == name).select("_v", F.col("_s").alias(name))
        df = df.join(of_column, F.when(~F.isnan(value), value) == F.col("_v"), "left").drop("_v")
    return df


def approx_ecdf_scale(df: DataFrame, cols: dict[str, str], n_points: int = 2000,
                      accuracy: int = 100_000) -> DataFrame:
    """Percentile columns within 1/(2 n_points) + 1/accuracy of the exact share.

    One aggregation builds a fixed-size quantile sketch per column (partial
    sketches merge before any shuffle, so values are never shuffled).  The
    sketch (``n_points + 1`` numbers per column, whatever the data size)
    comes to the driver and becomes a binary-search bucketizer; a value
    between two sketch points gets the midpoint of their grid shares.  Equal
    inputs give equal outputs, the map is monotone, and values at or above
    the largest sketch point get 1.
    """
    from pyspark.ml.feature import Bucketizer

    grid = [float(x) for x in np.linspace(0, 1, n_points + 1)]
    sketch = dict(_long_values(df, cols).groupBy("_c")
                  .agg(F.percentile_approx("_v", grid, accuracy).alias("_q")).collect())
    step = 1.0 / n_points
    out = df
    for name, src in cols.items():
        q = sketch.get(name) or []
        v = F.col(src).cast("double")
        if not q:
            out = out.withColumn(name, F.lit(None).cast("double"))
            continue
        # last grid index of each distinct sketch value
        uniq, last_idx = [], []
        for j, x in enumerate(q):
            if uniq and x == uniq[-1]:
                last_idx[-1] = j
            else:
                uniq.append(float(x))
                last_idx.append(j)
        est = [0.0] + [1.0 if j == n_points else min(1.0, j * step + step / 2) for j in last_idx]
        splits = [-float("inf")] + uniq + [float("inf")]
        tmp_in, tmp_b = f"_in_{name}", f"_b_{name}"
        out = out.withColumn(tmp_in, F.when(v.isNull() | F.isnan(v), F.lit(float("nan"))).otherwise(v))
        out = Bucketizer(splits=splits, inputCol=tmp_in, outputCol=tmp_b,
                         handleInvalid="keep").transform(out)
        table = F.array(*[F.lit(e) for e in est])
        out = (out.withColumn(name, F.when(v.isNotNull() & ~F.isnan(v),
                                           F.element_at(table, F.col(tmp_b).cast("int") + 1)))
               .drop(tmp_in, tmp_b))
    return out

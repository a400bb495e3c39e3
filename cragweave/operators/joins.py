"""Join helpers.

Data-dependent lookup sides are never broadcast by hint: adaptive execution
measures each shuffle stage at run time and turns the join into a broadcast
join only when the measured side is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``.  An explicit hint is kept
for tables whose size is fixed by a parameter (per-column bounds, a small
dimension read from a fixed list), where ``bounded_broadcast`` documents the
bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose row count is fixed by parameters, not by data.

    Callers use it only for such tables: block ids (one per shuffle
    partition), flag patterns (at most 2^6), the state list, the vocabulary
    and its term index or loadings, the character set of a corpus.
    """
    return F.broadcast(df)


BLOCK_ROWS = 8192
SLICE_ROWS = 16384


def scoring_grid(rows: DataFrame, key: str, others: DataFrame, other_key: str, every_pair: bool = False):
    """Bring every row of ``rows`` together with every row of ``others``, a bounded number at a time.

    Both sides are hashed, into blocks of about ``BLOCK_ROWS`` and slices of
    about ``SLICE_ROWS`` rows, and each pair of block and slice is one group of the
    returned cogroup.  Their sizes follow from the row counts, so a group
    stays small when either side grows; small inputs still use all cores.  Each row is
    copied once per slice, so slices are large; functions take them in smaller chunks.
    With ``every_pair``, for functions that return a row per pair, blocks are a
    quarter as large and slices have 512 rows, since a group's result is held in memory as a whole.
    """
    part = 4 if every_pair else 1
    slice_rows = max(1, SLICE_ROWS // 32) if every_pair else SLICE_ROWS
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n = rows.count()
    blocks = max(1, math.ceil(n * part / BLOCK_ROWS), min(cores, math.ceil(n / 500)))
    slices = max(1, math.ceil(others.count() / slice_rows))
    left = (rows.withColumn("_blk", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
            .withColumn("_slc", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    right = (others.withColumn("_slc", F.pmod(F.xxhash64(other_key), F.lit(slices)).cast("int"))
             .withColumn("_blk", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    return left.groupBy("_blk", "_slc").cogroup(right.groupBy("_blk", "_slc"))

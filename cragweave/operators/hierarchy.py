"""Tree operators over the stored ancestor path.

Every row carries ``hierarchy``: its top-level ancestor first and itself
last.  Ancestor lookups are therefore single joins, never recursion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def ancestor_attributes(rows: DataFrame, depth: int = 2,
                        columns: dict[str, str] | None = None) -> DataFrame:
    """Attach columns of the ancestor ``depth`` places from the end of the path.

    ``depth=2`` is the parent (the last element is the row itself).  The
    ancestor id is null when the path is shorter; the other columns are null
    when the ancestor has no row.  ``columns`` maps source column -> output
    column (default ``name -> parent_name``).  Many children can share one
    parent; the lookup side has one row per id, so adaptive skew splitting
    divides a hot parent's rows across tasks.
    """
    columns = columns or {"name": "parent_name"}
    with_id = rows.withColumn("parent_href", F.try_element_at("hierarchy", F.lit(-depth)))
    lookup = rows.select(F.col("href").alias("_anc"),
                         *[F.col(src).alias(dst) for src, dst in columns.items()])
    return (with_id.join(lookup, with_id["parent_href"] == lookup["_anc"], "left")
            .drop("_anc"))


def root_ancestor(rows: DataFrame) -> DataFrame:
    """Add ``state_href`` (first path element) and ``state_name`` (its name).

    The roots are few but each may own a large share of rows, so the join
    key is heavily skewed.  The lookup side is cut to the distinct roots
    first (partial aggregation keeps that shuffle tiny); adaptive execution
    then broadcasts it after measuring it, or splits the hot partitions of
    the row side when it must shuffle.
    """
    with_root = rows.withColumn("state_href", F.element_at("hierarchy", 1))
    roots = with_root.select(F.col("state_href").alias("href")).distinct()
    names = (rows.select("href", F.col("name").alias("state_name"))
             .join(roots, "href", "left_semi")
             .withColumnRenamed("href", "_root"))
    return (with_root.join(names, with_root["state_href"] == names["_root"], "left")
            .drop("_root"))


def inherit_nearest_value(rows: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """``out_col``: the first non-null ``value_col`` walking from the row up its path.

    Only rows without their own value look at ancestors: their paths are
    exploded, matched with the rows that have a value, and the nearest match
    (largest path position) is kept with ``max_by``.
    """
    own = rows.filter(F.col(value_col).isNotNull()).select(
        F.col("href").alias("_anc"), F.col(value_col).alias("_val"))
    missing = (rows.filter(F.col(value_col).isNull())
               .select("href", F.posexplode("hierarchy").alias("_pos", "_anc"))
               .filter(F.col("_anc") != F.col("href")))
    found = (missing.join(own, "_anc")
             .groupBy("href")
             .agg(F.max_by("_val", "_pos").alias("_inherited")))
    return (rows.join(found, "href", "left")
            .withColumn(out_col, F.coalesce(F.col(value_col), F.col("_inherited")))
            .drop("_inherited"))


def tree_shape(rows: DataFrame) -> DataFrame:
    """``tree_depth`` = path length; ``num_children`` = listed links (0 for none)."""
    return rows.withColumns({
        "tree_depth": F.size("hierarchy").cast("int"),
        "num_children": F.when(F.col("children_href").isNull(), F.lit(0))
        .otherwise(F.size("children_href")).cast("int"),
    })

"""Drop lines that a site repeats on too many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.llm.common import read, staged

MAX_RATIO = 0.01
MIN_PAGES = 5
OWN_SHARE = 0.25
FRAME_SHARE = 0.5
WHOLE = 10**9


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _weighted_pages(docs: DataFrame, site: str) -> DataFrame:
    """``(_site, _weight, _lines)``: each distinct page of a site, how much it counts, and its lines.

    ``_lines`` holds the key of each line and on how many pages it is.  The
    weight is ``WHOLE`` over the number of pages that share the page's own
    text: a group of copies that differ in little counts as about one page,
    and pages that only share a frame count in full.  Own text is the rarest
    ``OWN_SHARE`` of the lines that at most ``FRAME_SHARE`` of the pages hold,
    however much of a page the others fill.  Weights are integers, so that
    their sums do not depend on the order.
    """
    solid = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    keys = F.array_distinct(F.transform(solid, lambda x: F.struct(_key(x).alias("line"),
                                                                  F.length(F.trim(x)).cast("long").alias("chars"))))
    pages = staged(docs.select(F.col(site).alias("_site"), F.xxhash64("text").alias("_text"), keys.alias("_keys"))
                   .dropDuplicates(["_site", "_text"]), "pages")
    lines = pages.select("_site", "_text", F.explode("_keys").alias("_key")).select("_site", "_text", "_key.*")
    sites = pages.groupBy("_site").agg(F.count(F.lit(1)).alias("_all"))
    counts = (lines.groupBy(F.col("_site").alias("_of"), F.col("line").alias("_line"))
              .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1"))
    shared = staged(counts.join(sites, F.col("_of").eqNullSafe(F.col("_site")))
                    .select("_of", "_line", "_n", (F.col("_n") > FRAME_SHARE * F.col("_all")).alias("_frame")), "shared-lines")
    known = F.col("_site").eqNullSafe(F.col("_of")) & (F.col("line") == F.col("_line"))
    own = F.when(F.col("_frame"), 0).otherwise(F.col("chars")).cast("long")
    line = F.struct(F.coalesce("_n", F.lit(1).cast("long")).alias("n"), "line", own.alias("chars"))
    each = (lines.join(shared, known, "left").groupBy("_site", "_text")
            .agg(F.sort_array(F.collect_list(line)).alias("_lines"), F.sum(own).alias("_chars")))
    start = F.struct(F.lit(0).cast("long").alias("chars"), F.lit(1).cast("long").alias("n"))
    step = lambda s, x: F.when(s["chars"] >= OWN_SHARE * F.col("_chars"), s).otherwise(
        F.struct((s["chars"] + x["chars"]).alias("chars"), x["n"].alias("n")))
    alike = F.aggregate("_lines", start, step, lambda s: s["n"])
    return each.select("_site", F.ceil(F.lit(WHOLE) / alike).alias("_weight"), "_lines")


def boilerplate_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``(_site, _lines)``: per site, the keys of its boilerplate lines.

    A line is boilerplate if more than ``max_ratio`` of the site's pages, and
    at least ``min_pages``, contain it.  A page counts once however often it
    repeats the line, and copies of a page count as about one page, also when
    they differ a little, so that a page stored many times does not turn its
    own text into boilerplate; only near copies that make up over half of a
    site's pages cannot be told from a frame.  Lines are compared without surrounding blanks,
    and blank lines are left alone.

    A site has at most (mean lines per page) / ``max_ratio`` such lines, so
    each array stays short however large the site.
    """
    pages = staged(_weighted_pages(docs, site).select(
        "_site", "_weight", F.transform(F.filter("_lines", lambda x: x["n"] >= min_pages), lambda x: x["line"]).alias("_lines")),
        "weighted-pages")
    totals = pages.groupBy("_site").agg(F.sum("_weight").alias("_total"))
    lines = (pages.select(F.col("_site").alias("_of"), "_weight", F.explode("_lines").alias("_line"))
             .groupBy("_of", "_line").agg(F.sum("_weight").alias("_pages"))
             .filter(F.col("_pages") >= min_pages * WHOLE))
    return (lines.join(totals, F.col("_of").eqNullSafe(F.col("_site")))
            .filter(F.col("_pages") > max_ratio * F.col("_total"))
            .groupBy("_site").agg(F.collect_list("_line").alias("_lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES, count: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each site cut from ``text``.

    Every row and column stays.  A text of boilerplate alone becomes empty, a
    null text stays null, rows without a site form a site of their own, and
    copies count as one page.  ``n_chars``, where present, is brought up
    to date.  ``count`` names a column for the number of lines cut, which
    takes the place of one of that name.
    """
    found = staged(boilerplate_lines(docs, site, max_ratio, min_pages), "boilerplate")
    # The document is one column here, so that its own columns clash with no other.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = whole.join(found, F.col(f"doc.{site}").eqNullSafe(F.col("_site")), "left")
    lines = F.split("doc.text", "\n")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_lines", _key(x)))
    cut = (joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
           .withColumn("_text", F.when(F.col("_kept").isNull(), F.col("doc.text")).otherwise(F.array_join("_kept", "\n"))))
    new = {"text": F.col("_text"), "n_chars": F.length("_text")}
    out = [new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"doc.`{c}`")
           for c in docs.columns if c != count]
    if count:
        out.append(F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long").alias(count))
    return cut.select(*out)


def site_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and how many were cut."""
    return drop_boilerplate(read(spark, base_dir, "documents"), count="n_lines_cut")

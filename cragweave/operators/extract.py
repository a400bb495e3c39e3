"""Extraction of destination records from stored web pages.

``parse_pages`` is the only Python stage: one ``mapInPandas`` pass that
turns each page into fragments.  Everything else (choosing the latest good
fetch, classifying pages, splitting fact rows, pivoting labels, joining the
parts) is Spark expressions on those fragments.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.functions.html import FRAGMENT_SCHEMA, fragments
from cragweave.functions.parsing import ascii_nickname

NBSP = "\u00a0"
WHITE_RE = r"^\s+|\s+$"

# Fact-box labels that are read, and the snake-case keys they become.
FACT_LABELS = ["Location", "Page Views", "FA", "Type", "Elevation", "Season", "Submitted By"]
FACT_KEYS = ["location", "page_views", "fa", "type", "elevation", "season", "submitted_by"]
# Standard section headings and their columns.
SECTION_COLUMNS = {"Description": "description", "Getting There": "getting_there",
                   "Protection": "protection", "Location": "location"}
# Grading systems read from a route's first subheading, and their columns.
GRADE_SYSTEMS = {"YDS": "rateYDS", "Hueco": "rateHueco", "French": "rateFrench", "Ewbanks": "rateZA"}
# Rating metadata kept from the star block.
STAR_COLUMNS = ["staraverage", "starvotes", "starbest"]


def strip(c: Column) -> Column:
    """Remove surrounding white space (tabs and newlines too)."""
    return F.regexp_replace(c, WHITE_RE, "")


def good_fetches(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and non-empty html."""
    return pages.filter((F.col("status") == 200) & (F.col("html") != ""))


def latest_good(pages: DataFrame, *then: Column) -> DataFrame:
    """Per href the latest good fetch; ``then`` orders fetches of the same time."""
    w = Window.partitionBy("href").orderBy(F.col("fetched_at").desc(), *then)
    return (good_fetches(pages).withColumn("_rn", F.row_number().over(w))
            .filter("_rn = 1").drop("_rn"))


# Fragments take many times the room of their page, so few pages are held at a time.
PAGES_AT_ONCE = 200


def page_fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The fragments of every page, in tables of at most ``PAGES_AT_ONCE`` rows."""
    for whole in batches:
        for start in range(0, len(whole), PAGES_AT_ONCE):
            pages = whole.iloc[start:start + PAGES_AT_ONCE]
            out = pd.DataFrame([fragments(h) for h in pages["html"]])
            out.insert(0, "href", pages["href"].to_numpy())
            out.insert(1, "fetched_at", pages["fetched_at"].to_numpy())
            yield out


def parse_pages(pages: DataFrame) -> DataFrame:
    """``(href, fetched_at, <fragments>)``: one parse per page, a bounded number of pages at a time."""
    return pages.select("href", "fetched_at", "html").mapInPandas(
        page_fragments, "href string, fetched_at timestamp, " + FRAGMENT_SCHEMA)


def page_kind() -> Column:
    you = F.col("you_text")
    return (F.when(~F.col("has_you"), F.lit("root"))
            .when(you.contains("You & This Route"), F.lit("route"))
            .when(you.contains("You & This Area"), F.lit("area")))


def classify(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("kind", page_kind()).filter(F.col("kind").isNotNull())


def trailing_digits(c: Column) -> Column:
    d = F.regexp_extract(c, r"(\d+)$", 1)
    return F.when(d != "", d)


def link_edges(parsed: DataFrame) -> DataFrame:
    """``(parent, pos, child)`` from root and area pages, link order and repeats kept."""
    links = (F.when(F.col("kind") == "root", F.col("dest_links"))
             .when(F.col("kind") == "area", F.col("nav_links")))
    counted = F.filter(F.coalesce(links, F.array().cast("array<struct<text:string,href:string>>")),
                       lambda a: (a["text"] != "") & a["href"].contains("/v/")
                       & trailing_digits(a["href"]).isNotNull())
    return (parsed.select(F.col("href").alias("parent"), F.posexplode(counted).alias("pos", "_a"))
            .select("parent", F.col("pos").cast("int"), trailing_digits(F.col("_a.href")).alias("child")))


def _last(arr: str, key_field: str, key, value_field: str) -> Column:
    """Value of the last element of ``arr`` whose ``key_field`` equals ``key``."""
    hit = F.filter(arr, lambda x: x[key_field] == F.lit(key))
    return F.try_element_at(hit, F.lit(-1))[value_field]


def header_columns() -> dict[str, Column]:
    name = strip(F.substring_index(F.col("h1"), NBSP, 1))
    return {"name": name, "nickname": ascii_nickname(name, "href"),
            "img_src": F.col("img_src"), "img_height": F.col("img_height"), "img_width": F.col("img_width")}


def headers(parsed: DataFrame) -> DataFrame:
    return parsed.select("href", *[c.alias(k) for k, c in header_columns().items()])


def _fact_pairs(parsed: DataFrame) -> DataFrame:
    """Adds ``_kv``: the fact rows as (key, value), in page order."""
    sep = ":" + NBSP

    def labelled(r):
        out = F.lit(False)
        for lab in FACT_LABELS:
            out = out | r.contains(lab)
        return out

    rows = F.filter(F.coalesce("box_rows", F.array().cast("array<string>")),
                    lambda r: labelled(r) & r.contains(sep))
    kv = F.transform(rows, lambda r: F.struct(
        F.lower(F.regexp_replace(strip(F.substring_index(r, sep, 1)), " ", "_")).alias("k"),
        strip(F.regexp_extract(r, "(?s)^.*?" + sep + "(.*)$", 1)).alias("v")))
    return parsed.withColumn("_kv", kv)


def fact_columns() -> dict[str, Column]:
    """Fact columns from ``_kv``; the last row of a repeated label wins."""
    v = {k: _last("_kv", "k", k, "v") for k in FACT_KEYS}
    pair = F.regexp_extract(v["location"], r"-?\d+(?:\.\d+)?,\s?-?\d+(?:\.\d+)?", 0)
    return {
        "gps_coord": F.when(pair != "", pair),
        "page_views": F.regexp_replace(v["page_views"], ",", ""),
        "fa": _year_or_text(v["fa"]),
        "type": v["type"],
        "elevation": F.regexp_replace(v["elevation"], ",", ""),
        "season": v["season"],
        "submitted_by": _year_or_text(v["submitted_by"]),
    }


def facts(parsed: DataFrame) -> DataFrame:
    return _fact_pairs(parsed).select("href", *[c.alias(k) for k, c in fact_columns().items()])


def _year_or_text(c: Column) -> Column:
    """The first four consecutive digits if any, else the text."""
    y = F.regexp_extract(c, "[0-9]{4}", 0)
    return F.coalesce(F.when(y != "", y), c)


def section_columns() -> dict[str, Column]:
    secs = F.transform(F.coalesce("sections", F.array().cast("array<struct<heading:string,body:string>>")),
                       lambda x: F.struct(strip(x["heading"]).alias("heading"), x["body"].alias("body")))
    std = list(SECTION_COLUMNS)
    out = {col: F.try_element_at(F.filter(secs, lambda x: x["heading"] == F.lit(h)), F.lit(-1))["body"]
           for h, col in SECTION_COLUMNS.items()}
    extra = F.array_join(F.transform(F.filter(secs, lambda x: ~x["heading"].isin(*std)), lambda x: x["body"]), "\n")
    out["description"] = F.concat(F.coalesce(out["description"], F.lit("")), F.coalesce(extra, F.lit("")))
    return out


def sections(parsed: DataFrame) -> DataFrame:
    cols = section_columns()
    return parsed.select("href", *[cols[c].alias(c) for c in ["description", "getting_there", "protection",
                                                              "location"]])


def breadcrumb_column() -> Column:
    ids = F.transform(F.coalesce("crumbs", F.array().cast("array<string>")), lambda h: trailing_digits(h))
    tail = F.when(F.size(ids) > 1, F.slice(ids, 2, F.size(ids) - 1)).otherwise(F.array().cast("array<string>"))
    return F.array_append(tail, F.col("href"))


def breadcrumbs(parsed: DataFrame) -> DataFrame:
    return parsed.select("href", breadcrumb_column().alias("hierarchy"))


def child_column() -> Column:
    """Child ids of an area page's counted links, in link order."""
    counted = F.filter(F.coalesce("nav_links", F.array().cast("array<struct<text:string,href:string>>")),
                       lambda a: (a["text"] != "") & a["href"].contains("/v/")
                       & trailing_digits(a["href"]).isNotNull())
    return F.transform(counted, lambda a: trailing_digits(a["href"]))


def grade_columns() -> dict[str, Column]:
    sep = ":" + NBSP
    spans = F.transform(F.filter(F.coalesce("h3_spans", F.array().cast("array<string>")),
                                 lambda x: x.contains(sep)),
                        lambda x: F.struct(F.substring_index(x, sep, 1).alias("k"),
                                           F.regexp_extract(x, "(?s)^.*?" + sep + "(.*)$", 1).alias("v")))
    out = {col: F.try_element_at(F.filter(spans, lambda x: x["k"] == F.lit(sys_)), F.lit(-1))["v"]
           for sys_, col in GRADE_SYSTEMS.items()}
    out["protect_rate"] = strip(F.col("h3_rest"))
    return out


def grade_labels(parsed: DataFrame) -> DataFrame:
    return parsed.select("href", *[c.alias(k) for k, c in grade_columns().items()])


def rating_columns() -> dict[str, Column]:
    return {c: _last("star_meta", "prop", c[len("star"):], "content") for c in STAR_COLUMNS}


def rating_metadata(parsed: DataFrame) -> DataFrame:
    return parsed.select("href", *[c.alias(k) for k, c in rating_columns().items()])


def activity_blocks(parsed: DataFrame) -> DataFrame:
    return parsed.select("href", F.posexplode("activity").alias("pos", "_a")).select(
        "href", F.col("pos").cast("int"), F.col("_a.label").alias("label"), F.col("_a.text").alias("text"))

"""Cleaning operators: casts, flags, grades, coordinates and the clean catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragweave.functions.parsing import (
    CATALOG_STYLE_ORDER, REPORT_STYLE_ORDER, coordinate_columns, first_true, first_year,
    grade_to_number, parse_decimal, type_descriptor_columns)
from cragweave.operators.hierarchy import inherit_nearest_value, root_ancestor, tree_shape
from cragweave.operators.scaling import ecdf_scale

NUMERIC_TEXT_COLUMNS = ["page_views", "elevation", "staraverage", "starbest", "starvotes"]
FLAG_COLUMNS = ["boulder", "trad", "sport", "tr", "aid", "ice", "mixed", "alpine", "chipped"]


def coerce_catalog_types(df: DataFrame, cols: list[str] = NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """Numeric text -> double; unreadable text ('', 'n/a', '1,234') -> null. Absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_decimal(c) for c in present})


def expand_type_descriptors(df: DataFrame, type_col: str = "type") -> DataFrame:
    """Add the nine style flags, ``pitches``, ``feet`` and ``commitment``."""
    return df.withColumns(type_descriptor_columns(type_col))


def primary_category(df: DataFrame) -> DataFrame:
    """``single_climb_type`` (catalog priority) and ``max_type`` (report order)."""
    return df.withColumns({
        "single_climb_type": first_true(CATALOG_STYLE_ORDER),
        "max_type": first_true(REPORT_STYLE_ORDER),
    })


def normalize_grades(df: DataFrame, systems: dict[str, str] | None = None) -> DataFrame:
    """Numeric difficulty per grading system (default YDS and Hueco)."""
    systems = systems or {"rateFloatYDS": "rateYDS", "rateFloatHueco": "rateHueco"}
    return df.withColumns({out: grade_to_number(src) for out, src in systems.items()})


def split_coordinates(df: DataFrame, coord_col: str = "gps_coord_inferred") -> DataFrame:
    return df.withColumns(coordinate_columns(coord_col))


def extract_years(df: DataFrame, text_col: str = "fa", out_col: str = "fa_year") -> DataFrame:
    return df.withColumn(out_col, first_year(text_col))


def merge_text_columns(df: DataFrame, cols=("description", "getting_there", "protection", "location"),
                       out_col: str = "text") -> DataFrame:
    """Non-null text fields joined with newlines; '' when all are null."""
    return df.withColumn(out_col, F.concat_ws("\n", *cols))


def select_graded_rows(df: DataFrame, key: str = "href") -> DataFrame:
    """Columns named ``rate*`` plus the key, rows with at least one present label."""
    rate_cols = [c for c in df.columns if c.startswith("rate")]
    return df.select(key, *rate_cols).dropna(how="all", subset=rate_cols)


# Percentile columns of the clean catalog: output name -> numeric source.
CATALOG_SCALES = {
    "scaledFeet": "feet",
    "scaledPitches": "pitches",
    "scaledStarvotes": "starvotes",
    "scaledStaraverage": "staraverage",
    "ratePCTYDS": "rateFloatYDS",
    "ratePCTHueco": "rateFloatHueco",
}


def unify_grade_scales(df: DataFrame) -> DataFrame:
    """``grade``: the larger of the YDS and Hueco percentiles, skipping nulls."""
    return df.withColumn("grade", F.greatest("ratePCTYDS", "ratePCTHueco"))


def clean_catalog(current: DataFrame) -> DataFrame:
    """Current destination rows -> the clean catalog.

    Inherited coordinates, numeric casts, type flags, numeric grades,
    percentile scales, the combined grade, the top-level region name and the
    tree shape.  All stages but the ancestor joins and the percentile tables
    are row-local projections fused into one codegen stage.
    """
    df = inherit_nearest_value(current, "gps_coord", "gps_coord_inferred")
    df = split_coordinates(df)
    df = coerce_catalog_types(df)
    df = expand_type_descriptors(df)
    df = primary_category(df)
    df = normalize_grades(df)
    df = ecdf_scale(df, CATALOG_SCALES)
    df = unify_grade_scales(df)
    df = root_ancestor(df)
    df = tree_shape(df)
    return df


CLEAN_CATALOG_COLUMNS = [
    "href", "name", "is_route", "gps_coord_inferred", "latitude", "longitude",
    "page_views", "elevation", "staraverage", "starvotes", "starbest",
    *FLAG_COLUMNS, "pitches", "feet", "commitment", "single_climb_type",
    "rateFloatYDS", "rateFloatHueco", *CATALOG_SCALES.keys(), "grade", "state_name",
    "tree_depth", "num_children",
]

"""The cleaning jobs against plain SQL and the worked cases."""

import pytest
from pyspark.sql import functions as F

from cragweave.functions.parsing import grade_to_number, type_descriptor_columns
from cragweave.operators.scaling import ecdf_scale
from cragweave.plans import catalog as cat
from tests.oracle import assert_same, duck

SQL_CASES = [
    ("ancestor_attributes", cat.ancestor_attributes, cat.ANCESTOR_ATTRIBUTES_SQL),
    ("root_ancestor", cat.root_ancestor, cat.ROOT_ANCESTOR_SQL),
    ("inherit_nearest_value", cat.inherit_nearest_value, cat.INHERIT_NEAREST_VALUE_SQL),
    ("tree_shape", cat.tree_shape, cat.TREE_SHAPE_SQL),
    ("coerce_catalog_types", cat.coerce_catalog_types, cat.COERCE_CATALOG_TYPES_SQL),
    ("extract_years", cat.extract_years, cat.EXTRACT_YEARS_SQL),
    ("select_graded_rows", cat.select_graded_rows, cat.SELECT_GRADED_ROWS_SQL),
    ("merge_text_columns", cat.merge_text_columns, cat.MERGE_TEXT_COLUMNS_SQL),
    ("most_voted_origins", cat.most_voted_origins, cat.MOST_VOTED_ORIGINS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, name, job, sql, scale):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), duck(base), sql)


GRADES = [("V0-", 0.5), ("V3-4", 4.5), ("10+", 11.5), ("11", 12.0), ("V0", 1.0),
          ("V-easy", 0.0), ("3rd", 0.0), ("Easy 5th", 0.0), (None, None), ("5.9", 10.0),
          ("5.10a", 10.5), ("5.10a/b", 10.625), ("5.10b", 10.75), ("5.10b/c", 11.0),
          ("5.10d", 11.5), ("5.11a", 11.5), ("5.11-", 11.5), ("V?", None), ("5.9 PG13", None),
          ("V 3", 4.0), ("VB", None), ("5.10 R", None)]


def test_grade_cases(spark):
    df = spark.createDataFrame(GRADES, "g string, want double")
    got = df.select("g", "want", grade_to_number("g").alias("v")).collect()
    for r in got:
        assert (r.v is None and r.want is None) or abs(r.v - r.want) < 1e-9, r


def test_type_descriptors(spark):
    df = spark.createDataFrame([("Trad, Alpine, 5 pitches, 600', Grade III",), (None,),
                                ("boulder",), ("Sport, 1 pitch, 45'",)], "type string")
    rows = df.select(*[c.alias(k) for k, c in type_descriptor_columns("type").items()]).collect()
    a = rows[0]
    assert a.trad and a.alpine and not a.sport and a.pitches == 5 and a.feet == 600
    assert a.commitment == "III"
    assert not rows[1].trad and rows[1].pitches is None and rows[1].commitment is None
    assert not rows[2].boulder
    assert rows[3].pitches == 1 and rows[3].feet == 45


def test_ecdf_case_and_laws(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 5.0), ("e", None)],
                               "href string, x double")
    got = {r.href: r.s for r in ecdf_scale(df, {"s": "x"}).collect()}
    assert got == {"a": 0.25, "b": 0.75, "c": 0.75, "d": 1.0, "e": None}


def test_ecdf_matches_cume_dist(spark, mid_dir):
    got = cat.ecdf_scale_job(spark, mid_dir)
    con = duck(mid_dir)
    base = cat.ecdf_scale_job(spark, mid_dir).count()
    assert base == got.count()
    # the exact share equals cume_dist over the non-null values of each column
    inputs = cat._scale_inputs(spark, mid_dir)
    for out, src in [("scaledFeet", "feet"), ("scaledStarvotes", "starvotes"),
                     ("ratePCTYDS", "rateFloatYDS")]:
        want = {r.href: r.s for r in inputs.filter(F.col(src).isNotNull()).selectExpr(
            "href", f"cume_dist() OVER (ORDER BY {src}) AS s").collect()}
        for r in got.select("href", out).collect():
            v = getattr(r, out)
            assert (v is None) == (r.href not in want)
            if v is not None:
                assert abs(v - want[r.href]) < 1e-12
    del con

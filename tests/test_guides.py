"""Area guides, map tiles, similar areas, linked names, and what to mend in tree and vocabulary."""

import os

import pytest

from cragweave.operators.similar import most_similar
from cragweave.plans import guides, upkeep
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (upkeep.check_catalog_tree, upkeep.CHECK_CATALOG_TREE_SQL),
    (upkeep.missing_search_words, upkeep.MISSING_SEARCH_WORDS_SQL),
    (guides.map_tiles, guides.MAP_TILES_SQL),
    (guides.similar_areas, guides.SIMILAR_AREAS_SQL),
    (guides.link_mentioned_climbs, guides.LINK_MENTIONED_CLIMBS_SQL),
    (guides.build_area_guides, guides.BUILD_AREA_GUIDES_SQL)])
def test_job_matches_sql(spark, scale, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), duck(base), sql)


def test_similarity_of_counts(spark):
    rows = [("a", 1, 3), ("a", 2, 4), ("b", 1, 4), ("b", 2, 3), ("c", 3, 1)]
    got = most_similar(spark.createDataFrame(rows, "id string, kind long, n long")).collect()
    assert sorted((r.id, r["rank"], r.similar_id, round(r.similarity, 9)) for r in got) == [("a", 1, "b", 0.96), ("b", 1, "a", 0.96)]


def test_every_tree_problem_is_listed(spark):
    rows = [("r", ["r"], ["a", "a", "x", "c"]), ("a", ["r", "a"], []), ("b", ["r", "b"], None), ("c", ["r", "a", "c"], []),
            ("d", ["q", "d"], []), ("e", ["z", "a", "e"], []), ("f", ["g"], []), ("h", None, [])]
    got = upkeep.tree_problems(spark.createDataFrame(rows, "href string, hierarchy array<string>, children_href array<string>"))
    assert sorted(map(tuple, got.collect())) == [
        ("broken path", "e", "a"), ("broken path", "f", "f"), ("broken path", "h", "h"), ("misplaced child", "r", "c"),
        ("missing child", "r", "x"), ("missing parent", "d", "q"), ("repeated child", "r", "a"),
        ("unlisted", "b", "r"), ("unlisted", "c", "a"), ("unlisted", "e", "a")]

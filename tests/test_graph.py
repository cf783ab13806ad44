"""Graph jobs against brute-force SQL, hand-worked graphs and a brute-force top-k."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.plans import graph
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("adjacency_edges", graph.ADJACENCY_EDGES_SQL),
    ("bfs_distances", graph.BFS_DISTANCES_SQL),
    ("review_graph_vertices", graph.REVIEW_GRAPH_VERTICES_SQL),
    ("review_graph_edges", graph.REVIEW_GRAPH_EDGES_SQL),
    ("shortest_paths_eva_popular", graph.SHORTEST_PATHS_EVA_POPULAR_SQL),
    ("shortest_path_between_users", graph.SHORTEST_PATH_BETWEEN_USERS_SQL),
    ("cross_city_five_star_users", graph.CROSS_CITY_FIVE_STAR_USERS_SQL),
    ("friend_disagreement_businesses", graph.FRIEND_DISAGREEMENT_BUSINESSES_SQL),
    ("similar_non_friends", graph.SIMILAR_NON_FRIENDS_SQL),
    ("friend_suggestions", graph.FRIEND_SUGGESTIONS_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_graph_queries_match_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(getattr(graph, name)(spark, tables), tables, sql)


def test_bfs_hand_worked(spark):
    edges = spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("D", "A"),
                                   ("E", "A")], "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in "ABCDE"], "id string")
    got = {r.id: r.distance for r in g.bfs_distances(nodes, edges, "A", 3).collect()}
    assert got == {"A": 0, "B": 1, "C": 1, "D": 2, "E": -1}
    shallow = {r.id: r.distance for r in g.bfs_distances(nodes, edges, "A", 1).collect()}
    assert shallow == {"A": 0, "B": 1, "C": 1, "D": -1, "E": -1}


def test_bfs_output_reads_back_as_input(spark, scratch):
    lines = spark.createDataFrame([("a\tb c",), ("b\tc",), ("c",)], "line string")
    lines.write.text(scratch + "/in")
    first = {r.id: r.distance for r in graph.bfs_job(spark, scratch + "/in", scratch + "/o1", "a", 3).collect()}
    again = {r.id: r.distance for r in graph.bfs_job(spark, scratch + "/o1", scratch + "/o2", "a", 3,
                                                    own_output=True).collect()}
    assert first == again == {"a": 0, "b": 1, "c": 1}


def _property_graph(spark):
    users = spark.createDataFrame(
        [("u1", "Eva", 1, "u2"), ("u2", "Bo", 2, "u1"), ("u3", "Cy", 1, "None")],
        "user_id string, name string, review_count long, friends string")
    business = spark.createDataFrame([("b1", "B1", "X", 12), ("b2", "B2", "Y", 3)],
                                     "business_id string, name string, city string, review_count long")
    review = spark.createDataFrame(
        [("u1", "b1", 2, 0), ("u2", "b1", 5, 0), ("u2", "b2", 5, 0), ("u3", "b1", 5, 0)],
        "user_id string, business_id string, stars long, useful long")
    vertices = g.graph_vertices(users, business)
    raw = g.graph_edges(users, review)
    return vertices, raw, g.bound_edges(vertices, raw)


def test_property_graph_hand_worked(spark):
    vertices, raw, edges = _property_graph(spark)
    assert vertices.count() == 5 and raw.count() == 7 and edges.count() == 6
    paths = [r.vertices for r in graph.eva_popular_paths(vertices, raw).collect()]
    assert paths == [["u1", "u2", "b1"]]
    reviews = g.company_reviews(vertices, raw)
    cross = {r.user_id: r["count"] for r in g.cross_city_pair_counts(reviews, vertices).collect()}
    assert cross == {"u2": 2}
    friends = g.friend_counts(vertices, raw)
    dis = {r.business_id: r["count"] for r in g.friend_disagreement_counts(reviews, friends).collect()}
    assert dis == {"b1": 1}
    top = {(r.u1, r.u2): r["count"] for r in
           g.top_similar_pairs(reviews, g.links(vertices, raw), 5).collect()}
    assert top == {("u2", "u2"): 2, ("u1", "u1"): 1, ("u2", "u3"): 1, ("u3", "u2"): 1,
                   ("u3", "u3"): 1}


def _brute_top(reviews, links, k, include_self):
    a = Counter((u, b, s) for u, b, s in reviews)
    by_group = {}
    for (u, b, s), n in a.items():
        by_group.setdefault((b, s), []).append((u, n))
    pairs = Counter()
    for members in by_group.values():
        for u, x in members:
            for v, y in members:
                pairs[(u, v)] += x * y
    ok = [(c, u, v) for (u, v), c in pairs.items()
          if (u, v) not in links and (include_self or u != v)]
    ok.sort(key=lambda t: (-t[0], t[1], t[2]))
    return [(u, v, c) for c, u, v in ok[:k]]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("include_self", [True, False])
def test_top_similar_pairs_equals_brute_force(spark, seed, include_self):
    rnd = random.Random(seed)
    users = [f"u{i:02d}" for i in range(40)]
    rows = []
    for _ in range(400):
        # A hot business holds about a third of all reviews; repeats are allowed.
        b = "hot" if rnd.random() < 0.33 else f"b{rnd.randrange(25)}"
        rows.append((rnd.choice(users[:10] if rnd.random() < 0.5 else users), b, rnd.randint(4, 5)))
    links = {(rnd.choice(users), rnd.choice(users)) for _ in range(60)}
    reviews = spark.createDataFrame(rows, "user string, business string, stars long") \
        .groupBy("user", "business", "stars").agg(F.count(F.lit(1)).alias("a"))
    link_df = spark.createDataFrame(sorted(links), "src string, dst string")
    got = [(r.u1, r.u2, r["count"]) for r in
           g.top_similar_pairs(reviews, link_df, 5, include_self, seed_users=3).collect()]
    assert got == _brute_top(rows, links, 5, include_self)


@pytest.mark.parametrize("include_self", [True, False])
def test_similar_pairs_of_a_business_that_everyone_rates_alike(spark, include_self):
    """40,000 users tie in 1.6 billion pairs, which no job could list in a test."""
    reviews = spark.range(40_000).selectExpr("format_string('u%05d', id) AS user", "'b' AS business",
                                             "5.0D AS stars", "1L AS a")
    linked = spark.createDataFrame([("u00000", "u00001"), ("u00000", "u00003")], "src string, dst string")
    got = [tuple(r) for r in g.top_similar_pairs(reviews, linked, 5, include_self).collect()]
    partners = [0, 2, 4, 5, 6] if include_self else [2, 4, 5, 6, 7]
    assert got == [("u00000", f"u{i:05d}", 1) for i in partners]



@pytest.mark.parametrize("seed", [4, 5])
def test_friend_disagreement_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    users = [f"u{i:02d}" for i in range(30)]
    # One user writes about a third of all reviews; repeats and self-friendship are allowed.
    reviews = [("u00" if rnd.random() < 0.33 else rnd.choice(users), f"b{rnd.randrange(12)}",
                rnd.randint(1, 5)) for _ in range(500)]
    friends = [(rnd.choice(users), rnd.choice(users)) for _ in range(120)]
    want = Counter()
    for u1, u2 in friends:
        for x, b1, s1 in reviews:
            if x != u1 or s1 > 2:
                continue
            for y, b2, s2 in reviews:
                if y == u2 and b2 == b1 and s2 >= 4:
                    want[b1] += 1
    rv = spark.createDataFrame(reviews, "user string, business string, stars long") \
        .groupBy("user", "business", "stars").agg(F.count(F.lit(1)).alias("a"))
    fr = spark.createDataFrame(friends, "src string, dst string") \
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    got = {r.business_id: r["count"] for r in g.friend_disagreement_counts(rv, fr).collect()}
    assert got == dict(want)

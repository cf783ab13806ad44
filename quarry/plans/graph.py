"""Graph jobs: adjacency-list search and the review property graph.

The property graph has users and businesses as vertices and ``reviewed`` and
``friend`` edges. Matches bind only existing vertices (edges with a missing
end are ignored), and parallel edges (repeated reviews or friends) count
separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators.influence import influence
from quarry.operators.relational import top_k
from quarry.session import checkpointed, new_output_dir, read_table, table_path
from quarry.sources.sinks import escape_line_breaks, restore_line_breaks
from quarry.sources.text import adjacency_nodes, parse_adjacency

# ------------------------------------------------------------------ SQL

_ADJACENCY_SQL = """
WITH l AS (SELECT line, strpos(line, chr(9)) AS t FROM adjacency_lines),
parsed AS (SELECT CASE WHEN t > 0 THEN substr(line, 1, t - 1) ELSE line END AS node,
                  CASE WHEN t > 0 THEN substr(line, t + 1) END AS rest FROM l),
edges AS (SELECT DISTINCT node AS src, dst FROM
            (SELECT node, unnest(string_split(rest, ' ')) AS dst FROM parsed WHERE rest IS NOT NULL)
          WHERE dst <> '')
"""

ADJACENCY_EDGES_SQL = _ADJACENCY_SQL + "SELECT src, dst FROM edges"

BFS_DISTANCES_SQL = "WITH RECURSIVE " + _ADJACENCY_SQL.strip()[len("WITH "):] + """,
walk(id, d) AS (SELECT 'v0', 0 UNION SELECT e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.id
                WHERE w.d < 6),
best AS (SELECT id, min(d) AS d FROM walk GROUP BY id),
nodes AS (SELECT node AS id FROM parsed UNION SELECT id FROM best)
SELECT n.id, coalesce(b.d, -1)::INTEGER AS distance FROM nodes n LEFT JOIN best b USING (id)
"""

REVIEW_GRAPH_VERTICES_SQL = """
SELECT user_id AS id, name, 'user' AS type, '' AS city, review_count FROM reviewers
UNION ALL
SELECT business_id, name, 'company', city, review_count FROM businesses
"""

REVIEW_GRAPH_EDGES_SQL = """
SELECT user_id AS src, business_id AS dst, 'reviewed' AS relationship, stars, useful FROM reviews
UNION ALL
SELECT user_id, unnest(string_split(friends, ', ')), 'friend', NULL::BIGINT, NULL::BIGINT
FROM reviewers
"""

_GRAPH_SQL = """
WITH v AS (""" + REVIEW_GRAPH_VERTICES_SQL + """),
ids AS (SELECT DISTINCT id FROM v),
e AS (SELECT * FROM (""" + REVIEW_GRAPH_EDGES_SQL + """) x
      WHERE src IN (SELECT id FROM ids) AND dst IN (SELECT id FROM ids)),
rv AS (SELECT src AS u, dst AS b, stars FROM e
       WHERE relationship = 'reviewed' AND dst IN (SELECT id FROM v WHERE type = 'company')),
links AS (SELECT DISTINCT src, dst FROM e)
"""

CROSS_CITY_FIVE_STAR_USERS_SQL = _GRAPH_SQL + """,
five AS (SELECT rv.u, c.city FROM rv JOIN v c ON c.id = rv.b AND c.type = 'company'
         WHERE rv.stars = 5),
m AS (SELECT x.u AS user_id, count(*)::BIGINT AS count FROM five x JOIN five y
        ON x.u = y.u AND x.city <> y.city GROUP BY x.u)
SELECT user_id, count FROM m ORDER BY count DESC, user_id LIMIT 5
"""

FRIEND_DISAGREEMENT_BUSINESSES_SQL = _GRAPH_SQL + """,
f AS (SELECT src, dst FROM e WHERE relationship = 'friend'),
m AS (SELECT l.b AS business_id, count(*)::BIGINT AS count
      FROM rv l JOIN f ON f.src = l.u JOIN rv h ON h.u = f.dst AND h.b = l.b
      WHERE l.stars <= 2 AND h.stars >= 4 GROUP BY l.b)
SELECT business_id, count FROM m ORDER BY count DESC, business_id LIMIT 5
"""

_PAIRS_SQL = _GRAPH_SQL + """,
a AS (SELECT u, b, stars, count(*) AS a FROM rv GROUP BY u, b, stars),
p AS (SELECT x.u AS u1, y.u AS u2, sum(x.a * y.a)::BIGINT AS count FROM a x JOIN a y
        ON x.b = y.b AND x.stars = y.stars GROUP BY x.u, y.u)
"""

SIMILAR_NON_FRIENDS_SQL = _PAIRS_SQL + """
SELECT u1, u2, count FROM p
WHERE NOT EXISTS (SELECT 1 FROM links WHERE links.src = p.u1 AND links.dst = p.u2)
ORDER BY count DESC, u1, u2 LIMIT 5
"""

FRIEND_SUGGESTIONS_SQL = _PAIRS_SQL + """
SELECT u1, u2, count FROM p
WHERE u1 <> u2 AND NOT EXISTS (SELECT 1 FROM links WHERE links.src = p.u1 AND links.dst = p.u2)
ORDER BY count DESC, u1, u2 LIMIT 5
"""

_SHORTEST_SQL = """,
reach(id, d) AS (SELECT id, 0 FROM sources
                 UNION SELECT x.dst, r.d + 1 FROM reach r JOIN usable x ON x.src = r.id
                 WHERE r.d < 10),
dist AS (SELECT id, min(d) AS d FROM reach GROUP BY id),
lim AS (SELECT min(d) AS l FROM dist WHERE id IN (SELECT id FROM targets)),
paths(tip, vs, n) AS (
  SELECT id, [id], 0 FROM sources
  UNION ALL
  SELECT x.dst, list_append(p.vs, x.dst), p.n + 1
  FROM paths p JOIN usable x ON x.src = p.tip JOIN dist d ON d.id = x.dst AND d.d = p.n + 1, lim
  WHERE p.n < lim.l)
SELECT DISTINCT vs[1] AS src, tip AS dst, n::INTEGER AS hops, vs AS vertices
FROM paths, lim WHERE n = lim.l AND tip IN (SELECT id FROM targets)
"""

SHORTEST_PATHS_EVA_POPULAR_SQL = "WITH RECURSIVE " + _GRAPH_SQL.strip()[len("WITH "):] + """,
usable AS (SELECT DISTINCT src, dst FROM e WHERE stars = 5 OR relationship = 'friend'),
sources AS (SELECT DISTINCT id FROM v WHERE name = 'Eva'),
targets AS (SELECT DISTINCT id FROM v WHERE type = 'company' AND review_count >= 10)
""" + _SHORTEST_SQL

SHORTEST_PATH_BETWEEN_USERS_SQL = """
WITH RECURSIVE
usable AS (SELECT DISTINCT src, dst FROM (
             SELECT user_id AS src, unnest(string_split(friends, ', ')) AS dst FROM reviewers)
           WHERE dst IN (SELECT user_id FROM reviewers)),
sources AS (SELECT min(user_id) AS id FROM reviewers),
targets AS (SELECT max(user_id) AS id FROM reviewers)
""" + _SHORTEST_SQL

# ------------------------------------------------------------ jobs


def _read_adjacency(spark: SparkSession, input_path: str) -> DataFrame:
    if input_path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(input_path).select("line")
    return spark.read.text(input_path).withColumnRenamed("value", "line")


def bfs_job(spark: SparkSession, input_path: str, output_dir: str, start: str = "v0",
            depth: int = 6, own_output: bool = False) -> DataFrame:
    """Hop distances from ``start`` over adjacency-list text, written as adjacency text.

    Each output line is ``node<TAB>distance;n1 n2 ...``, with line breaks and
    backslashes escaped. With ``own_output`` this job reads such lines as input; other input keeps every name as it is,
    semicolons included. Returns ``id, distance`` read back from the output.
    """
    lines = _read_adjacency(spark, input_path)
    edges = parse_adjacency(lines, with_distance=own_output).distinct()
    result = g.bfs_distances(adjacency_nodes(lines), edges, start, depth)
    neighbours = edges.groupBy(F.col("src").alias("id")).agg(
        F.array_join(F.array_sort(F.collect_list("dst")), " ").alias("adj"))
    out = result.join(neighbours, "id", "left")
    line = F.concat(F.col("id"), F.lit("\t"), F.col("distance").cast("string"), F.lit(";"),
                    F.coalesce("adj", F.lit("")))
    out.select(escape_line_breaks(line).alias("value")).write.mode("overwrite").text(output_dir)
    back = spark.read.text(output_dir)
    parts = F.split("value", "\t", 2)
    return back.select(restore_line_breaks(F.get(parts, 0)).alias("id"),
                       F.substring_index(F.get(parts, 1), ";", 1).cast("int").alias("distance"))


def _graph(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and all edges (dangling ones included; consumers bind them)."""
    users = read_table(spark, tables, "reviewers")
    business = read_table(spark, tables, "businesses")
    review = read_table(spark, tables, "reviews")
    return g.graph_vertices(users, business), g.graph_edges(users, review)


# ------------------------------------------------------------ queries

def adjacency_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct directed edges of the adjacency-list text."""
    return parse_adjacency(read_table(spark, tables, "adjacency_lines")).distinct()


def bfs_distances(spark: SparkSession, tables: str, start: str = "v0", depth: int = 6
                  ) -> DataFrame:
    """The whole search job over the adjacency table, written to a fresh folder."""
    return bfs_job(spark, table_path(tables, "adjacency_lines"),
                   new_output_dir(spark, "bfs"), start, depth)


def review_graph_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Users and businesses as vertices with name, type, city and review count."""
    return g.graph_vertices(read_table(spark, tables, "reviewers"),
                            read_table(spark, tables, "businesses"))


def review_graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Review edges and directed friend edges, dangling ones included."""
    return g.graph_edges(read_table(spark, tables, "reviewers"),
                         read_table(spark, tables, "reviews"))


def eva_popular_paths(vertices: DataFrame, edges: DataFrame, name: str = "Eva",
                      min_reviews: int = 10, max_hops: int = 10) -> DataFrame:
    """Shortest paths from vertices called ``name`` to companies with many reviews,
    over five-star review edges and friend edges."""
    usable = g.bound_edge_counts(
        vertices, edges.where((F.col("stars") == 5) | (F.col("relationship") == "friend")),
        ["src", "dst"])
    sources = vertices.where(F.col("name") == name).select("id")
    targets = vertices.where((F.col("type") == "company")
                             & (F.col("review_count") >= min_reviews)).select("id")
    return g.shortest_paths(usable, sources, targets, max_hops)


def shortest_paths_eva_popular(spark: SparkSession, tables: str) -> DataFrame:
    """All shortest paths from users named Eva to businesses with at least 10 reviews."""
    vertices, edges = _graph(spark, tables)
    return eva_popular_paths(vertices, edges)


def shortest_path_between_users(spark: SparkSession, tables: str, source: str | None = None,
                                target: str | None = None, max_hops: int = 10) -> DataFrame:
    """All shortest friend chains from ``source`` to ``target``.

    Friend edges to ids that are not reviewers are ignored. Without explicit
    ids the chain runs from the smallest to the largest reviewer id.
    """
    users = read_table(spark, tables, "reviewers")
    ids = users.select(F.col("user_id").alias("id"))
    friends = users.select(F.col("user_id").alias("src"),
                           F.explode(F.split("friends", ", ", -1)).alias("dst"))
    friends = friends.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    src = F.lit(source) if source is not None else users.select(F.min("user_id")).scalar()
    dst = F.lit(target) if target is not None else users.select(F.max("user_id")).scalar()
    return g.shortest_paths(friends, ids.where(F.col("id") == src),
                            ids.where(F.col("id") == dst), max_hops)


def cross_city_five_star_users(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Top users by ordered pairs of five-star reviews of businesses in different cities."""
    vertices, edges = _graph(spark, tables)
    counts = g.cross_city_pair_counts(g.company_reviews(vertices, edges), vertices)
    return top_k(counts, [F.col("count").desc(), F.col("user_id")], k)


def friend_disagreement_businesses(spark: SparkSession, tables: str, low: int = 2,
                                   high: int = 4, k: int = 5) -> DataFrame:
    """Top businesses rated low by a user and high by a friend that user lists."""
    vertices, edges = _graph(spark, tables)
    counts = g.friend_disagreement_counts(g.company_reviews(vertices, edges),
                                          g.friend_counts(vertices, edges), low, high)
    return top_k(counts, [F.col("count").desc(), F.col("business_id")], k)


def similar_non_friends(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Top ordered user pairs by equal ratings of a business, no edge u1 to u2, self pairs kept."""
    vertices, edges = _graph(spark, tables)
    return g.top_similar_pairs(g.company_reviews(vertices, edges), g.links(vertices, edges), k,
                               include_self=True)


def friend_suggestions(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Top ordered pairs of distinct, unlinked users who rate the same businesses alike."""
    vertices, edges = _graph(spark, tables)
    return g.top_similar_pairs(g.company_reviews(vertices, edges), g.links(vertices, edges), k,
                               include_self=False)


def review_graph_report_job(spark: SparkSession, tables: str, output_dir: str) -> DataFrame:
    """The whole graph job: build the graph once, then the path search and three motif
    counts, each written as JSON Lines under ``output_dir/<name>``.

    Vertices and bound edges are checkpointed once and shared by every search.
    Returns one row per output with its row count.
    """
    vertices, edges = _graph(spark, tables)
    vertices, edges = checkpointed(vertices), checkpointed(edges)
    reviews = checkpointed(g.company_reviews(vertices, edges))
    friends = g.friend_counts(vertices, edges)
    outputs = {
        "shortest_paths": eva_popular_paths(vertices, edges),
        "cross_city_five_star_users": top_k(g.cross_city_pair_counts(reviews, vertices),
                                            [F.col("count").desc(), F.col("user_id")], 5),
        "friend_disagreement_businesses": top_k(g.friend_disagreement_counts(reviews, friends),
                                                [F.col("count").desc(), F.col("business_id")], 5),
        "similar_non_friends": g.top_similar_pairs(reviews, g.links(vertices, edges), 5,
                                                   include_self=True),
    }
    counts = None
    for name, df in outputs.items():
        path = f"{output_dir}/{name}"
        df.write.mode("overwrite").json(path)
        c = spark.read.text(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def review_graph_report(spark: SparkSession, tables: str) -> DataFrame:
    """The whole graph job over the review tables, written to a fresh folder."""
    return review_graph_report_job(spark, tables, new_output_dir(spark, "review-graph"))


def friend_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Influence of every reviewer: who is listed as a friend by influential ones is influential."""
    users = read_table(spark, tables, "reviewers")
    ids = users.select(F.col("user_id").alias("id")).distinct()
    friends = users.select(F.col("user_id").alias("src"), F.explode(F.split("friends", ", ", -1)).alias("dst"))
    friends = friends.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return users.select("user_id", "name").join(
        influence(ids, friends).withColumnRenamed("id", "user_id"), "user_id")

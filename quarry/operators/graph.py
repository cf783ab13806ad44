"""Graph operators on edge DataFrames: search, shortest paths and motif counts.

Graphs are plain DataFrames: vertices ``(id, ...)`` and edges ``(src, dst, ...)``.
Searches advance a frontier level by level with joins; every level is cut from
its lineage with a reliable ``checkpoint()`` (written to the session's
checkpoint folder, so a lost executor costs one level, not the whole search).
Motif counts are computed from per-key counts instead of enumerating matches,
and the pair-count top-k never emits every pair of users of a popular business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import keep_keys, top_k
from quarry.session import checkpointed

# Largest counted id set that a search broadcasts to every task.
BROADCAST_IDS = 1_000_000


def _sized(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast hint for a set whose row count is known to be at most the bound."""
    return F.broadcast(df) if rows <= BROADCAST_IDS else df


# ------------------------------------------------------------ search

def search_until(edges: DataFrame, sources: DataFrame, max_depth: int,
                 stop_at: DataFrame | None = None, distinct_edges: bool = False
                 ) -> tuple[list[DataFrame], list[int], bool]:
    """Breadth-first levels from ``sources`` over directed ``edges(src, dst)``.

    Returns checkpointed DataFrames ``level[d]`` of the ids first reached at
    ``d`` hops (``level[0]`` is the sources), their row counts, and whether
    the last level holds an id of ``stop_at``. Stops after ``max_depth``
    hops, at an empty level, or after the first level that reaches
    ``stop_at``. Each level costs one checkpoint job plus a count over the
    saved rows. That count proves the size of the frontier and of the visited
    set, which are broadcast while they stay under ``BROADCAST_IDS`` rows so
    the edges need no shuffle. Repeated edges are removed once and the others
    saved for all levels; with ``distinct_edges`` the caller has done so.
    """
    links = edges if distinct_edges else checkpointed(edges.select("src", "dst").distinct())
    marks = None if stop_at is None else stop_at.select("id").distinct().withColumn("_hit", F.lit(1))

    def settle(level: DataFrame) -> tuple[DataFrame, int, bool]:
        """Checkpoints a level marked with target hits, then counts the saved rows."""
        marked = level if marks is None else level.join(marks, "id", "left")
        saved = checkpointed(marked)
        hits = F.count("_hit") if marks is not None else F.lit(0)
        row = saved.agg(F.count(F.lit(1)).alias("n"), hits.alias("h")).collect()[0]
        return saved.select("id"), row["n"], row["h"] > 0

    first, size, hit = settle(sources.select("id").distinct())
    levels, sizes, visited = [first], [size], first
    for _ in range(max_depth):
        if hit or size == 0:
            break
        frontier = _sized(levels[-1], sizes[-1])
        reached = (links.join(frontier, links["src"] == frontier["id"])
                   .select(F.col("dst").alias("id")).distinct())
        new, size, hit = settle(reached.join(_sized(visited, sum(sizes)), "id", "left_anti"))
        if size == 0:
            break
        levels.append(new)
        sizes.append(size)
        visited = visited.unionByName(new)
    return levels, sizes, hit


def search_levels(edges: DataFrame, sources: DataFrame, max_depth: int) -> list[DataFrame]:
    """Breadth-first levels from ``sources``; see :func:`search_until`."""
    return search_until(edges, sources, max_depth)[0]


def distances(levels: list[DataFrame]) -> DataFrame:
    """``id, distance`` from search levels."""
    out = None
    for d, level in enumerate(levels):
        part = level.select("id", F.lit(d).cast("int").alias("distance"))
        out = part if out is None else out.unionByName(part)
    return out


def bfs_distances(nodes: DataFrame, edges: DataFrame, start: str, depth: int) -> DataFrame:
    """Hop distance from ``start`` for listed nodes and reached nodes; ``-1`` if unreached.

    ``start`` is 0 even when a cycle leads back to it.
    """
    spark = edges.sparkSession
    source = spark.createDataFrame([(start,)], "id string")
    reached = distances(search_levels(checkpointed(edges), source, depth))
    everyone = nodes.select("id").unionByName(reached.select("id")).distinct()
    return everyone.join(reached, "id", "left").select(
        "id", F.coalesce("distance", F.lit(-1)).cast("int").alias("distance"))


def shortest_paths(edges: DataFrame, sources: DataFrame, targets: DataFrame,
                   max_hops: int = 10) -> DataFrame:
    """All shortest paths from any source to any target, as vertex sequences.

    ``L`` is the least number of edges from a source to a target (at most
    ``max_hops``). Returns one row per distinct vertex sequence of a path of
    exactly ``L`` edges: ``src, dst, hops, vertices``. On such a path the i-th
    vertex lies exactly i hops from the sources, so paths only follow edges
    between consecutive search levels; levels are first pruned backwards to
    vertices that still reach a target, so every partial path is extended to
    a full one and no dead end is enumerated.
    """
    links = checkpointed(edges.select("src", "dst").distinct())
    targets = targets.select("id").distinct()
    levels, sizes, hit = search_until(links, sources, max_hops, stop_at=targets,
                                      distinct_edges=True)
    if not hit:
        return edges.sparkSession.createDataFrame(
            [], "src string, dst string, hops int, vertices array<string>")
    last = len(levels) - 1
    useful = [None] * (last + 1)
    useful[last] = levels[last].join(targets, "id", "left_semi")
    for i in range(last - 1, -1, -1):
        nxt = _sized(useful[i + 1], sizes[i + 1])
        step = links.join(nxt, links["dst"] == nxt["id"], "left_semi").select(
            F.col("src").alias("id"))
        useful[i] = checkpointed(levels[i].join(step, "id", "left_semi"))
    paths = useful[0].select(F.col("id").alias("tip"), F.array("id").alias("vertices"))
    for i in range(1, last + 1):
        ends = _sized(useful[i], sizes[i])
        layer = links.join(ends, links["dst"] == ends["id"], "left_semi")
        paths = (paths.join(layer, paths["tip"] == layer["src"])
                 .select(F.col("dst").alias("tip"),
                         F.array_append("vertices", F.col("dst")).alias("vertices")))
        if i % 3 == 0:
            paths = checkpointed(paths)
    return paths.select(F.get("vertices", 0).alias("src"), F.col("tip").alias("dst"),
                        F.lit(last).cast("int").alias("hops"), "vertices")


# ------------------------------------------------------------ property graph

def graph_vertices(users: DataFrame, business: DataFrame) -> DataFrame:
    """Users (type ``user``, empty city) and businesses (type ``company``)."""
    u = users.select(F.col("user_id").alias("id"), "name", F.lit("user").alias("type"),
                     F.lit("").alias("city"), F.col("review_count").cast("bigint"))
    b = business.select(F.col("business_id").alias("id"), "name", F.lit("company").alias("type"),
                        "city", F.col("review_count").cast("bigint"))
    return u.unionByName(b)


def graph_edges(users: DataFrame, review: DataFrame) -> DataFrame:
    """``reviewed`` edges user to business and directed ``friend`` edges.

    Friend lists are split on ``", "``; every element is an edge (repeats
    kept, the text ``None`` included). Ratings are typed, null on friend edges.
    """
    reviewed = review.select(F.col("user_id").alias("src"), F.col("business_id").alias("dst"),
                             F.lit("reviewed").alias("relationship"),
                             F.col("stars").cast("bigint"), F.col("useful").cast("bigint"))
    friends = users.select(F.col("user_id").alias("src"),
                           F.explode(F.split("friends", ", ", -1)).alias("dst"))
    friend = friends.select("src", "dst", F.lit("friend").alias("relationship"),
                            F.lit(None).cast("bigint").alias("stars"),
                            F.lit(None).cast("bigint").alias("useful"))
    return reviewed.unionByName(friend)


def bound_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose both ends are vertices; dangling edges are ignored by matches."""
    ids = vertices.select("id").distinct()
    return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))


def bound_edge_counts(vertices: DataFrame, edges: DataFrame, by: list[str],
                      dst_type: str | None = None) -> DataFrame:
    """Parallel edges counted per ``by`` (which holds ``src`` and ``dst``), both ends bound.

    Edges are counted first, with map-side combining, and only the counts are
    checked against the vertex set, so a hot vertex never ships raw edges.
    With ``dst_type`` the target must be a vertex of that type.
    """
    counts = edges.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    targets = vertices if dst_type is None else vertices.where(F.col("type") == dst_type)
    bound = keep_keys(counts, vertices.select(F.col("id").alias("src")), "src")
    return keep_keys(bound, targets.select(F.col("id").alias("dst")), "dst")


def company_reviews(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``user, business, stars, a``: bound ``reviewed`` edges to companies, ``a`` parallel ones."""
    reviewed = edges.where(F.col("relationship") == "reviewed")
    counts = bound_edge_counts(vertices, reviewed, ["src", "dst", "stars"], dst_type="company")
    return counts.select(F.col("src").alias("user"), F.col("dst").alias("business"), "stars",
                         F.col("n").alias("a"))


def friend_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``src, dst, n``: bound friend edges, ``n`` parallel ones."""
    return bound_edge_counts(vertices, edges.where(F.col("relationship") == "friend"),
                             ["src", "dst"])


def links(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` pairs joined by a bound edge of any kind."""
    return bound_edge_counts(vertices, edges, ["src", "dst"]).select("src", "dst")


# ------------------------------------------------------------ motifs

def cross_city_pair_counts(reviews: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per user: ordered pairs of its 5-star company reviews in different cities.

    With ``c`` such reviews per (user, non-null city), the count is
    ``sum(c)^2 - sum(c^2)``; no pair is materialized.
    """
    cities = vertices.where(F.col("type") == "company").select(
        F.col("id").alias("business"), "city")
    per_city = (reviews.where(F.col("stars") == 5).join(cities, "business")
                .where(F.col("city").isNotNull())
                .groupBy("user", "city").agg(F.sum("a").alias("c")))
    per_user = per_city.groupBy("user").agg(F.sum("c").alias("t"), F.sum(F.col("c") * F.col("c"))
                                            .alias("q"))
    return (per_user.select(F.col("user").alias("user_id"),
                            (F.col("t") * F.col("t") - F.col("q")).alias("count"))
            .where(F.col("count") > 0))


def friend_disagreement_counts(reviews: DataFrame, friends: DataFrame, low: int = 2,
                               high: int = 4) -> DataFrame:
    """Per business: matches of (low review by u1, high review by u2, friend edge u1 to u2).

    ``reviews`` holds ``user, business, stars, a`` counts and ``friends``
    ``src, dst, n`` counts; a match count multiplies them. Each friend edge is
    expanded from its lighter side: when u1 rated fewer businesses low than
    u2 rated high, u1's low reviews are listed and u2's high reviews probed by
    ``(user, business)``, otherwise the other way round. The work per edge is
    the smaller of the two degrees, so a user with a huge number of reviews
    only costs as much as its friends' lists, and no business pairs all of its
    reviewers.
    """
    lows = (reviews.where(F.col("stars") <= low)
            .groupBy("user", "business").agg(F.sum("a").alias("c")))
    highs = (reviews.where(F.col("stars") >= high)
             .groupBy("user", "business").agg(F.sum("a").alias("c")))
    low_deg = lows.groupBy(F.col("user").alias("u1")).agg(F.count(F.lit(1)).alias("dl"))
    high_deg = highs.groupBy(F.col("user").alias("u2")).agg(F.count(F.lit(1)).alias("dh"))
    pairs = (friends.select(F.col("src").alias("u1"), F.col("dst").alias("u2"),
                            F.col("n").alias("nf"))
             .join(low_deg, "u1").join(high_deg, "u2"))
    from_low = pairs.where(F.col("dl") <= F.col("dh"))
    from_high = pairs.where(F.col("dl") > F.col("dh"))

    def expand(edges: DataFrame, listed: DataFrame, listed_user: str, probed: DataFrame,
               probed_user: str) -> DataFrame:
        out = edges.join(listed.select(F.col("user").alias(listed_user), "business",
                                       F.col("c").alias("c1")), listed_user)
        out = out.join(probed.select(F.col("user").alias(probed_user), "business",
                                     F.col("c").alias("c2")), [probed_user, "business"])
        return out.select("business", (F.col("nf") * F.col("c1") * F.col("c2")).alias("m"))

    matches = expand(from_low, lows, "u1", highs, "u2").unionByName(
        expand(from_high, highs, "u2", lows, "u1"))
    return (matches.groupBy(F.col("business").alias("business_id"))
            .agg(F.sum("m").alias("count")))


def pairs_without_edge(pairs: DataFrame, linked: DataFrame, first: str = "u1",
                       second: str = "u2") -> DataFrame:
    """Pairs with no directed edge from the first to the second vertex."""
    edges = linked.select(F.col("src").alias(first), F.col("dst").alias(second)).distinct()
    return pairs.join(edges, [first, second], "left_anti")


def _pair_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Exact ``u1, u2, count`` for all pairs of ``left`` x ``right`` users sharing groups."""
    a = left.select(F.col("user").alias("u1"), "business", "stars", F.col("a").alias("a1"))
    b = right.select(F.col("user").alias("u2"), "business", "stars", F.col("a").alias("a2"))
    return (a.join(b, ["business", "stars"]).groupBy("u1", "u2")
            .agg(F.sum(F.col("a1") * F.col("a2")).alias("count")))


def _candidate_counts(candidates: DataFrame, a: DataFrame) -> DataFrame:
    """Exact counts of given ``u1, u2`` pairs.

    Each pair lists the groups of whichever user has fewer of them and looks
    the other user's count up by ``(user, group)``, so a user with very many
    groups costs only as much as its partners' lists.
    """
    deg = a.groupBy("user").agg(F.count(F.lit(1)).alias("d"))
    sized = (candidates.join(deg.select(F.col("user").alias("u1"), F.col("d").alias("d1")), "u1")
             .join(deg.select(F.col("user").alias("u2"), F.col("d").alias("d2")), "u2"))

    def expand(pairs: DataFrame, listed: str, probed: str) -> DataFrame:
        out = pairs.join(a.select(F.col("user").alias(listed), "business", "stars",
                                  F.col("a").alias("x")), listed)
        out = out.join(a.select(F.col("user").alias(probed), "business", "stars",
                                F.col("a").alias("y")), [probed, "business", "stars"])
        return out.select("u1", "u2", (F.col("x") * F.col("y")).alias("m"))

    parts = expand(sized.where(F.col("d1") <= F.col("d2")), "u1", "u2").unionByName(
        expand(sized.where(F.col("d1") > F.col("d2")), "u2", "u1"))
    return parts.groupBy("u1", "u2").agg(F.sum("m").alias("count"))


def top_similar_pairs(reviews: DataFrame, linked: DataFrame, k: int = 5,
                      include_self: bool = True, seed_users: int = 64) -> DataFrame:
    """Top-k ordered user pairs by equal ratings of the same company, without a link u1 to u2.

    ``count(u1, u2) = sum over (business, stars) of a(u1) * a(u2)``, where
    ``a`` is the number of such review edges of a user (the ``a`` column of
    ``reviews``, as given by :func:`company_reviews`). Exact, without
    emitting every pair of a popular group:

    1. A threshold ``T`` no larger than the k-th best count comes from pairs
       whose counts are cheap to know: self pairs (their count is the sum of
       squares of a user's ``a``) and all pairs among the ``seed_users`` users
       with the largest sums of squares.
    2. Prefix filter: a user's groups whose summed bound ``a * max_a(group)``
       stays below ``T`` can never on their own give a count of ``T``, so any
       pair reaching ``T`` shares one of the user's other groups (its indexed
       suffix), and its other user must itself have a bound of at least ``T``.
       Groups are taken in buckets of similar size (powers of two), largest
       first, so popular groups sit in prefixes and are only joined through
       rarer ones; the running bound is summed per (user, bucket), so even a
       user with a huge share of all reviews is never sorted in one task.
       This step only looks for counts above ``T``: where many users share
       one popular group and nothing else, it leaves that group out.
    3. Pairs that reach exactly ``T`` can be as many as a popular group has
       pairs, but only the first ``k`` by ``u1``, then ``u2``, matter. They are
       searched in growing batches of first users, in order, up to the last
       one that can still replace a pair known from step 1.
    4. Candidate pairs get exact counts; links are removed; the top k are taken
       with ties on ``u1``, then ``u2``.
    """
    ranking = [F.col("count").desc(), F.col("u1"), F.col("u2")]
    a = checkpointed(reviews.select("user", "business", "stars", "a"))
    sq = a.groupBy("user").agg(F.sum(F.col("a") * F.col("a")).alias("sq"))

    def valid(pairs: DataFrame) -> DataFrame:
        kept = pairs_without_edge(pairs, linked)
        return kept if include_self else kept.where(F.col("u1") != F.col("u2"))

    seeds = top_k(sq, [F.col("sq").desc(), F.col("user")], seed_users).select("user")
    seeded = a.join(seeds, "user", "left_semi")
    known = valid(_pair_counts(seeded, seeded))
    if include_self:
        selfs = sq.select(F.col("user").alias("u1"), F.col("user").alias("u2"),
                          F.col("sq").alias("count"))
        known = known.unionByName(valid(selfs)).dropDuplicates(["u1", "u2"])
    known = checkpointed(top_k(known.select("u1", "u2", "count"), ranking, k))
    best = known.orderBy(*ranking).collect()
    threshold = best[-1]["count"] if len(best) == k else 1

    groups = (a.groupBy("business", "stars")
              .agg(F.count(F.lit(1)).alias("size"), F.max("a").alias("max_a"))
              .withColumn("bucket", F.floor(F.log2("size")).cast("int")))
    weighted = checkpointed(a.join(groups, ["business", "stars"])
                            .select("user", "business", "stars", "a", "bucket",
                                    (F.col("a") * F.col("max_a")).alias("w")))
    per_bucket = weighted.groupBy("user", "bucket").agg(F.sum("w").alias("bw"))
    order = Window.partitionBy("user").orderBy(F.col("bucket").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = checkpointed(per_bucket.select("user", "bucket", F.sum("bw").over(order).alias("cum")))

    def reaching(least: int, first_users: DataFrame | None = None) -> DataFrame:
        """Exact counts of all valid pairs with a count of ``least`` or more."""
        reached = bounds.where(F.col("cum") >= least)
        active = a.join(reached.select("user").distinct(), "user", "left_semi")
        if first_users is not None:
            reached = reached.join(first_users, "user", "left_semi")
        candidates = (weighted.join(reached, ["user", "bucket"])
                      .select(F.col("user").alias("u1"), "business", "stars")
                      .join(active.select(F.col("user").alias("u2"), "business", "stars"),
                            ["business", "stars"])
                      .select("u1", "u2").distinct())
        return (valid(_candidate_counts(candidates, a)).where(F.col("count") >= least)
                .select("u1", "u2", "count"))

    found = checkpointed(top_k(reaching(threshold + 1), ranking, k))
    missing = k - found.count()
    waiting = bounds.where(F.col("cum") >= threshold).select("user").distinct()
    if len(best) == k:
        waiting = waiting.where(F.col("user") <= best[-1]["u1"])
    found, size = found.unionByName(known), seed_users
    while missing > 0:
        batch = checkpointed(top_k(waiting, [F.col("user")], size))
        last = batch.agg(F.max("user")).first()[0]
        if last is None:
            break
        ties = checkpointed(top_k(reaching(threshold, batch).where(F.col("count") == threshold), ranking, k))
        found, missing = found.unionByName(ties), missing - ties.count()
        waiting, size = waiting.where(F.col("user") > last), size * 4
    return top_k(found.distinct(), ranking, k)

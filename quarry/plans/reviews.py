"""Review analytics over ``reviews``, ``reviewers``, ``businesses`` and ``photos``.

Reviews are the large, skewed table (one business may hold a tenth of all
rows, busy users write many). The jobs therefore aggregate reviews on their
own keys before joining them to the dimension tables, turn "exists in" checks
into semi joins against de-duplicated keys (so a hot key is collapsed map-side
before any shuffle), and leave join strategy to adaptive execution, which
broadcasts a dimension side only when its measured size is small and splits
skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quarry.functions.columns import date_part, flatten_struct
from quarry.functions.text import mean_word_length, median_word_length
from quarry.operators import tfidf as tf
from quarry.operators.relational import drop_keys, keep_keys, spread
from quarry.session import checkpointed, new_output_dir, read_table
from quarry.sources.json import read_json_tables, sql_over_views
from quarry.sources.sinks import write_json

# ------------------------------------------------------------------ SQL

_WORDS_SQL = """
WITH w AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL
                 ELSE list_sort(list_transform(string_split(text, ' '), lambda x: length(x))) END AS lens
  FROM reviews),
m AS (
  SELECT *, list_sum(lens)::DOUBLE / len(lens) AS avg_word_length,
         CASE WHEN len(lens) % 2 = 1 THEN lens[len(lens) // 2 + 1]::DOUBLE
              ELSE (lens[len(lens) // 2] + lens[len(lens) // 2 + 1]) / 2.0 END AS median_word_length
  FROM w)
"""

USER_STAR_COUNTS_SQL = """
SELECT user_id, stars, count(*)::BIGINT AS starcount FROM reviews GROUP BY user_id, stars
"""

FIVE_STAR_COUNTS_SQL = """
SELECT user_id, 5::BIGINT AS stars, count(*)::BIGINT AS starcount FROM reviews
WHERE stars = 5 AND user_id IN (SELECT user_id FROM reviewers) GROUP BY user_id
"""

FIVE_STAR_COUNTS_ALL_USERS_SQL = """
SELECT user_id, 5::BIGINT AS stars, count(*)::BIGINT AS starcount FROM reviews
WHERE stars = 5 GROUP BY user_id
"""

FIVE_STAR_SHARE_SQL = """
WITH c AS (""" + FIVE_STAR_COUNTS_SQL + """),
t AS (SELECT sum(stars)::BIGINT AS total FROM c)
SELECT user_id, stars, starcount, total, starcount * 100.0 / total AS percent FROM c, t
"""

FIVE_STAR_SHARE_OF_REVIEWS_SQL = """
WITH c AS (""" + FIVE_STAR_COUNTS_SQL + """),
t AS (SELECT sum(starcount)::BIGINT AS total FROM c)
SELECT user_id, stars, starcount, total, starcount * 100.0 / total AS percent FROM c, t
"""

TAKEOUT_BUSINESSES_SQL = """
SELECT business_id, name, city FROM businesses WHERE attributes.RestaurantsTakeOut = 'True'
"""

TAKEOUT_BUSINESS_STARS_SQL = """
SELECT business_id, stars AS avgstars FROM businesses
WHERE attributes.RestaurantsTakeOut = 'True'
  AND business_id IN (SELECT business_id FROM reviews)
  AND business_id IN (SELECT business_id FROM photos)
"""

TAKEOUT_MENU_REVIEW_STARS_SQL = """
SELECT r.business_id, avg(r.stars) AS avgstars FROM reviews r
WHERE r.business_id IN (SELECT business_id FROM businesses
                        WHERE attributes.RestaurantsTakeOut = 'True')
  AND r.business_id IN (SELECT business_id FROM photos WHERE label = 'menu')
GROUP BY r.business_id
"""

CITY_MONTH_STARS_SQL = """
SELECT b.city, substring(r.date, 1, 7) AS month, avg(r.stars) AS avg_stars,
       count(*)::BIGINT AS n_reviews
FROM reviews r JOIN businesses b USING (business_id)
GROUP BY b.city, substring(r.date, 1, 7)
"""

REVIEWS_BY_WORD_LENGTH_SQL = _WORDS_SQL + """
SELECT review_id, user_id, avg_word_length FROM m
WHERE user_id IN (SELECT user_id FROM reviewers)
"""

REVIEW_WORD_LENGTHS_SQL = _WORDS_SQL + """
SELECT review_id, useful, avg_word_length, median_word_length FROM m
"""

WORD_LENGTH_CORRELATION_SQL = _WORDS_SQL + """
SELECT covar_pop(useful, avg_word_length)
         / nullif(stddev_pop(useful) * stddev_pop(avg_word_length), 0) AS corr_avg,
       covar_pop(useful, median_word_length)
         / nullif(stddev_pop(useful) * stddev_pop(median_word_length), 0) AS corr_median
FROM m WHERE text IS NOT NULL
"""

STAR_SUMMARY_SQL = """
SELECT stars, count(*)::BIGINT AS n, count(business_id)::BIGINT AS n_business,
       avg(funny) AS avg_funny, list_sort(list(user_id)) AS users
FROM reviews GROUP BY stars
"""

REVIEWS_BY_FUNNINESS_SQL = """
SELECT review_id, business_id,
       CASE WHEN funny = 0 THEN NULL ELSE stars::DOUBLE / funny END AS funniness
FROM reviews WHERE business_id IN (SELECT business_id FROM businesses)
"""

BUSINESSES_WITH_REVIEW_AND_PHOTO_SQL = """
SELECT business_id, name FROM businesses
WHERE business_id IN (SELECT business_id FROM reviews)
  AND business_id IN (SELECT business_id FROM photos)
"""

REVIEW_BUSINESS_PHOTO_ROWS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, b.name, b.city, p.photo_id, p.label
FROM reviews r JOIN businesses b USING (business_id) JOIN photos p USING (business_id)
"""

REVIEWS_WITH_REVIEWERS_SQL = """
SELECT r.review_id, r.user_id, u.name, r.stars, u.review_count
FROM reviews r JOIN reviewers u USING (user_id)
"""

DANGLING_REVIEW_REFERENCES_SQL = """
SELECT 'user' AS kind, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_ids
FROM reviews WHERE user_id NOT IN (SELECT user_id FROM reviewers)
HAVING count(*) > 0
UNION ALL
SELECT 'business' AS kind, count(*)::BIGINT, count(DISTINCT business_id)::BIGINT
FROM reviews WHERE business_id NOT IN (SELECT business_id FROM businesses)
HAVING count(*) > 0
"""

BUSINESS_TOP_REVIEW_TERMS_SQL = """
WITH tokens AS (
  SELECT business_id AS doc,
         unnest(string_split(regexp_replace(regexp_replace(lower(text), '[\\r\\n]', ' ', 'g'),
                                            '[^a-z ]', '', 'g'), ' ')) AS term
  FROM reviews WHERE text IS NOT NULL),
counts AS (SELECT doc, term, count(*) AS n FROM tokens WHERE term <> '' GROUP BY doc, term),
freq AS (SELECT doc, term, n, sum(n) OVER (PARTITION BY doc) AS doc_len FROM counts),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
nd AS (SELECT count(DISTINCT business_id) AS n_docs FROM reviews),
scores AS (SELECT f.doc, f.term, (f.n::DOUBLE / f.doc_len) * ln(nd.n_docs::DOUBLE / d.df) AS tfidf
           FROM freq f JOIN dfs d USING (term) CROSS JOIN nd)
SELECT doc AS business_id, rank::INTEGER AS rank, term, tfidf FROM (
  SELECT *, row_number() OVER (PARTITION BY doc ORDER BY tfidf DESC, term) AS rank FROM scores)
WHERE rank <= 5
"""

# ------------------------------------------------------------ operators


def _load(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, n) for n in names]


def keys_of(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key``: the build side of an existence check."""
    return df.select(key).distinct()


def is_takeout() -> Column:
    """Take-out businesses: ``attributes.RestaurantsTakeOut`` is exactly ``"True"``."""
    return F.coalesce(F.col("attributes.RestaurantsTakeOut") == "True", F.lit(False))


def star_counts(review: DataFrame, stars: int | None = None) -> DataFrame:
    """``user_id, stars, starcount``; for one rating when ``stars`` is given."""
    rows = review if stars is None else review.where(F.col("stars") == stars)
    return rows.groupBy("user_id", "stars").agg(F.count(F.lit(1)).alias("starcount"))


def known_user_star_counts(review: DataFrame, users: DataFrame, stars: int = 5) -> DataFrame:
    """Star counts of one rating for users present in ``users``.

    Counting first shrinks reviews to one row per user; the existence check
    then joins on the same key the aggregate is partitioned by.
    """
    return keep_keys(star_counts(review, stars), users, "user_id")


def with_share(counts: DataFrame, denominator: str = "stars") -> DataFrame:
    """Adds ``total`` (sum of ``denominator`` over all rows) and ``percent``.

    The total is a scalar subquery over the same counts, so no window with an
    empty partition clause funnels all rows into one task.
    """
    total = counts.select(F.sum(denominator).cast("bigint")).scalar()
    return counts.select("user_id", "stars", "starcount", total.alias("total"),
                         (F.col("starcount") * 100.0 / total).alias("percent"))


def with_word_lengths(review: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``avg_word_length`` and ``median_word_length`` of ``text``."""
    return review.withColumn("avg_word_length", mean_word_length(text)) \
                 .withColumn("median_word_length", median_word_length(text))


def guarded_corr(x: str, y: str) -> Column:
    """Pearson correlation that is null (not an error) for a constant column or one row."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def word_length_correlations(review: DataFrame) -> DataFrame:
    """``corr_avg, corr_median``: correlation of useful votes with word-length measures."""
    rows = spread(review.select("useful", "text").where(F.col("text").isNotNull()))
    measured = with_word_lengths(rows)
    return measured.agg(guarded_corr("useful", "avg_word_length").alias("corr_avg"),
                        guarded_corr("useful", "median_word_length").alias("corr_median"))


def review_star_summary(review: DataFrame) -> DataFrame:
    """Per rating: rows, rows naming a business, mean funny votes, sorted user list.

    The user list is the one unbounded value; it is built from per-user counts
    (one entry per distinct user with a repeat count), not from raw rows.
    """
    stats = review.groupBy("stars").agg(F.count(F.lit(1)).alias("n"),
                                        F.count("business_id").alias("n_business"),
                                        F.avg("funny").alias("avg_funny"))
    per_user = review.groupBy("stars", "user_id").agg(F.count(F.lit(1)).alias("c"))
    lists = per_user.groupBy("stars").agg(
        F.array_sort(F.collect_list(F.struct("user_id", "c"))).alias("uc"))
    users = F.flatten(F.transform("uc", lambda e: F.array_repeat(e["user_id"], e["c"].cast("int"))))
    return stats.join(lists.select("stars", users.alias("users")), "stars")


def city_month_rows(review: DataFrame, business: DataFrame) -> DataFrame:
    """``city, month, stars`` for each review of a known business."""
    return review.select("business_id", "stars", date_part("date", "month").alias("month")) \
        .join(business.select("business_id", "city"), "business_id") \
        .select("city", "month", "stars")


def city_month_averages(rows: DataFrame) -> DataFrame:
    """Mean rating and review count per ``(city, month)``."""
    return rows.groupBy("city", "month").agg(F.avg("stars").alias("avg_stars"),
                                             F.count(F.lit(1)).alias("n_reviews"))


def city_month_pivot(rows: DataFrame, months=None, compact: bool = False) -> DataFrame:
    """Mean rating by city with one column per month.

    ``compact=False`` keeps the month as a group key too (one filled cell per
    row); ``compact=True`` gives one row per city. Pass ``months`` to avoid the
    extra job that discovers the pivot values.
    """
    keys = ["city"] if compact else ["city", "month"]
    return rows.groupBy(*keys).pivot("month", months).avg("stars")


def takeout_menu_stars(review: DataFrame, business: DataFrame, photo: DataFrame) -> DataFrame:
    """Mean review rating of take-out businesses that have a ``menu`` photo."""
    takeout = business.where(is_takeout()).select("business_id")
    menu = photo.where(F.col("label") == "menu").select("business_id")
    per_business = review.groupBy("business_id").agg(F.avg("stars").alias("avgstars"))
    return keep_keys(keep_keys(per_business, takeout, "business_id"), menu, "business_id")


def takeout_own_stars(business: DataFrame, review: DataFrame, photo: DataFrame) -> DataFrame:
    """The directory's own rating of take-out businesses with a review and a photo."""
    return (business.where(is_takeout())
            .join(keys_of(review, "business_id"), "business_id", "left_semi")
            .join(keys_of(photo, "business_id"), "business_id", "left_semi")
            .select("business_id", F.col("stars").alias("avgstars")))


def dangling_references(review: DataFrame, users: DataFrame, business: DataFrame) -> DataFrame:
    """Rows and distinct ids of reviews whose user or business is unknown, per kind."""
    def missing(key: str, dim: DataFrame, kind: str) -> DataFrame:
        per_key = review.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        lost = drop_keys(per_key, dim, key)
        return (lost.agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"))
                .where(F.col("n_ids") > 0)
                .select(F.lit(kind).alias("kind"), "n_rows", "n_ids"))
    return missing("user_id", users, "user").unionByName(missing("business_id", business, "business"))


def distinct_reviewers_per_city(review: DataFrame, business: DataFrame, lg_k: int = 14
                                ) -> DataFrame:
    """Estimated distinct reviewing users per business city.

    A HyperLogLog sketch is built per business first (partial aggregation,
    so a hot business is summarized map-side), joined to the directory, and
    the sketches of a city are merged. ``lg_k=14`` gives about 0.8% relative
    standard error.
    """
    sketches = review.groupBy("business_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("s"))
    with_city = sketches.join(business.select("business_id", "city"), "business_id")
    merged = with_city.groupBy("city").agg(F.hll_union_agg("s").alias("s"))
    return merged.select("city", F.hll_sketch_estimate("s").cast("bigint").alias("est_users"))


def word_length_quantiles(review: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of mean word length per rating."""
    rows = spread(review.select("stars", "text").where(F.col("text").isNotNull())).select(
        "stars", mean_word_length("text").alias("m"))
    q = F.percentile_approx("m", [0.5, 0.9], accuracy)
    return rows.groupBy("stars").agg(q.alias("q")).select(
        "stars", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"))


# ------------------------------------------------------------ jobs

_FIVE_STAR_SCHEMA = StructType([StructField("user_id", StringType()),
                                StructField("stars", LongType()),
                                StructField("starcount", LongType())])


def write_json_and_read(spark: SparkSession, df: DataFrame, path: str,
                        schema: StructType) -> DataFrame:
    """Write JSON Lines to a new folder (failing if it exists) and read them back typed."""
    write_json(df, path, mode="errorifexists")
    return spark.read.schema(schema).json(path)


# ------------------------------------------------------------ queries

def user_star_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of reviews each user gave with each rating."""
    (review,) = _load(spark, tables, "reviews")
    return star_counts(review)


def five_star_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Five-star reviews per known user, written as JSON Lines to a new folder."""
    review, users = _load(spark, tables, "reviews", "reviewers")
    counts = known_user_star_counts(review, users, 5)
    return write_json_and_read(spark, counts, new_output_dir(spark, "five-star"),
                               _FIVE_STAR_SCHEMA)


def five_star_counts_all_users(spark: SparkSession, tables: str) -> DataFrame:
    """Five-star review counts per user id, known or not, written as JSON Lines."""
    (review,) = _load(spark, tables, "reviews")
    return write_json_and_read(spark, star_counts(review, 5),
                               new_output_dir(spark, "five-star-all"), _FIVE_STAR_SCHEMA)


def five_star_share(spark: SparkSession, tables: str) -> DataFrame:
    """Five-star counts as a percentage of the summed star values of all result rows."""
    review, users = _load(spark, tables, "reviews", "reviewers")
    return with_share(known_user_star_counts(review, users, 5), "stars")


def five_star_share_of_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Each known user's share of all five-star reviews by known users."""
    review, users = _load(spark, tables, "reviews", "reviewers")
    return with_share(known_user_star_counts(review, users, 5), "starcount")


def takeout_businesses(spark: SparkSession, tables: str) -> DataFrame:
    """Businesses offering take-out according to their nested attributes."""
    (business,) = _load(spark, tables, "businesses")
    return business.where(is_takeout()).select("business_id", "name", "city")


def takeout_business_stars(spark: SparkSession, tables: str) -> DataFrame:
    """Own rating of take-out businesses having at least one review and one photo."""
    business, review, photo = _load(spark, tables, "businesses", "reviews", "photos")
    return takeout_own_stars(business, review, photo)


def takeout_menu_review_stars(spark: SparkSession, tables: str) -> DataFrame:
    """Mean review rating of take-out businesses with a menu photo, written as JSON."""
    business, review, photo = _load(spark, tables, "businesses", "reviews", "photos")
    schema = StructType([StructField("business_id", StringType()),
                         StructField("avgstars", DoubleType())])
    return write_json_and_read(spark, takeout_menu_stars(review, business, photo),
                               new_output_dir(spark, "takeout-menu"), schema)


def city_month_stars(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rating per business city and review month.

    The joined ``city, month, stars`` rows are written as JSON Lines (the
    saved input of any pivot) and the averages are computed from that copy.
    """
    review, business = _load(spark, tables, "reviews", "businesses")
    out = new_output_dir(spark, "city-month")
    schema = StructType([StructField("city", StringType()), StructField("month", StringType()),
                         StructField("stars", LongType())])
    rows = write_json_and_read(spark, city_month_rows(review, business), out, schema)
    return city_month_averages(rows)


def city_month_pivot_table(spark: SparkSession, tables: str) -> DataFrame:
    """Mean review rating per business city with one column per review month."""
    review, business = _load(spark, tables, "reviews", "businesses")
    return city_month_pivot(city_month_rows(review, business), compact=True)


def reviews_by_word_length(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews by known users ordered by mean word length, longest first."""
    review, users = _load(spark, tables, "reviews", "reviewers")
    known = review.select("review_id", "user_id", "text") \
        .join(keys_of(users, "user_id"), "user_id", "left_semi")
    return (known.select("review_id", "user_id", mean_word_length("text").alias("avg_word_length"))
            .orderBy(F.col("avg_word_length").desc_nulls_last()))


def review_word_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and median word length of every review."""
    (review,) = _load(spark, tables, "reviews")
    rows = spread(review.select("review_id", "useful", "text"))
    return with_word_lengths(rows).select("review_id", "useful", "avg_word_length",
                                          "median_word_length")


def word_length_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Correlations of useful votes with word lengths, each written as JSON under its name."""
    (review,) = _load(spark, tables, "reviews")
    result = checkpointed(word_length_correlations(review))
    out = new_output_dir(spark, "word-corr")
    for name in ("corr_avg", "corr_median"):
        write_json(result.select(name), f"{out}/{name}")
    return result


def star_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per rating: counts, mean funny votes and the sorted list of reviewing users."""
    (review,) = _load(spark, tables, "reviews")
    return review_star_summary(review)


def reviews_by_funniness(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews of known businesses ordered by stars per funny vote, nulls last."""
    review, business = _load(spark, tables, "reviews", "businesses")
    known = review.join(keys_of(business, "business_id"), "business_id", "left_semi")
    funniness = F.try_divide(F.col("stars").cast("double"), F.col("funny"))
    return (known.select("review_id", "business_id", funniness.alias("funniness"))
            .orderBy(F.col("funniness").desc_nulls_last()))


def businesses_with_review_and_photo(spark: SparkSession, tables: str) -> DataFrame:
    """Businesses with at least one review and at least one photo."""
    business, review, photo = _load(spark, tables, "businesses", "reviews", "photos")
    return (business.join(keys_of(review, "business_id"), "business_id", "left_semi")
            .join(keys_of(photo, "business_id"), "business_id", "left_semi")
            .select("business_id", "name"))


def review_business_photo_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each review with its business's name and city and each photo of that business."""
    review, business, photo = _load(spark, tables, "reviews", "businesses", "photos")
    return (review.select("review_id", "user_id", "business_id", "stars")
            .join(business.select("business_id", "name", "city"), "business_id")
            .join(photo.select("business_id", "photo_id", "label"), "business_id")
            .select("review_id", "user_id", "business_id", "stars", "name", "city", "photo_id",
                    "label"))


def reviews_with_reviewers(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews joined to their writer's profile; unknown users are dropped."""
    review, users = _load(spark, tables, "reviews", "reviewers")
    return (review.select("review_id", "user_id", "stars")
            .join(users.select("user_id", "name", "review_count"), "user_id")
            .select("review_id", "user_id", "name", "stars", "review_count"))


def dangling_review_references(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews whose user or business is missing, counted per kind."""
    review, users, business = _load(spark, tables, "reviews", "reviewers", "businesses")
    return dangling_references(review, users, business)


def approx_distinct_reviewers_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct reviewing users per business city."""
    review, business = _load(spark, tables, "reviews", "businesses")
    return distinct_reviewers_per_city(review, business)


def approx_word_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of mean word length per rating."""
    (review,) = _load(spark, tables, "reviews")
    return word_length_quantiles(review)


def business_top_review_terms(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The k most distinctive words of each business's reviews by TF-IDF."""
    (review,) = _load(spark, tables, "reviews")
    scores = tf.tfidf(review.select("business_id", "text"), doc="business_id", text="text",
                      join_lines=True)
    return tf.top_terms(scores, k).withColumnRenamed("doc", "business_id")


# ---------------------------------------------------------- whole jobs

REVIEW_SQL_STATEMENTS = {
    "five_star_counts": """
        SELECT c.user_id, c.stars, c.starcount
        FROM (SELECT user_id, stars, count(*) AS starcount FROM reviews WHERE stars = 5
              GROUP BY user_id, stars) c
        JOIN (SELECT DISTINCT user_id FROM reviewers) u ON c.user_id = u.user_id""",
    "five_star_share": """
        SELECT user_id, stars, starcount, total, starcount * 100.0 / total AS percent
        FROM (SELECT *, (SELECT sum(stars) FROM five_star_counts) AS total
              FROM five_star_counts)""",
    "takeout_business_stars": """
        SELECT b.business_id, b.stars AS avgstars FROM businesses b
        LEFT SEMI JOIN (SELECT DISTINCT business_id FROM reviews) r ON b.business_id = r.business_id
        LEFT SEMI JOIN (SELECT DISTINCT business_id FROM photos) p ON b.business_id = p.business_id
        WHERE b.attributes.RestaurantsTakeOut = 'True'""",
    "reviews_by_word_length": """
        SELECT r.review_id, r.user_id,
               length(replace(r.text, ' ', '')) / size(split(r.text, ' ', -1)) AS avg_word_length
        FROM reviews r LEFT SEMI JOIN (SELECT DISTINCT user_id FROM reviewers) u
          ON r.user_id = u.user_id
        ORDER BY avg_word_length DESC NULLS LAST""",
}


def _json_line_count(spark: SparkSession, path: str, name: str) -> DataFrame:
    """``output, rows`` for a JSON Lines folder, counted as text lines (no schema pass)."""
    return (spark.read.text(path).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("output"), "rows"))


def review_sql_report_job(spark: SparkSession, tables: str, output_dir: str) -> DataFrame:
    """The SQL job: registers the review tables as views and runs each statement.

    Each result is registered under its own name (later statements read
    earlier ones) and written as JSON Lines under ``output_dir/<name>``.
    Returns one row per output with its row count.
    """
    names = ["reviews", "reviewers", "businesses", "photos"]
    views = dict(zip(names, _load(spark, tables, *names)))
    counts = []
    for name, statement in REVIEW_SQL_STATEMENTS.items():
        result = sql_over_views(spark, views, statement)
        path = f"{output_dir}/{name}"
        write_json(result, path)
        views[name] = spark.read.schema(result.schema).json(path)
        counts.append(_json_line_count(spark, path, name))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def review_dataframe_report_job(spark: SparkSession, tables: str, output_dir: str) -> DataFrame:
    """The DataFrame job: five-star counts, take-out menu ratings, city-month rows and
    their mean ratings, and word-length correlations, each written as JSON Lines under
    ``output_dir/<name>``.

    Returns one row per output with its row count.
    """
    review, users, business, photo = _load(spark, tables, "reviews", "reviewers", "businesses",
                                           "photos")
    outputs = {
        "five_star_counts": keep_keys(star_counts(review, 5), users, "user_id"),
        "takeout_menu_review_stars": takeout_menu_stars(review, business, photo),
        "city_month_rows": city_month_rows(review, business),
    }
    outputs["city_month_stars"] = city_month_averages(outputs["city_month_rows"])
    correlations = checkpointed(word_length_correlations(review))
    outputs["corr_avg"] = correlations.select("corr_avg")
    outputs["corr_median"] = correlations.select("corr_median")
    counts = []
    for name, df in outputs.items():
        path = f"{output_dir}/{name}"
        write_json(df, path)
        counts.append(_json_line_count(spark, path, name))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def review_sql_report(spark: SparkSession, tables: str) -> DataFrame:
    """The whole SQL job over the review tables, written to a fresh folder."""
    return review_sql_report_job(spark, tables, new_output_dir(spark, "review-sql"))


def review_dataframe_report(spark: SparkSession, tables: str) -> DataFrame:
    """The whole DataFrame job over the review tables, written to a fresh folder."""
    return review_dataframe_report_job(spark, tables, new_output_dir(spark, "review-df"))


BUSINESS_ATTRIBUTES = ["RestaurantsTakeOut", "RestaurantsDelivery", "WiFi", "RestaurantsPriceRange2"]


def business_overview_job(spark: SparkSession, json_folder: str, output_dir: str) -> DataFrame:
    """One flat row per business, from ``businesses``, ``reviews`` and ``photos`` as JSON lines.

    The attributes become columns, null where a business has none. Reviews and
    photos are counted per business before they are joined. Writes JSON lines
    to ``output_dir``, which must not exist, and returns the rows. Empty tables
    are allowed.
    """
    # Reviews and photos have few fields to read, which an empty file would not reveal.
    tables = read_json_tables(spark, json_folder, ["businesses", "reviews", "photos"], {
        "reviews": "business_id string, stars double, date string", "photos": "business_id string"})
    businesses = tables["businesses"]
    for name in ("business_id", "name", "city", "attributes"):
        if name not in businesses.columns:
            businesses = businesses.withColumn(name, F.lit(None).cast("string"))
    businesses = businesses.select("business_id", "name", "city", "attributes")
    if isinstance(businesses.schema["attributes"].dataType, StructType):
        businesses = flatten_struct(businesses, "attributes")
    # A field that no business has is missing from the inferred schema.
    attributes = [F.col(a).cast("string") if a in businesses.columns
                  else F.lit(None).cast("string").alias(a) for a in BUSINESS_ATTRIBUTES]
    figures = tables["reviews"].groupBy("business_id").agg(
        F.count("*").alias("n_reviews"), F.avg("stars").alias("avg_stars"),
        F.max("date").alias("last_review"))
    photos = tables["photos"].groupBy("business_id").agg(F.count("*").alias("n_photos"))
    rows = checkpointed(
        businesses.select("business_id", "name", "city", *attributes)
        .join(figures, "business_id", "left").join(photos, "business_id", "left")
        .fillna(0, ["n_reviews", "n_photos"]))
    write_json(rows, output_dir)
    return rows

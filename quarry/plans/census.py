"""Income classification jobs over the ``census_income`` table.

Rows carry ``dataset`` (``train`` or ``test``) and the label text ``income``;
label 1.0 means the text contains ``+``, 0.0 that it contains ``-``. Features
are the string columns (as frequency-ordered indexes) followed by the integer
columns, each in table order; the sampling weight is not a feature.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.operators import ml
from quarry.operators.relational import union_all
from quarry.session import checkpointed, read_table, table_path
from quarry.sources.delimited import read_delimited

# The census feature columns in table order: categorical text, then integers.
CENSUS_STRING_FEATURES = [
    "class_of_worker", "education", "enrolled_in_edu_last_wk", "marital_status",
    "major_industry", "major_occupation", "race", "hispanic_origin", "sex",
    "labor_union_member", "unemployment_reason", "employment_status", "tax_filer_status",
    "previous_region", "previous_state", "household_detail", "household_summary",
    "migration_msa", "migration_region", "migration_within_region", "same_house_last_year",
    "migration_sunbelt", "family_under_18", "father_birth_country", "mother_birth_country",
    "birth_country", "citizenship", "veteran_questionnaire",
]
CENSUS_INTEGER_FEATURES = [
    "age", "industry_code", "occupation_code", "wage_per_hour", "capital_gains",
    "capital_losses", "stock_dividends", "employer_size", "self_employed", "veteran_benefits",
    "weeks_worked", "survey_year",
]

# ------------------------------------------------------------------ SQL


def _naive_bayes_sql(tail: str) -> str:
    """DuckDB SQL of the naive Bayes model fitted on all labelled training rows."""
    strs = ", ".join(CENSUS_STRING_FEATURES)
    ints = ", ".join(CENSUS_INTEGER_FEATURES)
    positions = ", ".join(f"('{c}', {i})" for i, c in
                          enumerate(CENSUS_STRING_FEATURES + CENSUS_INTEGER_FEATURES))
    n_features = len(CENSUS_STRING_FEATURES) + len(CENSUS_INTEGER_FEATURES)
    return f"""
WITH lab AS (
  SELECT *, CASE WHEN contains(income, '+') THEN 1.0 WHEN contains(income, '-') THEN 0.0 END
         AS label FROM census_income),
tr AS (SELECT * FROM lab WHERE dataset = 'train' AND label IS NOT NULL),
us AS (UNPIVOT (SELECT label, {strs} FROM tr) ON {strs} INTO NAME col VALUE val),
idx AS (SELECT col, val,
               row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, val) - 1 AS ix
        FROM us GROUP BY col, val),
pos AS (SELECT * FROM (VALUES {positions}) p(col, position)),
ss AS (SELECT us.label, us.col, sum(idx.ix)::DOUBLE AS s FROM us JOIN idx USING (col, val)
       GROUP BY us.label, us.col),
ui AS (UNPIVOT (SELECT label, {ints} FROM tr) ON {ints} INTO NAME col VALUE val),
si AS (SELECT label, col, sum(val)::DOUBLE AS s FROM ui GROUP BY label, col),
sums AS (SELECT * FROM ss UNION ALL SELECT * FROM si),
cls AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
tot AS (SELECT count(*) AS n FROM tr),
sc AS (SELECT label, sum(s) AS s_c FROM sums GROUP BY label),
model AS (
  SELECT sums.label, pos.position::INTEGER AS position,
         ln((cls.n_c + 1.0) / (tot.n + 2)) AS log_prior,
         ln((sums.s + 1.0) / (sc.s_c + {n_features})) AS log_prob
  FROM sums JOIN pos USING (col) JOIN cls USING (label) JOIN sc USING (label), tot),
te AS (SELECT row_number() OVER () AS rid, * FROM lab WHERE dataset = 'test' AND label IS NOT NULL),
ut AS (UNPIVOT (SELECT rid, {strs} FROM te) ON {strs} INTO NAME col VALUE val),
xt AS (SELECT ut.rid, ut.col, idx.ix AS x FROM ut LEFT JOIN idx USING (col, val)),
unseen AS (SELECT DISTINCT rid FROM xt WHERE x IS NULL),
uti AS (UNPIVOT (SELECT rid, {ints} FROM te) ON {ints} INTO NAME col VALUE x),
xs AS (SELECT rid, col, x::DOUBLE AS x FROM xt WHERE rid NOT IN (SELECT rid FROM unseen)
       UNION ALL
       SELECT rid, col, x::DOUBLE FROM uti WHERE rid NOT IN (SELECT rid FROM unseen)),
raw AS (SELECT xs.rid, model.label, sum(xs.x * model.log_prob) + any_value(model.log_prior) AS r
        FROM xs JOIN pos USING (col) JOIN model USING (position) GROUP BY xs.rid, model.label),
pred AS (SELECT rid, CASE WHEN max(r) FILTER (WHERE label = 1.0) > max(r) FILTER (WHERE label = 0.0)
                          THEN 1.0 ELSE 0.0 END AS prediction FROM raw GROUP BY rid),
scored AS (SELECT te.label, pred.prediction FROM pred JOIN te USING (rid))
{tail}"""


NAIVE_BAYES_MODEL_SQL = _naive_bayes_sql(
    "SELECT label, position, log_prior, log_prob FROM model")

EVALUATE_BINARY_SQL = _naive_bayes_sql("""
SELECT (sum(CASE WHEN prediction = 1 AND label = 1 THEN 1 ELSE 0 END)::DOUBLE
          / nullif(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END), 0)
        + sum(CASE WHEN prediction = 0 AND label = 0 THEN 1 ELSE 0 END)::DOUBLE
          / nullif(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END), 0)) / 2 AS auc,
       1 - (sum(CASE WHEN prediction = 1 AND label = 1 THEN 1 ELSE 0 END)::DOUBLE
          / nullif(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END), 0)
        + sum(CASE WHEN prediction = 0 AND label = 0 THEN 1 ELSE 0 END)::DOUBLE
          / nullif(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END), 0)) / 2 AS error,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored""")

CONFUSION_MATRIX_SQL = _naive_bayes_sql("""
SELECT p.prediction,
       count(s.label) FILTER (WHERE s.label = 0)::BIGINT AS label_0,
       count(s.label) FILTER (WHERE s.label = 1)::BIGINT AS label_1
FROM (VALUES (0.0), (1.0)) p(prediction) LEFT JOIN scored s ON s.prediction = p.prediction
GROUP BY p.prediction""")

CLASS_COUNTS_SQL = """
SELECT dataset, income, count(*)::BIGINT AS n FROM census_income GROUP BY dataset, income
"""

_INDEXED = ", ".join(CENSUS_STRING_FEATURES + ["income"])
INDEX_CATEGORICALS_SQL = f"""
WITH u AS (UNPIVOT (SELECT {_INDEXED} FROM census_income WHERE dataset = 'train')
           ON {_INDEXED} INTO NAME col VALUE val)
SELECT col AS "column", val AS value, count(*)::BIGINT AS n,
       (row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, val) - 1)::INTEGER AS "index"
FROM u GROUP BY col, val
"""

WEIGHTED_INCOME_SHARE_SQL = """
SELECT education, sex, count(*)::BIGINT AS n, sum(instance_weight) AS population,
       coalesce(sum(instance_weight) FILTER (WHERE contains(income, '+')), 0)
       / nullif(sum(instance_weight), 0) AS high_share
FROM census_income GROUP BY CUBE (education, sex)
"""

# ------------------------------------------------------------ operators


def load_census(spark: SparkSession, path: str) -> DataFrame:
    """The census table with a stable per-row identity (kept apart from the features)."""
    return ml.with_row_identity(spark.read.parquet(path))


def split_sets(census: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled training and test rows."""
    rows = ml.labelled(census)
    return rows.where(F.col("dataset") == "train"), rows.where(F.col("dataset") == "test")


def balanced_training(train: DataFrame, seed: int = 42) -> DataFrame:
    """Balanced training rows; exact copies are sampled one by one via the row identity."""
    key = [c for c in train.columns if c != "label"]
    return ml.balance_classes(train, "label", seed, key)


def _features(census: DataFrame) -> tuple[list[str], list[str]]:
    return ml.feature_columns(census.drop(ml.ROW_ID, "instance_weight"))


def naive_bayes_scored(census: DataFrame) -> tuple[DataFrame, object, DataFrame]:
    """Naive Bayes fitted on all labelled training rows; returns (scored test, model, train)."""
    train, test = split_sets(census)
    strings, integers = _features(census)
    prep = ml.prepare(train, strings, integers)
    model = ml.naive_bayes(1.0).fit(prep.transform(train))
    return model.transform(prep.transform(test)), model, train


def tree_scored(census: DataFrame, classifier) -> DataFrame:
    """A tree model fitted on balanced training rows and applied to the test rows."""
    train, test = split_sets(census)
    balanced = checkpointed(balanced_training(train))
    strings, integers = _features(census)
    prep = ml.prepare(balanced, strings, integers)
    model = classifier.fit(prep.transform(balanced))
    return model.transform(prep.transform(test)).select("label", "prediction")


def income_classifier_job(spark: SparkSession, census_path: str, k: int = 35,
                          report: Callable[[str], None] = print) -> DataFrame:
    """The whole classification job.

    Reads the training and test sets, drops the sampling weight, balances the
    training classes, indexes categories by frequency in the balanced rows,
    keeps the ``k`` features most associated with the label by chi-squared
    test, trains naive Bayes on them and scores the test rows. Reports the
    area under ROC of the hard predictions, the test error (1 minus it) and
    the prediction by label counts. Returns ``label, prediction``.
    """
    census = load_census(spark, census_path)
    train, test = split_sets(census)
    balanced = checkpointed(balanced_training(train).drop("instance_weight"))
    test = test.drop("instance_weight")
    strings, integers = _features(census)
    prep = ml.prepare(balanced, strings, integers)
    train_vec = checkpointed(prep.transform(balanced))
    names = [f"{c}_idx" for c in strings] + integers
    chi = ml.mark_selected(ml.chi2_table(train_vec, names), k)
    positions = [r.position for r in chi.where("selected").select("position").collect()]
    slicer = ml.select_features(positions)
    model = ml.naive_bayes(1.0, "selected").fit(slicer.transform(train_vec))
    scored = checkpointed(model.transform(slicer.transform(prep.transform(test)))
                          .select("label", "prediction"))
    quality = ml.evaluate_binary(scored).collect()[0]
    report(f"area under ROC: {quality.auc}, test error: {quality.error}")
    for row in ml.confusion_matrix(scored).orderBy("prediction").collect():
        report(f"prediction {row.prediction}: label 0.0 = {row.label_0}, label 1.0 = {row.label_1}")
    return scored


# Text that counts as a number in headerless files.
NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"


def weighted_shares(census: DataFrame, by: list[str]) -> DataFrame:
    """Rows, population and share of high incomes for every combination of ``by``, with subtotals.

    Columns that a subtotal runs over are null. A null in the data has rows of its own.
    Rows are added up per full combination first, and the few results again per subtotal.
    """
    high = F.when(F.col("income").contains("+"), F.col("instance_weight")).otherwise(0.0)
    groups = census.groupBy(*by).agg(F.count("*").alias("n"), F.sum("instance_weight").alias("population"),
                                     F.sum(high).alias("high"))
    return groups.cube(*by).agg(
        F.sum("n").alias("n"), F.sum("population").alias("population"),
        F.try_divide(F.sum("high"), F.sum("population")).alias("high_share"))


def profile_columns(spark: SparkSession, files: dict[str, str], columns: list[str], drop=()) -> DataFrame:
    """Profile the columns of headerless comma-separated files, whose kinds are inferred.

    ``files`` names each data set's path, and ``columns`` the fields in order. A
    column holds numbers if all its values in that data set are decimal numbers. Distinct
    values are found first, so each is inspected once however often it occurs.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    kept = [c for c in columns if c not in drop]
    rows = union_all(*[read_delimited(spark, path, schema).select(F.lit(name).alias("dataset"), *kept)
                       for name, path in files.items()])
    values = checkpointed(rows.unpivot("dataset", kept, "column", "value")
                          .groupBy("dataset", "column", "value").agg(F.count("*").alias("n")))
    kinds = values.groupBy("dataset", "column").agg(
        F.bool_and(F.coalesce(F.col("value").rlike(NUMBER), F.lit(False))).alias("is_number"))
    number = F.when(F.col("is_number"), F.trim("value").try_cast("double"))
    found = values.join(kinds, ["dataset", "column"]).withColumn("number", number)
    return found.groupBy("dataset", "column", "is_number").agg(
        F.count_distinct("number").alias("numbers"), F.count_distinct("value").alias("texts"),
        F.min("number").alias("min"), F.max("number").alias("max"),
        (F.sum(F.col("number") * F.col("n")) / F.sum("n")).alias("mean")).select(
        "dataset", "column", F.when(F.col("is_number"), "number").otherwise("text").alias("kind"),
        F.when(F.col("is_number"), F.col("numbers")).otherwise(F.col("texts")).alias("n_distinct"),
        "min", "max", "mean")


# ------------------------------------------------------------ queries

def weighted_income_share(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated population and share of high incomes by education and sex, with subtotals."""
    return weighted_shares(read_table(spark, tables, "census_income"), ["education", "sex"])


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Census records per data set and income class."""
    census = read_table(spark, tables, "census_income")
    return census.groupBy("dataset", "income").agg(F.count(F.lit(1)).alias("n"))


def balance_classes(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """All positive training records plus a repeatable sample of negative ones."""
    census = load_census(spark, table_path(tables, "census_income"))
    train, _ = split_sets(census)
    return balanced_training(train, seed).drop("label", ml.ROW_ID)


def index_categoricals(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency-ordered index of every categorical value of the training records."""
    census = read_table(spark, tables, "census_income")
    columns = [f for f, t in census.dtypes if t == "string" and f != "dataset"]
    return ml.category_index(census.where(F.col("dataset") == "train"), columns)


def select_features_chi2(spark: SparkSession, tables: str, k: int = 35) -> DataFrame:
    """Chi-squared association of each feature with the label, and the top ``k``."""
    census = load_census(spark, table_path(tables, "census_income"))
    train, _ = split_sets(census)
    strings, integers = _features(census)
    chi = ml.mark_selected(ml.chi2_table(train, strings + integers), k)
    return chi.select("position", "feature", "statistic", "dof", "p_value", "selected")


def naive_bayes_model(spark: SparkSession, tables: str) -> DataFrame:
    """Multinomial naive Bayes parameters fitted on all labelled training records."""
    census = load_census(spark, table_path(tables, "census_income"))
    _, model, _ = naive_bayes_scored(census)
    return ml.naive_bayes_parameters(model, spark)


def evaluate_binary(spark: SparkSession, tables: str) -> DataFrame:
    """AUC of hard naive Bayes predictions on the test records, its error, and accuracy."""
    census = load_census(spark, table_path(tables, "census_income"))
    scored, _, _ = naive_bayes_scored(census)
    return ml.evaluate_binary(scored)


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Naive Bayes predictions against true labels on the test records."""
    census = load_census(spark, table_path(tables, "census_income"))
    scored, _, _ = naive_bayes_scored(census)
    return ml.confusion_matrix(scored)


def decision_tree_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Decision tree trained on balanced training records, applied to the test records."""
    census = load_census(spark, table_path(tables, "census_income"))
    return tree_scored(census, ml.decision_tree())


def random_forest_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Random forest of ten trees trained on balanced records, applied to the test records."""
    census = load_census(spark, table_path(tables, "census_income"))
    return tree_scored(census, ml.random_forest())


def income_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """The whole classification job over the census table."""
    return income_classifier_job(spark, table_path(tables, "census_income"))

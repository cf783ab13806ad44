"""Classification pipeline pieces on Spark ML: balancing, indexing, chi-squared
selection, naive Bayes and trees, and evaluation of hard predictions.

Statistics that drive choices (class sizes, category frequencies, chi-squared
tables) are Spark aggregations; only their small results (a handful of
numbers per feature) reach the driver, where Spark ML keeps fitted models.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

ROW_ID = "_row_id"


# ------------------------------------------------------------ data set

def with_row_identity(df: DataFrame) -> DataFrame:
    """Adds a stable per-row identity for a Parquet scan: file name and row index.

    It keeps exact copies apart (so sampling treats each copy on its own) and
    does not depend on how the scan is split into tasks.
    """
    return df.withColumn(ROW_ID, F.struct(F.col("_metadata.file_name").alias("f"),
                                          F.col("_metadata.row_index").alias("i")))


def binary_label(income: str = "income") -> Column:
    """1.0 when the label text contains ``+``, 0.0 when it contains ``-``, else null."""
    c = F.col(income)
    return F.when(c.contains("+"), F.lit(1.0)).when(c.contains("-"), F.lit(0.0))


def labelled(df: DataFrame, income: str = "income") -> DataFrame:
    """Rows with a binary ``label``; rows whose label text has neither sign are dropped."""
    return df.withColumn("label", binary_label(income)).where(F.col("label").isNotNull())


def split_by_label_pattern(df: DataFrame, label: str = "income") -> tuple[DataFrame, DataFrame]:
    """``(positive, negative)``: rows whose label matches ``%+%``, and rows containing ``-``."""
    return df.where(F.col(label).like("%+%")), df.where(F.col(label).contains("-"))


def feature_columns(df: DataFrame, exclude=("income", "dataset")) -> tuple[list[str], list[str]]:
    """String feature columns then integer feature columns, each in table order."""
    strings = [f.name for f in df.schema.fields
               if isinstance(f.dataType, StringType) and f.name not in exclude]
    integers = [f.name for f in df.schema.fields
                if isinstance(f.dataType, LongType) and f.name not in exclude]
    return strings, integers


def uniform_hash(cols: list, seed: int) -> Column:
    """A value in [0, 1) from a 64-bit hash of ``seed`` and the columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def balance_classes(train: DataFrame, label: str = "label", seed: int = 42,
                    key: list | None = None) -> DataFrame:
    """All positive rows plus a repeatable sample of negatives at rate min(1, pos / neg).

    Each row is kept when a hash of ``seed`` and its ``key`` columns (all
    columns by default; add a row identity to keep copies apart) falls below
    the rate, so the subset is the same on every run. Class sizes come from
    one scalar subquery; no row moves to the driver.
    """
    key = key or train.columns
    counts = train.agg(F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("p"),
                       F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).alias("n"))
    rate = counts.select(F.least(F.lit(1.0), F.try_divide(F.col("p").cast("double"), F.col("n"))))
    keep = (F.col(label) == 1.0) | ((F.col(label) == 0.0)
                                    & (uniform_hash(key, seed) < rate.scalar()))
    return train.where(keep)


# ------------------------------------------------------------ indexing

def category_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, n, index`` of every value of every column.

    ``index`` ranks values within their column by descending count from 0,
    ties by value (code point order). The table is unpivoted into one
    ``(column, value)`` stream and counted with partial aggregation.
    """
    long = df.select(*columns).unpivot([], columns, "column", "value").where(
        F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value"))
    return counts.withColumn("index", (F.row_number().over(rank) - 1).cast("int"))


def indexer(columns: list[str]) -> StringIndexer:
    """Frequency-ordered string indexer (ties alphabetical); rows with unseen values dropped."""
    return StringIndexer(inputCols=columns, outputCols=[f"{c}_idx" for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid="skip")


def assembler(strings: list[str], integers: list[str], out: str = "features") -> VectorAssembler:
    """One vector: indexed string columns first, then integer columns."""
    return VectorAssembler(inputCols=[f"{c}_idx" for c in strings] + integers, outputCol=out)


def prepare(train: DataFrame, strings: list[str], integers: list[str]) -> PipelineModel:
    """Fits the indexer and assembler on ``train``."""
    return Pipeline(stages=[indexer(strings), assembler(strings, integers)]).fit(train)


# ------------------------------------------------------------ chi-squared

# From here on the cube root of a chi-squared value is normal to within rounding of the
# p-value's use, and the sums below would need ever more terms.
NORMAL_FROM_DEGREES = 200_000
_MOST_TERMS = 100_000

def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series below a + 1, continued fraction above."""
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MOST_TERMS):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-17:
                break
        else:
            raise ArithmeticError(f"no upper gamma value found for {a}, {x}")
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, _MOST_TERMS):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    else:
        raise ArithmeticError(f"no upper gamma value found for {a}, {x}")
    return math.exp(log_front) * h


def chi2_survival(statistic: float, dof: int) -> float:
    """Upper tail probability of the chi-squared distribution with ``dof`` degrees."""
    if dof <= 0:
        return 1.0
    if dof >= NORMAL_FROM_DEGREES:
        spread = 2 / (9 * dof)
        z = ((statistic / dof) ** (1 / 3) - (1 - spread)) / math.sqrt(spread)
        return 0.5 * math.erfc(z / math.sqrt(2))
    return _upper_gamma_regularized(dof / 2.0, statistic / 2.0)


@F.pandas_udf(DoubleType())
def _chi2_p_values(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_survival(float(s), int(d)) for s, d in zip(stat, dof)], dtype="float64")


def chi2_table(df: DataFrame, features: list[str], label: str = "label",
               labels=(0.0, 1.0)) -> DataFrame:
    """Pearson chi-squared test of independence of each feature with ``label``.

    Each feature's distinct values are its categories. Returns ``position,
    feature, statistic, dof, p_value`` with one row per feature. Observed
    counts per (feature, value) and class come from one unpivoted
    aggregation; class totals are scalar subqueries, and expected counts use
    row and column totals, so classes a value never occurs with still count.
    """
    positions = {c: i for i, c in enumerate(features)}
    y = F.col(label)
    long = df.select(label, *[F.col(c).cast("string").alias(c) for c in features]) \
        .unpivot([label], features, "feature", "value")
    observed = [F.sum(F.when(y == v, 1).otherwise(0)).cast("double").alias(f"o{i}")
                for i, v in enumerate(labels)]
    per_value = long.groupBy("feature", "value").agg(*observed)
    class_sizes = [df.select(F.sum(F.when(y == v, 1).otherwise(0)).cast("double")).scalar()
                   for v in labels]
    total = df.select(F.count(F.lit(1)).cast("double")).scalar()
    n_v = sum((F.col(f"o{i}") for i in range(len(labels))), F.lit(0.0))
    contrib = F.lit(0.0)
    for i, n_c in enumerate(class_sizes):
        expected = n_v * n_c / total
        contrib = contrib + F.coalesce(
            F.try_divide(F.pow(F.col(f"o{i}") - expected, 2), expected), F.lit(0.0))
    present = sum((F.when(n_c > 0, 1).otherwise(0) for n_c in class_sizes), F.lit(0))
    per_feature = (per_value.withColumn("contrib", contrib).groupBy("feature")
                   .agg(F.sum("contrib").alias("statistic"), F.count(F.lit(1)).alias("k")))
    pos = F.create_map(*[x for c, i in positions.items() for x in (F.lit(c), F.lit(i))])
    out = per_feature.select(
        pos[F.col("feature")].cast("int").alias("position"), "feature", "statistic",
        ((F.col("k") - 1) * (present - 1)).cast("bigint").alias("dof"))
    return out.withColumn("p_value", _chi2_p_values("statistic", "dof"))


def mark_selected(table: DataFrame, k: int) -> DataFrame:
    """Adds ``selected``: among the ``k`` smallest p-values, ties by larger statistic,
    then smaller position. The table has one row per feature."""
    order = Window.orderBy(F.col("p_value"), F.col("statistic").desc(), F.col("position"))
    return table.withColumn("selected", F.row_number().over(order) <= k)


# ------------------------------------------------------------ models

def naive_bayes(smoothing: float = 1.0, features: str = "features") -> NaiveBayes:
    """Multinomial naive Bayes."""
    return NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol=features)


def decision_tree(max_bins: int = 64, max_depth: int = 5, seed: int = 42) -> DecisionTreeClassifier:
    """Decision tree over the assembled features; indexed columns act as categories."""
    return DecisionTreeClassifier(maxBins=max_bins, maxDepth=max_depth, seed=seed)


def random_forest(trees: int = 10, max_bins: int = 64, max_depth: int = 5,
                  subsample: float = 1.0, seed: int = 42) -> RandomForestClassifier:
    """Random forest; each tree is drawn from all training rows."""
    return RandomForestClassifier(numTrees=trees, maxBins=max_bins, maxDepth=max_depth,
                                  subsamplingRate=subsample, seed=seed)


def select_features(positions: list[int], features: str = "features",
                    out: str = "selected") -> VectorSlicer:
    """Keeps the given vector positions (in ascending order)."""
    return VectorSlicer(inputCol=features, outputCol=out, indices=sorted(positions))


def classify(train: DataFrame, test: DataFrame, classifier, strings: list[str],
             integers: list[str], select: list[int] | None = None) -> DataFrame:
    """Fits indexing, assembling, optional feature selection and ``classifier`` on
    ``train`` (which needs a ``label`` column) and scores ``test``.

    Test rows with string values unseen in training are dropped. Returns the
    scored test rows with ``label`` and ``prediction``.
    """
    stages = [indexer(strings), assembler(strings, integers)]
    if select is not None:
        stages.append(select_features(select))
        classifier = classifier.setFeaturesCol("selected")
    model = Pipeline(stages=stages + [classifier]).fit(train)
    return model.transform(test)


def naive_bayes_parameters(model, spark) -> DataFrame:
    """``label, position, log_prior, log_prob`` of a fitted naive Bayes model."""
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray().tolist()
    labels = [float(x) for x in range(len(pi))]
    rows = [(labels[c], j, pi[c], theta[c][j]) for c in range(len(pi)) for j in range(len(theta[c]))]
    return spark.createDataFrame(rows, "label double, position int, log_prior double, log_prob double")


# ------------------------------------------------------------ evaluation

def evaluate_binary(predictions: DataFrame, label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """``auc, error, accuracy`` of hard 0/1 predictions in one aggregation.

    The ROC curve of hard predictions has one inner point, so its area is
    ``(TPR + TNR) / 2``; ``error = 1 - auc``.
    """
    p, y = F.col(prediction), F.col(label)
    agg = predictions.agg(
        F.sum(F.when((p == 1.0) & (y == 1.0), 1).otherwise(0)).alias("tp"),
        F.sum(F.when(y == 1.0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when((p == 0.0) & (y == 0.0), 1).otherwise(0)).alias("tn"),
        F.sum(F.when(y == 0.0, 1).otherwise(0)).alias("neg"),
        F.sum(F.when(p == y, 1).otherwise(0)).alias("hit"),
        F.count(F.lit(1)).alias("n"))
    auc = (F.try_divide(F.col("tp").cast("double"), F.col("pos"))
           + F.try_divide(F.col("tn").cast("double"), F.col("neg"))) / 2
    return agg.select(auc.alias("auc"), (1 - auc).alias("error"),
                      F.try_divide(F.col("hit").cast("double"), F.col("n")).alias("accuracy"))


def confusion_matrix(predictions: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts of prediction by label; both predictions 0.0 and 1.0 are always present."""
    spark = predictions.sparkSession
    cells = predictions.groupBy(F.col(prediction).alias("prediction")).agg(
        F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).cast("bigint").alias("label_0"),
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("label_1"))
    both = spark.createDataFrame([(0.0,), (1.0,)], "prediction double")
    return both.join(cells, "prediction", "left").fillna(0, ["label_0", "label_1"])

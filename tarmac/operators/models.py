"""Category dictionaries, the linear and random-forest delay models, splits and metrics.

Models are MLlib pipelines, so fitting runs as distributed aggregations and
only coefficients or trees come back to the driver. The category dictionaries
hold one entry per distinct carrier or airport.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import ratio

TRAIN = "train"
TEST = "test"


def fit_category_index(df: DataFrame, col: str, handle_invalid: str = "error") -> StringIndexerModel:
    """Number the labels of ``col`` by descending frequency, ties alphabetically.

    Adds ``<col>_indexed`` when applied. Unseen labels raise unless
    ``handle_invalid`` is 'skip' or 'keep'.
    """
    indexer = StringIndexer(
        inputCol=col,
        outputCol=f"{col}_indexed",
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    return indexer.fit(df.where(F.col(col).isNotNull()))


def category_index_table(df: DataFrame, col: str, index_col: str, count_col: str = "rows") -> DataFrame:
    """The dictionary as a table: ``col, rows, index_col``, with the same order as StringIndexer.

    Counts are one ``groupBy``; the numbering window runs over one row per
    label, never over the input rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    w = Window.orderBy(F.col(count_col).desc(), F.col(col).asc())
    return counts.withColumn(index_col, (F.row_number().over(w) - 1).cast("int"))


def assemble_features(cols: Sequence[str]) -> VectorAssembler:
    """Pack ``cols`` into a ``features`` vector."""
    return VectorAssembler(inputCols=list(cols), outputCol="features")


def fit_linear(training: DataFrame, key: str = "carrier", label: str = "arr_delay",
               handle_invalid: str = "error") -> PipelineModel:
    """Least squares ``label ~ b0 + b1 * index(key) + b2 * month``, no penalty.

    The category index is used as a number, so every key gets a parallel
    line over the months. The normal-equation solver gives the exact fit.
    """
    indexer = StringIndexer(
        inputCol=key, outputCol=f"{key}_indexed", stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    model = Pipeline(stages=[
        indexer,
        assemble_features([f"{key}_indexed", "month"]),
        LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                         regParam=0.0, elasticNetParam=0.0, fitIntercept=True),
    ])
    return model.fit(training)


def linear_coefficients(model: PipelineModel) -> tuple[float, float, float]:
    """``(b0, b1, b2)`` of a model from :func:`fit_linear`."""
    lr = model.stages[-1]
    return float(lr.intercept), float(lr.coefficients[0]), float(lr.coefficients[1])


def fit_forest(indexed_source: DataFrame, training: DataFrame, key: str = "airport",
               label: str = "arr_delay", trees: int = 50, depth: int = 7, max_bins: int = 512,
               seed: int = 42, partitions: int | None = None, handle_invalid: str = "error") -> PipelineModel:
    """Random-forest regression on ``[index(key), month]``, the index categorical.

    The dictionary is fitted on ``indexed_source`` (before incomplete rows are
    dropped) and the trees on ``training``. ``maxBins`` grows to the number of
    labels, as a categorical feature needs one bin per category. The training
    rows are dealt out by a hash of all their columns, so a busy airport is
    spread over all tasks, and sorted within partitions, which makes the forest
    identical for any input partitioning. ``partitions`` is the session's number
    of shuffle partitions unless given.
    ``handle_invalid`` decides what scoring does with an unseen key.
    """
    index = fit_category_index(indexed_source, key, handle_invalid)
    bins = max(max_bins, len(index.labels))
    indexed = index.transform(training.where(F.col(key).isNotNull()))
    count = partitions or int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = indexed.repartition(count, *training.columns).sortWithinPartitions(*training.columns)
    assembler = assemble_features([f"{key}_indexed", "month"])
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
        maxBins=bins, seed=seed,
    )
    forest_model = forest.fit(assembler.transform(laid_out))
    return PipelineModel(stages=[index, assembler, forest_model])


def fit_carrier_airport(training: DataFrame, label: str = "arr_delay") -> PipelineModel:
    """Least squares on carrier, airport and calendar month, each with an effect per value.

    The dictionaries are part of the model. A value that was not in ``training``
    gets no effect of its own.
    """
    keys = ["carrier", "airport"]
    indexed = [f"{k}_indexed" for k in keys]
    effects = [f"{k}_effect" for k in (*keys, "month")]
    return Pipeline(stages=[
        StringIndexer(inputCols=keys, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[*indexed, "month"], outputCols=effects, handleInvalid="keep"),
        VectorAssembler(inputCols=effects, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label),
    ]).fit(training)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` with either model."""
    return model.transform(df)


def train_test_split(df: DataFrame, keys: Sequence[str] = ("year", "month", "carrier", "airport"),
                     train: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a hash of ``seed`` and ``keys``.

    Unlike ``randomSplit`` the assignment does not depend on partitioning or
    row order: equal keys always land on the same side.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(10_000))
    cut = int(round(train * 10_000))
    return df.withColumn("split", F.when(bucket < cut, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def evaluate_model(scored: DataFrame, label: str = "arr_delay", prediction: str = "prediction") -> DataFrame:
    """One row ``n, rmse, mae, r2`` from scored rows, in a single aggregate.

    ``r2`` is null if all labels are equal.
    """
    e = F.col(label) - F.col(prediction)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(label).alias("_var"),
    )
    return stats.select(
        F.col("n").cast("long").alias("n"),
        F.sqrt("_mse").alias("rmse"),
        "mae",
        (1 - ratio("_sse", F.col("_var") * F.col("n"))).alias("r2"),
    )

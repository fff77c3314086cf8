"""Model preparation and training on Spark: min-max scaling, a seeded split
and a random-forest direction classifier (MLlib, trained on the executors).

The scaler's fit is a one-row aggregate kept apart from the transform, so the
same minima and maxima can be applied to any other rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_minmax(df: DataFrame, columns) -> DataFrame:
    """The fitted scaler: one row per column with its minimum and maximum."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    parts = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__min").alias("min"),
                      F.col(f"{c}__max").alias("max")) for c in columns]
    return wide.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def apply_minmax(df: DataFrame, fit: DataFrame, columns) -> DataFrame:
    """(x - min) / (max - min) per column, 0 when max equals min.

    The fit holds one row per column, so its values are read once and become
    literals of a narrow projection (no join, no shuffle).
    """
    params = {r["column"]: (r["min"], r["max"]) for r in fit.collect()}
    exprs = {}
    for c in columns:
        lo, hi = params[c]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(exprs)


def seeded_split(df: DataFrame, key_cols, seed: int = 42, test_share: float = 0.2,
                 part_col: str = "part") -> DataFrame:
    """'train' or 'test' from a hash of the seed and the row key only, so the
    split is stable under repartitioning, row order and added rows."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = F.pmod(h, F.lit(1_000_000)) / 1_000_000.0
    return df.withColumn(part_col, F.when(u < test_share, "test").otherwise("train"))


def fit_direction_forest(train: DataFrame, features, label: str = "price_up", num_trees: int = 100,
                         seed: int = 42, max_depth: int = 12) -> PipelineModel:
    """Assemble the features and fit a random-forest classifier of ``num_trees`` trees.

    Each row's node in every tree is kept from level to level. Otherwise every
    level would lead every row down from the root again. The trees are the same.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="skip")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=num_trees,
                                    seed=seed, maxDepth=max_depth, cacheNodeIds=True,
                                    checkpointInterval=-1, predictionCol="_prediction",
                                    probabilityCol="_probability", rawPredictionCol="_raw")
    labeled = train.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, forest]).fit(labeled)


def predict_direction(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with an integer ``prediction`` column."""
    out = model.transform(rows)
    return out.withColumn("prediction", F.col("_prediction").cast("int")).drop(
        "_features", "_prediction", "_probability", "_raw")


def holdout_accuracy(predictions: DataFrame, label: str = "price_up") -> float:
    """The share of rows whose prediction equals the label."""
    row = predictions.agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("a")).first()
    return float(row["a"]) if row and row["a"] is not None else float("nan")

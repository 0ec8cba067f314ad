"""A quantile regression forest (Meinshausen, 2006), whose one fit gives any quantile.

An MLlib random forest gives every row one leaf per
tree. Each (tree, leaf) keeps a fixed-size grid of its training labels' quantiles, so
scoring joins rows x trees, never rows x training rows; a row's predictive distribution
pools its leaves' grids with equal weight per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.sources.bundle import read_json as _read_json
from tabreg.sources.bundle import write_json as _write_json


@dataclass
class QuantileForest:
    forest: RandomForestRegressionModel
    grid_size: int
    grids: DataFrame  # (tree int, leaf double, grid array<double>)

    def predict(self, df: DataFrame, key: str, quantiles: list[float],
                features: str = "features") -> DataFrame:
        """(key, q_<i>) per distinct key: quantiles of the pooled leaf grids of its row."""
        leaves = self.forest.copy().setFeaturesCol(features).setLeafCol("__leaves") \
            .setPredictionCol("__mean").transform(df.select(key, features))
        per_tree = leaves.select(key, F.posexplode(_vector_to_array("__leaves"))
                                 .alias("tree", "leaf"))
        pooled = per_tree.join(self.grids, ["tree", "leaf"], "inner") \
            .groupBy(key).agg(F.array_sort(F.flatten(F.collect_list("grid"))).alias("v"))
        n = F.size("v")
        cols = []
        for i, q in enumerate(quantiles):
            # Linear interpolation between the order statistics of the pooled sample.
            pos = (n - 1).cast("double") * F.lit(q)
            lo = F.floor(pos).cast("int")
            frac = pos - lo
            a = F.element_at("v", lo + 1)
            b = F.element_at("v", F.least(lo + 2, n))
            cols.append((a + (b - a) * frac).alias(f"q{i}"))
        return pooled.select(key, *cols)

    def save(self, path: str) -> None:
        self.forest.write().overwrite().save(f"{path}/forest")
        self.grids.write.mode("overwrite").parquet(f"{path}/grids")
        _write_json(path, "forest.json", {"grid_size": self.grid_size})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QuantileForest":
        meta = _read_json(path, "forest.json")
        return cls(RandomForestRegressionModel.load(f"{path}/forest"), meta["grid_size"],
                   spark.read.parquet(f"{path}/grids"))


def _vector_to_array(c: str) -> F.Column:
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(c))


def fit_quantile_forest(train: DataFrame, seed: int = 42, grid_size: int = 21,
                        features: str = "features", label: str = "y",
                        accuracy: int = 10_000, **forest_params) -> QuantileForest:
    """MLlib forest (default settings unless given) plus per-leaf label quantile grids."""
    forest = RandomForestRegressor(featuresCol=features, labelCol=label, seed=seed,
                                   leafCol="__leaves", **forest_params).fit(train)
    # Midpoints of equal shares: the grid's quantiles are then those of the leaf's labels.
    probs = [(i + 0.5) / grid_size for i in range(grid_size)]
    leaves = forest.transform(train.select(features, label)).select(
        label, F.posexplode(_vector_to_array("__leaves")).alias("tree", "leaf"))
    grids = leaves.groupBy("tree", "leaf").agg(
        F.percentile_approx(label, probs, accuracy).alias("grid"))
    grids = grids.select(F.col("tree").cast("int"), "leaf",
                         F.col("grid").cast("array<double>")).cache()
    grids.count()
    forest = forest.copy().setLeafCol("")
    return QuantileForest(forest, grid_size, grids)


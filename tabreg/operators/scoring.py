"""Scoring with a saved price bundle: clean, feature, align, predict, invert, report.

Every step uses state fitted at training time, so a row scores the same alone, in any
batch, or after the bundle is saved and reloaded. Scoring is a narrow plan (projections and
model transforms); only the quantile forest's leaf pooling shuffles, by row id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg import presets as P
from tabreg.operators import cleaning as C
from tabreg.operators import features as FE
from tabreg.operators.boosting import BoostedTrees, load_boosted, save_boosted, with_estimates
from tabreg.operators.quantiles import QuantileForest
from tabreg.functions.exprs import col
from tabreg.operators.training import LinearFit
from tabreg.sources.bundle import bundle_exists, read_json, write_json

POINT_KINDS = ("linear", "random_forest", "gradient_boosting", "quantile_forest")


@dataclass
class PriceBundle:
    """A fitted price model with its preparation state and metadata."""

    model_name: str
    kind: str
    target_transform: str
    cleaning: C.CleaningValues
    vocab: FE.Vocabulary
    feature_means: list[float]
    linear: LinearFit | None = None
    tree: object = None
    #: 'mean' and, for intervals, 'lower' and 'upper'.
    boosted: dict[str, BoostedTrees] | None = None
    qforest: QuantileForest | None = None
    metrics: dict = field(default_factory=dict)
    params: dict = field(default_factory=dict)
    random_state: int = P.SEED
    interval_level: float = 0.9

    @property
    def interval_kind(self) -> str:
        if self.qforest is not None:
            return "native_quantiles"
        if self.boosted is not None and {"lower", "upper"} <= set(self.boosted):
            return "quantile_models"
        return "none"

    @property
    def has_intervals(self) -> bool:
        return self.interval_kind != "none"

    def feature_names(self) -> list[str]:
        return FE.model_feature_names(self.vocab)

    # Persistence -------------------------------------------------------------------------

    def save(self, path: str) -> None:
        if self.tree is not None:
            self.tree.write().overwrite().save(f"{path}/model")
        if self.boosted is not None:
            save_boosted(SparkSession.getActiveSession(), self.boosted, f"{path}/boosted")
        if self.qforest is not None:
            self.qforest.save(f"{path}/qforest")
        meta = {
            "model_name": self.model_name, "kind": self.kind,
            "target_transform": self.target_transform,
            "metrics": self.metrics, "random_state": self.random_state,
            "interval_kind": self.interval_kind, "interval_level": self.interval_level,
            "params": self.params, "feature_names": self.feature_names(),
            "feature_means": self.feature_means, "cleaning": self.cleaning.to_json(),
            "vocabulary": self.vocab.to_json(),
            "linear": None if self.linear is None else self.linear.to_json(),
        }
        write_json(path, "metadata.json", meta)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceBundle":
        if not bundle_exists(spark, path):
            raise FileNotFoundError(f"no saved price bundle at {path}")
        m = read_json(path, "metadata.json")
        tree = RandomForestRegressionModel.load(f"{path}/model") if m["kind"] == "random_forest" else None
        boosted = load_boosted(spark, f"{path}/boosted") if m["kind"] == "gradient_boosting" else None
        qforest = QuantileForest.load(spark, f"{path}/qforest") if m["interval_kind"] == "native_quantiles" else None
        return cls(model_name=m["model_name"], kind=m["kind"],
                   target_transform=m["target_transform"],
                   cleaning=C.CleaningValues.from_json(m["cleaning"]),
                   vocab=FE.Vocabulary.from_json(m["vocabulary"]),
                   feature_means=list(m["feature_means"]),
                   linear=None if m["linear"] is None else LinearFit.from_json(m["linear"]),
                   tree=tree, boosted=boosted, qforest=qforest, metrics=m["metrics"],
                   params=m["params"], random_state=m["random_state"],
                   interval_level=m["interval_level"])

    # Scoring -----------------------------------------------------------------------------

    def _featured(self, raw: DataFrame, carry: list[str]) -> tuple[DataFrame, list[F.Column]]:
        """Raw rows (missing tokens already null) as featured rows with their nominal columns, and the carry columns.

        Carry columns keep their raw values and types: they ride through cleaning under
        private names, so an imputed or dropped field is still carried as it arrived.
        """
        tags = [f"__carry{i}" for i in range(len(carry))]
        tagged = raw.select("*", *[col(c).alias(t) for c, t in zip(carry, tags)])
        spec = C.CleaningSpec(id_cols=(P.ID_COL, P.PARCEL_COL, *tags))
        cleaned = C.apply_cleaning(tagged, self.cleaning, spec)
        featured = FE.build_featured(cleaned, self.vocab, carry=[*tags, *self.vocab.columns])
        return featured, [F.col(t).alias(c) for c, t in zip(carry, tags)]

    def prepare(self, raw: DataFrame, carry: list[str], unfilled: bool = False) -> DataFrame:
        """Raw rows (missing tokens already null) -> carry columns + filled feature array `x`.

        With `unfilled`, `raw_x` holds the features before null ones are filled.
        """
        featured, carried = self._featured(raw, carry)
        means = F.array(*[F.lit(float(m)) for m in self.feature_means])
        raw_x = FE.feature_vector(featured)
        x = F.zip_with(raw_x, means, lambda v, m: F.coalesce(v, m))
        return featured.select(*carried, x.alias("x"), *([raw_x.alias("raw_x")] if unfilled else []))

    def linear_estimates(self, raw: DataFrame, carry: list[str]) -> DataFrame:
        """Carry columns and the linear model's `p`, as `predict_model_space` gives it, without the array `x`.

        At most one indicator of a nominal column is 1, so the column adds its level's coefficient.
        """
        featured, carried = self._featured(raw, carry)
        plain = P.BASE_FEATURES + P.DERIVED_FEATURES
        weights = dict(zip(self.vocab.kept(), self.linear.coefficients[len(plain):]))
        p = F.lit(float(self.linear.intercept))
        for name, mean, weight in zip(plain, self.feature_means, self.linear.coefficients):
            p += F.coalesce(col(name).cast("double"), F.lit(float(mean))) * F.lit(float(weight))
        for c in self.vocab.columns:
            of_level = [F.lit(v) for level in self.vocab.levels.get(c, [])[1:] for v in (level, float(weights[c, level]))]
            if of_level:
                p += F.coalesce(F.try_element_at(F.create_map(*of_level), col(c)), F.lit(0.0))
        return featured.select(*carried, p.alias("p"))

    def _invert(self, c: F.Column) -> F.Column:
        return F.expm1(c) if self.target_transform == "log1p" else c

    def predict_model_space(self, prepared: DataFrame, key: str) -> DataFrame:
        """Point estimate in model space (log or raw), column `p`."""
        if self.linear is not None:
            return prepared.withColumn("p", self.linear.predict(F.col("x")))
        if self.tree is not None:
            vec = prepared.withColumn("__features", array_to_vector(F.col("x")))
            t = self.tree.copy().setFeaturesCol("__features").setPredictionCol("p")
            return t.transform(vec).drop("__features")
        if self.boosted is not None:
            return with_estimates(prepared, {"p": self.boosted["mean"]})
        if self.qforest is not None:
            vec = prepared.withColumn("__features", array_to_vector(F.col("x")))
            q = self.qforest.predict(vec, key, [0.5], features="__features")
            return prepared.join(q.withColumnRenamed("q0", "p"), key, "left")
        raise ValueError("bundle holds no point model")

    def predict(self, prepared: DataFrame, key: str) -> DataFrame:
        """Adds predicted, lower and upper in dollars (bounds null without intervals)."""
        if self.boosted is not None and self.has_intervals:
            names = {"p": "mean", "__lo": "lower", "__hi": "upper"}
            return self._in_dollars(with_estimates(prepared, {c: self.boosted[m] for c, m in names.items()}))
        out = self.predict_model_space(prepared, key)
        if self.qforest is not None:
            vec = out.withColumn("__features", array_to_vector(F.col("x")))
            q = self.qforest.predict(vec, key, [0.05, 0.95], features="__features")
            out = out.join(q.withColumnRenamed("q0", "__lo").withColumnRenamed("q1", "__hi"),
                           key, "left")
            return self._in_dollars(out)
        return self.without_bounds(out)

    def without_bounds(self, out: DataFrame) -> DataFrame:
        """`predict` for estimates `p` of a model that has no intervals."""
        none = F.lit(None).cast("double")
        return self._in_dollars(out.withColumns({"__lo": none, "__hi": none}))

    def _in_dollars(self, out: DataFrame) -> DataFrame:
        return out.withColumn("predicted", self._invert(F.col("p"))) \
            .withColumn("lower", self._invert(F.col("__lo"))) \
            .withColumn("upper", self._invert(F.col("__hi"))) \
            .drop("p", "__lo", "__hi")


def feature_means(frame: DataFrame, p: int) -> list[float]:
    """Training means of each feature over rows where it is present (0 when never present)."""
    row = frame.agg(*[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(p)]).first()
    return [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(p)]


def score_raw(bundle: PriceBundle, raw: DataFrame, carry: list[str],
              key: str = P.ID_COL) -> DataFrame:
    """Score raw rows: carry columns plus predicted / lower / upper in dollars."""
    if bundle.linear is not None:
        return bundle.without_bounds(bundle.linear_estimates(raw, carry))
    prepared = bundle.prepare(raw, carry)
    return bundle.predict(prepared, key).drop("x")


def feature_drift(bundle: PriceBundle, raw: DataFrame) -> list[tuple[str, str]]:
    """('missing' | 'extra', feature): indicator columns that only the bundle or only `raw` has.

    An extra level has no column in the model and scores as the baseline level.
    """
    own = FE.fit_vocabulary(C.apply_cleaning(raw, bundle.cleaning))
    seen = {(c, level) for c in own.columns for level in own.levels[c]}
    known = {(c, level) for c in bundle.vocab.columns for level in bundle.vocab.levels[c]}
    return ([("missing", f"{c}_{level}") for c, level in sorted(set(bundle.vocab.kept()) - seen)]
            + [("extra", f"{c}_{level}") for c, level in sorted(seen - known)])


def feature_alignment(bundle: PriceBundle, raw: DataFrame) -> DataFrame:
    """feature, status, row_count: the model's features beside those that the rows of `raw` yield.

    An indicator is 'matched' if both have its level, 'missing' (0 in every row) if only the
    model has it and 'extra' (dropped) if only the rows have it. A column's baseline level has no
    indicator. Plain columns have no row count.
    """
    spark = raw.sparkSession
    columns = bundle.vocab.columns
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("level")) for c in columns]))
    found = (C.apply_cleaning(raw, bundle.cleaning).select(levels.alias("e")).select("e.*").where("level is not null")
             .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("row_count")))
    known = spark.createDataFrame([(c, level, i > 0) for c in columns for i, level in enumerate(bundle.vocab.levels[c])],
                                  "column_name string, level string, expected boolean")
    status = (F.when(F.col("expected").isNull(), "extra").when(F.col("row_count").isNull(), "missing")
              .otherwise("matched"))
    indicators = known.join(found, ["column_name", "level"], "full").where("expected is null or expected").select(
        F.concat_ws("_", "column_name", "level").alias("feature"), status.alias("status"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    plain = spark.createDataFrame([(c, "matched", None) for c in P.BASE_FEATURES + P.DERIVED_FEATURES],
                                  "feature string, status string, row_count bigint")
    return plain.unionByName(indicators)


def score_differences(one: PriceBundle, other: PriceBundle, raw: DataFrame) -> DataFrame:
    """rows, mismatches: how many rows of `raw` the two bundles give another price or interval.

    Copies of a sale count once; they are dropped when only the prices are left to move.
    """
    def scores(bundle: PriceBundle, name: str) -> DataFrame:
        return score_raw(bundle, raw, [P.ID_COL]).dropDuplicates([P.ID_COL]).select(
            P.ID_COL, F.struct("predicted", "lower", "upper").alias(name))

    return scores(one, "a").join(scores(other, "b"), P.ID_COL, "full").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(~F.col("a").eqNullSafe(F.col("b"))).cast("long").alias("mismatches"))


def coverage_and_errors(report: DataFrame) -> dict:
    """Interval coverage, MAE and MAPE over rows with a known price (a scoring check)."""
    r = report.where(F.col("actual_price").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("error"))).alias("mae"),
        F.avg("error_pct").alias("mape"),
        (F.avg(F.when(F.col("price_lower").isNotNull() & F.col("price_upper").isNotNull(),
                      ((F.col("actual_price") >= F.col("price_lower"))
                       & (F.col("actual_price") <= F.col("price_upper"))).cast("double")))
         * 100.0).alias("coverage_pct")).first()
    return r.asDict()


"""Shared stage builders for the sale-record jobs: raw read, cleaning, features, model frame.

Each builder is lazy: it returns DataFrames over the given tables plus the model-sized
state (fill values, level vocabulary) that was fitted on them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg import presets as P
from tabreg.functions.exprs import col, fold_number, split_label
from tabreg.operators import cleaning as C
from tabreg.operators import features as FE
from tabreg.operators.scoring import feature_means
from tabreg.session import checkpoint_root, spread
from tabreg.sources.tables import read_table, table_path


def raw_sales(spark: SparkSession, sf_dir: str, table: str = "home_sales") -> DataFrame:
    """Raw sale records with the declared schema and missing-value tokens as null."""
    return C.null_missing_tokens(spread(read_table(spark, sf_dir, table)))


@dataclass
class Prepared:
    cleaning: C.CleaningValues
    vocab: FE.Vocabulary
    cleaned: DataFrame
    featured: DataFrame

    def feature_names(self) -> list[str]:
        return FE.model_feature_names(self.vocab)


def prepare_sales(spark: SparkSession, sf_dir: str) -> Prepared:
    """Fit cleaning and the level vocabulary on home_sales; clean and feature it."""
    raw = raw_sales(spark, sf_dir)
    values = C.fit_cleaning(raw)
    cleaned = C.apply_cleaning(raw, values)
    vocab = FE.fit_vocabulary(cleaned)
    return Prepared(values, vocab, cleaned, FE.build_featured(cleaned, vocab))


def with_split(df: DataFrame, seed: int = P.SEED) -> DataFrame:
    """Add `split` ('train' / 'test') and `fold` (0..4 on train rows) from the id hash."""
    idc = col(P.ID_COL)
    split = split_label(idc, seed, P.TEST_PERCENT)
    return df.withColumns({
        "split": split,
        "fold": F.when(split == "train", fold_number(idc, seed, P.N_FOLDS)),
    })


def model_frame(featured: DataFrame, complete_only: bool = True) -> DataFrame:
    """(order_no, split, fold, x, y, sale_price) with y = log(1 + sale_price).

    With `complete_only`, rows whose features or target hold a null are left out, as the
    least squares fits require.
    """
    df = with_split(featured).select(
        col(P.ID_COL), "split", "fold", FE.feature_vector(featured).alias("x"),
        F.log1p(col(P.TARGET)).alias("y"), col(P.TARGET).alias("price"))
    return complete_rows(df) if complete_only else df


def complete_rows(frame: DataFrame) -> DataFrame:
    """The rows of a model frame with no null among their features and target."""
    return frame.where(F.forall("x", lambda v: v.isNotNull()) & F.col("y").isNotNull())


def stored_frame(featured: DataFrame) -> DataFrame:
    """`model_frame` of every row, written to the work folder once and read from there.

    Fits pass over the frame many times. Its mostly zero features take little room as Parquet, while
    a cached partition is many times the size of the records it came from.
    """
    frame = model_frame(featured, complete_only=False)
    path = f"{checkpoint_root(featured.sparkSession)}/model-frame-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return featured.sparkSession.read.schema(frame.schema).parquet(path)


def filled_frame(featured: DataFrame, whole: bool = False) -> tuple[DataFrame, list[float]]:
    """`model_frame` of every row, null features replaced by their training means, and the means.

    With `whole`, every row is a training row.
    """
    return fill_features(model_frame(featured, complete_only=False), whole)


def fill_features(frame: DataFrame, whole: bool = False) -> tuple[DataFrame, list[float]]:
    """The same for a model frame that is there already."""
    if whole:
        frame = frame.withColumn("split", F.lit("train"))
    means = feature_means(frame.where(col("split") == "train"), len(frame.first()["x"]))
    filled = F.zip_with("x", F.array(*map(F.lit, means)), lambda v, m: F.coalesce(v, m))
    return frame.withColumn("x", filled), means


def sales_path(sf_dir: str) -> str:
    return table_path(sf_dir, "home_sales")

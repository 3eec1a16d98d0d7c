"""Fair-price estimates for active listings, learned from completed sales.

Training rows are sales (one per transaction, with a price) joined to the sold listing's
make, model, year, mileage and condition. The model is a regularised linear regression on
the log of the sale price, with one-hot make, make-model and condition, vehicle age,
log mileage and a used flag, fitted with Spark ML. With up to 4096 features Spark forms the
normal equations in one distributed aggregation over the training rows; with more it takes up to
100 passes of gradient steps.
Estimates are made for every active listing.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import AS_OF
from marketlake.operators.dedup import transactions_dedup
from marketlake.plans.silver import listings_current
from marketlake.sources.tables import read_table

CATEGORICAL = ["make", "make_model", "condition_label"]
NUMERIC = ["age", "age_sq", "log_km", "km_missing", "used"]


def features(listings: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Model inputs derived from listing attributes."""
    age = (F.lit(as_of.year) - F.col("year")).cast("double")
    return listings.withColumns({
        "make_model": F.concat_ws("|", "make", "model"),
        "condition_label": F.coalesce(F.col("condition"), F.lit("unknown")),
        "age": age,
        "age_sq": age * age,
        "log_km": F.log1p(F.coalesce(F.col("mileage"), F.lit(0)).cast("double")),
        "km_missing": F.col("mileage").isNull().cast("double"),
        "used": F.coalesce(F.col("is_used"), F.lit(False)).cast("double"),
    })


def training_rows(transactions: DataFrame, listings: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """One row per priced sale with the sold listing's features and the log sale price."""
    sales = (transactions_dedup(transactions).filter(F.col("sale_price") > 0)
             .select("listing_id", F.log(F.col("sale_price").cast("double")).alias("label")))
    return features(listings, as_of).join(sales, "listing_id", "inner")


def fit_price_model(train: DataFrame, reg_param: float = 0.05) -> PipelineModel:
    # One indexer for all categorical columns: their vocabularies are learned in one pass.
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                   elasticNetParam=0.0, maxIter=100, solver="auto"))
    return Pipeline(stages=stages).fit(train)


def estimate(model: PipelineModel, listings: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Estimated fair price for each listing, with the asking price's gap to it."""
    scored = model.transform(features(listings, as_of))
    est = F.exp(F.col("prediction"))
    return scored.select(
        "listing_id", "make", "model", "year", "mileage", "condition",
        F.col("price").alias("asking_price"),
        est.cast("decimal(12,2)").alias("estimated_price"),
        ((F.col("price").cast("double") - est) * F.lit(100.0) / est).alias("price_gap_pct"))


def absolute_error(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Mean absolute error in euros of a model on labelled rows, with the median price for scale."""
    scored = model.transform(rows)
    actual, predicted = F.exp("label"), F.exp("prediction")
    return scored.agg(F.avg(F.abs(actual - predicted)).alias("mae"),
                      F.median(actual).alias("median_price"),
                      F.count(F.lit(1)).alias("rows"))


def price_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = listings_current(read_table(spark, tables_dir, "listing_dumps"))
    model = fit_price_model(training_rows(read_table(spark, tables_dir, "transactions"), listings))
    return estimate(model, listings.filter(F.col("is_active")))

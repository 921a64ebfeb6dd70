"""Used-car price prediction: ridge regression of log price on listing and car features.

Each feature value, such as a car model or mileage bin, multiplies the price by a learned factor. Features are hashed
into a fixed number of buckets, so model size is independent of cardinality. Unseen values usually hash to buckets with
zero weight.
"""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat_ws,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    unwrap_udt,
    zip_with,
)

from motorlake.functions.columns import array_literal
from motorlake.functions.conditions import holds
from motorlake.functions.dates import date_key
from motorlake.functions.parsing import first_number
from motorlake.operators.joins import splittable_join
from motorlake.session import cached, create_local_df

LISTING_FEATURES = ("owner", "seller_type", "region")
CAR_CATEGORICAL_FEATURES = ("model", "fuel", "transmission", "seats")
# Numeric car features, mapped to the number of log-scale bins per doubling.
CAR_NUMERIC_FEATURES = {"km_driven": 1, "engine": 3, "max_power": 3}
NUM_HASH_BUCKETS = 512
RIDGE_REG_PARAM = 1e-3
# Log prices are clamped to +/- this value so that exp() stays finite and positive.
MAX_LOG_PRICE = 700.0


def is_past_sale(sold_before: date) -> Column:
    """Return a non-null predicate for sales fact rows sold before ``sold_before`` at a positive, finite price."""
    price = col("original_selling_price")
    is_past = col("sold_date_key") < date_key(lit(sold_before))
    return holds(is_past & (price > 0) & (price < float("inf")))


def select_listings_to_price(
    fact_sales: DataFrame, past_sale_condition: Column
) -> DataFrame:
    """Return one row per listing with no past sale, with its maximum price as ``listed_price``."""
    listings = fact_sales.groupBy("sales_id").agg(
        F.max(past_sale_condition).alias("has_past_sale"),
        F.max("original_selling_price").alias("listed_price"),
        *(F.max(name).alias(name) for name in ("car_id", *LISTING_FEATURES)),
    )
    return listings.filter("NOT has_past_sale").drop("has_past_sale")


def fit_price_model(past_sales: DataFrame, dim_cars: DataFrame) -> DataFrame:
    """Fit the model and return the ``weight`` per hash bucket (``slot``), with the intercept first, at slot -1.

    Sales with identical features are averaged and weighted by count, so the regression trains on distinct feature
    combinations rather than individual sales. The result is empty if there are no sales.
    """
    label = avg(log("original_selling_price")).alias("label")
    grouped_sales = (
        _add_feature_terms(past_sales, dim_cars)
        .groupBy("traits")
        .agg(label, F.count("*").alias("weight"))
    )
    weights = []
    with cached(_hash_features(grouped_sales)) as training_df:
        if not training_df.isEmpty():
            model = LinearRegression(
                weightCol="weight", regParam=RIDGE_REG_PARAM, solver="normal"
            ).fit(training_df)
            # Round to six decimals to remove floating-point noise caused by task completion order.
            weights = [
                round(float(weight), 6)
                for weight in (model.intercept, *model.coefficients.toArray())
            ]
    return create_local_df(
        past_sales.sparkSession, enumerate(weights, -1), "slot int, weight double"
    )


def predict_prices(
    listings: DataFrame, dim_cars: DataFrame, model: DataFrame
) -> DataFrame:
    """Add ``predicted_price``, which is null only if the model had no training data."""
    weights = [weight for _, weight in sorted(model.collect())]
    if not weights:
        return listings.withColumn("predicted_price", lit(None).cast("double"))
    features = unwrap_udt("features")
    coefficients = array_literal(weights[1:], "double")
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, count: get(coefficients, index) * count,
    )
    log_price = aggregate(terms, lit(weights[0]), lambda acc, term: acc + term)
    price = exp(greatest(least(log_price, lit(MAX_LOG_PRICE)), lit(-MAX_LOG_PRICE)))
    return _hash_features(_add_feature_terms(listings, dim_cars)).select(
        *listings.columns, price.alias("predicted_price")
    )


def _add_feature_terms(listings: DataFrame, dim_cars: DataFrame) -> DataFrame:
    """Add ``traits``, an array of feature terms. Each feature is encoded twice to mitigate hash collisions."""
    binned_features = {
        name: floor(log2(first_number(col(name).cast("string"))) * bins_per_doubling)
        for name, bins_per_doubling in CAR_NUMERIC_FEATURES.items()
    }
    cars = dim_cars.withColumns(binned_features).select(
        "car_id", *CAR_CATEGORICAL_FEATURES, *CAR_NUMERIC_FEATURES
    )
    feature_names = (
        *LISTING_FEATURES,
        *CAR_CATEGORICAL_FEATURES,
        *CAR_NUMERIC_FEATURES,
    )
    feature_terms = array(
        *(
            concat_ws(sep, lit(name + sep), name)
            for name in feature_names
            for sep in "=:"
        )
    )
    return splittable_join(listings, cars, "car_id", how="left").withColumn(
        "traits", feature_terms
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASH_BUCKETS
    ).transform(df)

"""Department prediction for products without a category code, using naive Bayes over brand and price band.

The model is a few count tables, so training is an aggregation and prediction is a join, for any number of brands.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    lower,
    map_from_arrays,
    nullif,
    struct,
    trim,
    try_divide,
    when,
)

from tillstar.functions.categories import department
from tillstar.sources.workspace import save

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
FEATURES = ["brand", "band"]

# Prices are binned on a log scale, with this many bands per doubling. Products without a price have their own band.
BANDS_PER_DOUBLING = 3
NO_PRICE_BAND = -(2**31)
# Smoothing kernel that spreads a training product's weight over its own and neighbouring bands.
BAND_WEIGHTS = {-2: 1 / 9, -1: 2 / 9, 0: 3 / 9, 1: 2 / 9, 2: 1 / 9}
UNSEEN_BAND_LIKELIHOOD = 0.001


def product_features(extract: DataFrame, hold_out_one_in: int = 5) -> DataFrame:
    """Build one feature row per product with ``known_department``, ``data_split``, ``brand`` and price ``band``.

    Labelled products whose id is divisible by ``hold_out_one_in`` are held out as 'test'.
    """
    price = col("price").cast("double")
    log_price = when((price > 0) & (price < 1e8), log2(price))
    product_rows = extract.filter(isnotnull("product_id"))
    variants = product_rows.groupBy("product_id", "brand", "category_code").agg(
        count("*").alias("rows"),
        F.sum(log_price).alias("log_prices"),
        count(log_price).alias("prices"),
    )
    normalised_brand = nullif(lower(trim("brand")), lit(""))
    mean_log_price = try_divide(F.sum("log_prices"), F.sum("prices"))
    products = variants.groupBy("product_id").agg(
        department(F.min(nullif("category_code", lit("")))).alias("known_department"),
        coalesce(_argmax(normalised_brand, col("rows")), lit("")).alias("brand"),
        coalesce(floor(mean_log_price * BANDS_PER_DOUBLING), lit(NO_PRICE_BAND)).alias(
            "band"
        ),
    )
    is_holdout = col("product_id") % hold_out_one_in == 0
    split = (
        when(isnull("known_department"), UNLABELLED)
        .when(is_holdout, TEST)
        .otherwise(TRAIN)
    )
    return products.withColumn("data_split", split)


def predict_departments(features: DataFrame, brand_prior: float = 1.0) -> DataFrame:
    """Fit the model on the 'train' split and add ``predicted_department`` to every product.

    A department's score is (its product count for the brand + ``brand_prior`` * P(department)) * P(band | department).
    Among departments never seen with a brand, the most frequent one in the band therefore scores highest. Scoring only
    that one and those seen with the brand gives the same result as scoring every department.
    """
    products = save(features).rows
    training_set = products.filter(col("data_split") == TRAIN).withColumnRenamed(
        "known_department", "department"
    )
    counts = save(
        training_set.groupBy("department", *FEATURES).count(), products=F.sum("count")
    )
    department_counts = counts.rows.groupBy("department").agg(
        F.sum("count").alias("in_department")
    )
    brand_counts = counts.rows.groupBy("brand", "department").agg(
        F.sum("count").alias("in_brand")
    )
    band_counts = _smoothed_bands(counts.rows)
    majority_class = department_counts.agg(
        _argmax(col("department"), col("in_department"))
    ).first()[0]

    distinct_features = products.select(FEATURES).distinct()
    top_per_band = band_counts.groupBy("band").agg(
        _argmax(col("department"), col("in_band")).alias("department")
    )
    fallback = distinct_features.join(top_per_band, "band", "left").withColumns(
        {"department": coalesce("department", lit(majority_class)), "in_brand": lit(0)}
    )
    candidates = distinct_features.join(brand_counts, "brand").unionByName(fallback)

    prior = col("in_department") * (brand_prior / (counts.metrics["products"] or 1))
    likelihood = greatest(
        col("in_band") / col("in_department"), lit(UNSEEN_BAND_LIKELIHOOD)
    )
    predictions = (
        candidates.join(department_counts, "department")
        .join(band_counts, ["band", "department"], "left")
        .groupBy(FEATURES)
        .agg(
            _argmax(col("department"), (col("in_brand") + prior) * likelihood).alias(
                "predicted_department"
            )
        )
    )
    return products.join(save(predictions).rows, FEATURES, "left")


def _smoothed_bands(counts: DataFrame) -> DataFrame:
    weights = map_from_arrays(lit(list(BAND_WEIGHTS)), lit(list(BAND_WEIGHTS.values())))
    exploded = counts.select(
        "department", "band", "count", explode(weights).alias("shift", "weight")
    )
    return exploded.groupBy(
        (col("band") + col("shift")).alias("band"), "department"
    ).agg(F.sum(col("count") * col("weight")).alias("in_band"))


def _argmax(value: Column, score: Column) -> Column:
    """Return the non-null value with the highest score, breaking ties by the smallest value."""
    return F.min(
        when(value.isNotNull(), struct((-score).alias("rank"), value.alias("value")))
    )["value"]

"""The legacy product dimension, with a composite (product, category) key and surrogate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from tillstar.functions.categories import category_leaf
from tillstar.functions.product_key import product_key
from tillstar.operators.merge import find_new_rows, merge

COMPOSITE_KEY = ["product_id", "category_id"]


def latest_per_pair(df: DataFrame, order_by: str) -> DataFrame:
    """Return the ``row_count`` and latest attributes, according to ``order_by``, for each non-null composite key.

    Ties are broken by the highest category code, then the highest brand; nulls rank lowest.
    """
    keyed = df.filter(isnotnull("product_id") & isnotnull("category_id"))
    # Pre-aggregate numeric values so the full scan uses a hash aggregation; comparing strings requires a sort.
    variants = keyed.groupBy(*COMPOSITE_KEY, "category_code", "brand").agg(
        count("*").alias("row_count"), F.max(order_by).alias("rank")
    )
    pairs = variants.groupBy(COMPOSITE_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.max(struct("rank", "category_code", "brand")).alias("newest"),
    )
    return pairs.select(
        *COMPOSITE_KEY, "newest.category_code", "newest.brand", "row_count"
    )


def merge_pairs(target: DataFrame, pairs: DataFrame) -> DataFrame:
    """Upsert product attributes on the composite key. Inserted rows have no surrogate id yet."""
    return merge(target, pairs.drop("row_count"), COMPOSITE_KEY)


def with_surrogate_id(
    pairs: DataFrame, dimension: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the lowest dimension id for each composite key, or null if there is no match."""
    return pairs.join(
        dimension.groupBy(COMPOSITE_KEY).agg(F.min("id").alias(output_col)),
        COMPOSITE_KEY,
        "left",
    )


def products_to_migrate(legacy_dim: DataFrame, keyed_dim: DataFrame) -> DataFrame:
    """Return the legacy products missing from the keyed dimension, using the row with the highest id for each.

    That id is recorded in ``carried_from``. Category paths are reduced to their leaf.
    """
    latest = F.max(
        struct(col("id").alias("carried_from"), "category_code", "brand")
    ).alias("last")
    products = (
        legacy_dim.filter(col("product_id") >= 0).groupBy("product_id").agg(latest)
    )
    candidates = products.select(product_key().alias("id"), "last.*")
    return find_new_rows(
        candidates.withColumn("category_code", category_leaf("category_code")),
        keyed_dim,
        ["id"],
    )


def old_id_map(legacy_dim: DataFrame, migrated_dim: DataFrame) -> DataFrame:
    """Map each legacy row to its product key, migration ``outcome``, current attributes and a ``differs`` flag.

    ``migrated_dim`` is the keyed dimension including the rows from :func:`products_to_migrate`.
    """
    legacy_attrs = struct(
        category_leaf("category_code").alias("category_code"), "brand"
    ).alias("own")
    keyed = legacy_dim.select(
        col("id").alias("old_id"),
        "product_id",
        product_key().alias("product_hash"),
        legacy_attrs,
    )
    outcome = (
        when(isnull("product_hash"), "no_key")
        .when(isnull("carried_from"), "present")
        .when(col("carried_from") == col("old_id"), "inserted")
        .otherwise("merged")
    )
    differs = isnotnull("product_hash") & (
        struct("category_code", "brand") != col("own")
    )
    mapped = keyed.join(
        migrated_dim.withColumnRenamed("id", "product_hash"), "product_hash", "left"
    )
    classified = mapped.withColumns({"outcome": outcome, "differs": differs})
    return classified.select(
        "old_id",
        "product_id",
        "product_hash",
        "outcome",
        "category_code",
        "brand",
        "differs",
    )

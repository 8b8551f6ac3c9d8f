"""The hierarchy of dot-separated category paths, which the warehouse flattens to leaf categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    split,
)

from tillstar.functions.categories import category_leaf

NODE = ["node", "depth"]


def leaf_map(df: DataFrame) -> DataFrame:
    """Return each category path with its ``leaf``, its row count and the number of paths sharing that leaf."""
    paths_df = (
        df.filter(isnotnull("category_code"))
        .groupBy("category_code")
        .agg(count("*").alias("row_count"))
        .withColumn("leaf", category_leaf("category_code"))
    )
    # Referencing row_count keeps the first aggregation identical on both sides of the join, so Spark runs it once.
    leaves_df = paths_df.groupBy("leaf").agg(
        count_if(col("row_count") > 0).alias("paths_with_leaf")
    )
    return paths_df.join(leaves_df, "leaf").select(
        "category_code", "leaf", "row_count", "paths_with_leaf"
    )


def tree_totals(df: DataFrame) -> DataFrame:
    """Roll up counts of lines, distinct orders and distinct products to every node of the category tree.

    Two distinct counts in one aggregation would triple every row. Computing them separately lets products be
    pre-aggregated to one row per path and product before the rollup, and the same rows supply the line counts.
    """
    products_df = (
        with_category_nodes(
            df.groupBy("category_code", "product_id").count(), "category_code"
        )
        .groupBy(*NODE, "product_id")
        .agg(F.sum("count").alias("lines"))
    )
    orders_df = (
        with_category_nodes(df, "category_code").select(*NODE, "order_id").distinct()
    )
    return (
        products_df.unionByName(orders_df, allowMissingColumns=True)
        .groupBy(NODE)
        .agg(
            F.sum("lines").alias("line_count"),
            count("order_id").alias("order_count"),
            count("product_id").alias("product_count"),
        )
    )


def with_category_nodes(df: DataFrame, path_col: str) -> DataFrame:
    """Explode each row into one per ``node`` on its path, with its ``depth``: ``a.b.c`` gives a, a.b and a.b.c."""
    depths = sequence(lit(1), array_size(split(path_col, r"\.")))
    node = call_function("substring_index", col(path_col), lit("."), col("depth"))
    return df.withColumn("depth", explode(depths)).withColumn("node", node)

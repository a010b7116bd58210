"""Dashboard reports over recommendation runs and the daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.functions.policy_math import percent
from replenish.operators.ranking import global_positions, sum_before, top_k, top_k_per_group
from replenish.policy import LOW_STOCK, NO_SALES, OK, OVERSTOCK

PRIORITY_COLUMNS = [
    "priority",
    "product_id",
    "recommended_order_qty",
    "avg_daily_sales_30d",
    "current_stock",
    "reorder_point",
    "status",
]


def priority_order():
    """Largest order quantity first, then highest (rounded) demand, then product id."""
    return [
        F.col("recommended_order_qty").desc(),
        F.col("avg_daily_sales_30d").desc(),
        F.col("product_id").asc(),
    ]


def restock_kpis(recs: DataFrame) -> DataFrame:
    """Per run date: products, low-stock products, units to order, share needing restock."""
    return recs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("status") == LOW_STOCK).alias("low_stock_products"),
        F.coalesce(F.sum("recommended_order_qty"), F.lit(0)).cast("bigint").alias("total_order_qty"),
        percent(F.count_if(F.col("recommended_order_qty") > 0), F.count(F.lit(1))).alias("restock_share_pct"),
    )


def kpis_with_status_counts(recs: DataFrame, group: list[str]) -> DataFrame:
    """Per group: products, a count per status (0 when none), units to order, restock share."""
    return recs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("status") == NO_SALES).alias("no_sales"),
        F.count_if(F.col("status") == LOW_STOCK).alias("low_stock"),
        F.count_if(F.col("status") == OK).alias("ok"),
        F.count_if(F.col("status") == OVERSTOCK).alias("overstock"),
        F.coalesce(F.sum("recommended_order_qty"), F.lit(0)).cast("bigint").alias("total_order_qty"),
        percent(F.count_if(F.col("recommended_order_qty") > 0), F.count(F.lit(1))).alias("restock_share_pct"),
    )


def status_distribution(recs: DataFrame) -> DataFrame:
    """Products and share per status that occurs, per run date."""
    counts = recs.groupBy("run_date", "status").agg(F.count(F.lit(1)).alias("products"))
    total = F.sum("products").over(Window.partitionBy("run_date"))
    return counts.withColumn("share_pct", percent(F.col("products"), total))


def restock_priority_list(recs: DataFrame) -> DataFrame:
    """Every product ranked for the buyer; ``priority`` is a permutation of 1..n."""
    return global_positions(recs, priority_order()).select(*PRIORITY_COLUMNS)


def top_restock_products(recs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products to reorder first."""
    return top_k(recs, priority_order(), k).select(*PRIORITY_COLUMNS)


def top_restock_by_run_date(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products to reorder first on each run date of the mart."""
    ranked = top_k_per_group(mart, ["run_date"], priority_order(), k)
    return ranked.select("run_date", "priority", "product_id", "recommended_order_qty", "avg_daily_sales_30d", "status")


def english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product with its category's English label, else the stored name.

    Keys match exactly (case and blanks matter).  The translation table is a
    small fixed lookup, which Spark broadcasts on its own by file size.
    """
    lookup = translation.select("product_category_name", "product_category_name_english")
    return products.select("product_id", "product_category_name").join(
        lookup, "product_category_name", "left"
    ).select(
        "product_id",
        "product_category_name",
        F.coalesce("product_category_name_english", "product_category_name").alias("category_english"),
    )


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach ``category_english`` by exact product id; NULL for unknown products."""
    return df.join(categories.select("product_id", "category_english"), "product_id", "left")


def category_daily_sales(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Units, revenue and freight per sale date and English category.

    Starts from the daily fact (already one row per product and day), so the
    join to the catalogue never sees one row per line, however hot a product.
    """
    dated = fact.where(F.col("date").isNotNull())
    return with_category(dated, categories).groupBy(
        F.col("date").alias("sale_date"), F.col("category_english")
    ).agg(
        F.sum("qty_sold").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("freight_total").cast("decimal(18,2)").alias("freight_total"),
    )


def restock_by_category(recs: DataFrame, categories: DataFrame) -> DataFrame:
    """Products and units to order per category and status, with the category's low-stock share."""
    counts = with_category(recs, categories).groupBy("category_english", "status").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("recommended_order_qty").cast("bigint").alias("total_order_qty"),
    )
    cat = Window.partitionBy("category_english")
    low = F.sum(F.when(F.col("status") == LOW_STOCK, F.col("products")).otherwise(F.lit(0))).over(cat)
    return counts.withColumn("low_stock_share_pct", percent(low, F.sum("products").over(cat)))


def unsold_products(products: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Catalogue products with no valid sale at all (any date, NULL included)."""
    sold = valid_lines.select("product_id").distinct()
    return products.select("product_id", "product_category_name").join(sold, "product_id", "left_anti")


def demand_percentiles_by_category(recs: DataFrame, categories: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of positive demand per category, with exact counts."""
    positive = with_category(recs.where(F.col("avg_daily_sales_30d") > 0), categories)
    q = F.percentile_approx("avg_daily_sales_30d", [0.5, 0.9, 0.99], accuracy)
    return positive.groupBy("category_english").agg(F.count(F.lit(1)).alias("products"), q.alias("_q")).select(
        "category_english",
        "products",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def run_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products whose status or order quantity differ between two runs, or that are in one only."""
    b = before.select("product_id", F.col("status").alias("status_before"), F.col("recommended_order_qty").alias("qty_before"), F.lit(True).alias("_b"))
    a = after.select("product_id", F.col("status").alias("status_after"), F.col("recommended_order_qty").alias("qty_after"), F.lit(True).alias("_a"))
    joined = b.join(a, "product_id", "full_outer")
    changed = (
        F.col("_b").isNull()
        | F.col("_a").isNull()
        | ~F.col("status_before").eqNullSafe(F.col("status_after"))
        | ~F.col("qty_before").eqNullSafe(F.col("qty_after"))
    )
    return joined.where(changed).select("product_id", "status_before", "status_after", "qty_before", "qty_after")


def restock_budget(fact: DataFrame, recs: DataFrame, start, end) -> DataFrame:
    """Value of each product's recommended order at its trailing-window unit price.

    The unit price is window revenue over window units, rounded half up to
    cents; it and the order value are NULL when the product sold nothing (or
    nothing priced) in the window.  Money stays in exact decimals.
    """
    in_window = F.col("date").between(F.lit(start), F.lit(end))
    window = fact.where(in_window).groupBy("product_id").agg(
        F.sum("qty_sold").alias("_units"), F.sum("revenue").alias("_revenue")
    )
    price = F.when(F.col("_units") > 0, (F.col("_revenue") / F.col("_units").cast("decimal(20,0)")).cast("decimal(18,2)"))
    priced = recs.select("product_id", "recommended_order_qty", "status").join(window, "product_id", "left")
    return priced.withColumn("avg_unit_price_30d", price).select(
        "product_id",
        "recommended_order_qty",
        "status",
        "avg_unit_price_30d",
        (F.col("recommended_order_qty").cast("decimal(20,0)") * F.col("avg_unit_price_30d")).cast("decimal(18,2)").alias("order_value"),
    )


def category_stock_cover(recs_internal: DataFrame, categories: DataFrame, window_days: int = 30) -> DataFrame:
    """Per English category: products, estimated stock, window units, daily demand
    and days of cover (stock over daily demand; NULL without demand).

    Takes recommendation rows kept with their window units, so the totals
    are exact sums of units rather than of rounded per-product averages.
    """
    per = with_category(recs_internal, categories).groupBy("category_english").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("current_stock").cast("bigint").alias("current_stock"),
        F.coalesce(F.sum("units_in_window"), F.lit(0)).cast("bigint").alias("units_30d"),
    )
    daily = F.col("units_30d").cast("double") / F.lit(float(window_days))
    return per.select(
        "category_english",
        "products",
        "current_stock",
        "units_30d",
        F.round(daily, 4).alias("avg_daily_sales_30d"),
        F.round(F.when(daily > 0, F.col("current_stock").cast("double") / daily), 2).alias("cover_days"),
    )


def abc_classes(fact: DataFrame, latest, days: int = 365) -> DataFrame:
    """Products by revenue of the ``days`` that end on ``latest``: those before 80 % of it are A, before 95 % B, then C.

    Shares are compared and rounded in whole cents, never in doubles.
    """
    year = F.col("date").between(F.date_sub(F.lit(latest), days - 1), F.lit(latest))
    earned = fact.where(year).groupBy("product_id").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    ranked = global_positions(earned, [F.desc("revenue"), F.asc("product_id")], "revenue_rank")
    total = ranked.agg((F.sum("revenue") * 100).cast("decimal(22,0)").alias("total"))
    # The total is a single row.
    shares = sum_before(ranked, "revenue", "revenue_rank", "earlier").crossJoin(total).withColumns(
        {"before": (F.col("earlier") * 100).cast("decimal(22,0)"), "upto": ((F.col("earlier") + F.col("revenue")) * 100).cast("decimal(22,0)")}
    )
    hundredths = F.expr("CASE WHEN total > 0 THEN (upto * 20000 + total) DIV (total * 2) END")
    return shares.select(
        "product_id",
        "revenue",
        "revenue_rank",
        (hundredths.cast("decimal(7,0)") / 100).cast("decimal(5,2)").alias("cumulative_share_pct"),
        F.when(F.col("before") * 100 < F.col("total") * 80, "A").when(F.col("before") * 100 < F.col("total") * 95, "B").otherwise("C").alias("abc_class"),
    )

"""Food-delivery order lines: consolidation of repeated dish lines.

Lines of the listed dishes that share order, store and price are merged under
one representative dish; everything else passes through untouched.  The
result is written as Parquet partitioned by dish.

Plan.  One aggregation per (order, store, price) group computes the line
count, exact sums and which dishes occur, and keeps one line's numbers.  A
one-line group is written out from those, so single lines need neither a join
back to the input nor a branch of their own.  In the default mode a merged group
yields one row per distinct feature value above 1; those values come from a
separate ``distinct`` shuffled on (group, feature), so a hot group's features
spread over many tasks instead of gathering in one array.  Writing uses a
``rebalance`` hint on the dish so a hot dish spans several files and tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.arrays import contains_any, first_match
from rowsmith.functions.money import EXACT
from rowsmith.functions.scoring import zero_net_override
from rowsmith.operators.joins import join_null_safe
from rowsmith.session import fresh_output_dir
from rowsmith.sources.tables import SCHEMAS, read_table

ORDER_COLUMNS = ["DISH", "ORDERID", "STOREID", "PRICE", "TOTALAMOUNT", "QUANTITY", "JUSTANOTHERFEATURE"]
GROUP_KEYS = ["ORDERID", "STOREID", "PRICE"]
# Dishes whose lines are merged, in order of preference for the merged line's
# dish: a group holding Pizza is Pizza, else Dosa, else Biryani.
PRECEDENCE = ["Pizza", "Dosa", "Biryani"]
# Quantity that replaces an exactly-zero summed quantity: for a positive and
# a negative summed amount.
ZERO_QTY_IF_POSITIVE = 10.0
ZERO_QTY_IF_NEGATIVE = -20.0
# Feature that replaces the summed feature in the same two cases.
ZERO_FEATURE_IF_POSITIVE = 20.0
ZERO_FEATURE_IF_NEGATIVE = -10.0
# Feature values above this give a merged group its output rows.
FEATURE_FLOOR = 1


def _exact(c: str) -> Column:
    return F.col(c).cast(EXACT)


def consolidate_order_lines(
    lines: DataFrame,
    precedence: Sequence[str] = PRECEDENCE,
    feature_mode: str = "explode",
) -> DataFrame:
    """Merge lines of listed dishes sharing (ORDERID, STOREID, PRICE).

    ``feature_mode="explode"`` gives a merged group one row per distinct
    feature above 1, each repeating the group's amount and quantity (one row
    with a null feature when there is none).  ``feature_mode="sum"`` gives one
    row whose feature is the group's feature sum, replaced by 20 or -10 when
    the quantity nets to zero with a positive or negative amount.
    """
    if feature_mode not in ("explode", "sum"):
        raise ValueError(f"unknown feature_mode {feature_mode!r}")
    listed = listed_lines(lines, precedence)
    others = lines.where(~F.col("DISH").isin(list(precedence)) | F.col("DISH").isNull())
    numbers = ["PRICE", "TOTALAMOUNT", "QUANTITY", "JUSTANOTHERFEATURE"]
    groups = listed.groupBy(*GROUP_KEYS).agg(
        *group_totals(precedence),
        F.sum(_exact("JUSTANOTHERFEATURE")).alias("_feat"),
        *[F.any_value(c).alias(f"_one_{c}") for c in numbers],
    )
    if feature_mode == "sum":
        feature = zero_net_override(
            F.col("_qty"), F.col("_amount"), F.col("_feat"), ZERO_FEATURE_IF_POSITIVE, ZERO_FEATURE_IF_NEGATIVE
        )
    else:
        features = (
            listed.where(F.col("JUSTANOTHERFEATURE") > FEATURE_FLOOR)
            .select(*GROUP_KEYS, F.col("JUSTANOTHERFEATURE").alias("_feature"))
            .distinct()
        )
        groups = join_null_safe(groups, features, GROUP_KEYS, "left")  # one row at most for a single line
        feature = F.col("_feature")
    merged = {
        "PRICE": F.col("PRICE"),
        "TOTALAMOUNT": F.col("_amount"),
        "QUANTITY": zero_net_override(
            F.col("_qty"), F.col("_amount"), F.col("_qty"), ZERO_QTY_IF_POSITIVE, ZERO_QTY_IF_NEGATIVE
        ),
        "JUSTANOTHERFEATURE": feature,
    }
    single = F.col("_n") == 1
    consolidated = groups.select(
        preferred_dish(precedence),
        "ORDERID",
        "STOREID",
        *[F.when(single, F.col(f"_one_{c}")).otherwise(merged[c].cast("double")).alias(c) for c in numbers],
    )
    return others.select(*ORDER_COLUMNS).unionByName(consolidated)


def listed_lines(lines: DataFrame, precedence: Sequence[str] = PRECEDENCE) -> DataFrame:
    return lines.where(F.col("DISH").isin(list(precedence)))


def group_totals(precedence: Sequence[str] = PRECEDENCE) -> list[Column]:
    """Line count, rank of the preferred dish, and exact amount and quantity of a group of listed lines."""
    return [
        F.count(F.lit(1)).alias("_n"),
        F.min(F.array_position(F.array(*[F.lit(d) for d in precedence]), F.col("DISH"))).alias("_dish"),
        F.sum(_exact("TOTALAMOUNT")).alias("_amount"),
        F.sum(_exact("QUANTITY")).alias("_qty"),
    ]


def preferred_dish(precedence: Sequence[str] = PRECEDENCE) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in precedence]), F.col("_dish").cast("int")).alias("DISH")


def merge_inflation(lines: DataFrame) -> DataFrame:
    """Per merged group: its true amount, and the amount that its consolidated rows add up to.

    The consolidation repeats a group's total for each of its distinct features.
    """
    feature = F.when(F.col("JUSTANOTHERFEATURE") > FEATURE_FLOOR, F.col("JUSTANOTHERFEATURE"))
    groups = listed_lines(lines).groupBy(*GROUP_KEYS).agg(
        *group_totals(), F.array_sort(F.collect_set(feature)).alias("features")
    )
    written = F.col("_amount") * F.greatest(F.size("features"), F.lit(1))
    return groups.where("_n > 1").select(
        *GROUP_KEYS,
        preferred_dish(),
        F.col("_n").alias("lines"),
        "features",
        F.col("_amount").cast("double").alias("amount"),
        written.cast("double").alias("written_amount"),
    )


def order_merge_inflation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the consolidation of all order lines inflates amounts."""
    return merge_inflation(read_table(spark, tables_dir, "order_lines"))


def replaced_quantity_lines(lines: DataFrame) -> DataFrame:
    """The original lines of merged groups whose quantity nets to zero, with the constant written in its place."""
    groups = listed_lines(lines).groupBy(*GROUP_KEYS).agg(*group_totals())
    replaced = groups.where("_n > 1 and _qty = 0 and _amount <> 0").select(
        *GROUP_KEYS,
        F.when(F.col("_amount") > 0, ZERO_QTY_IF_POSITIVE).otherwise(ZERO_QTY_IF_NEGATIVE).alias("new_quantity"),
    )
    return join_null_safe(listed_lines(lines), replaced, GROUP_KEYS, "inner").select(*ORDER_COLUMNS, "new_quantity")


def replaced_quantity_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order lines to review because the consolidation replaced their group's quantity."""
    return replaced_quantity_lines(read_table(spark, tables_dir, "order_lines"))


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite a Parquet dataset partitioned by ``by``, one folder per value.

    The ``rebalance`` hint lets adaptive execution split a hot value over
    several tasks and files instead of funnelling it through one writer.  A
    folder name can't tell an empty text from a null, so the files also hold
    the partition columns, under names with an underscore in front.
    """
    df.withColumns({f"_{c}": F.col(c) for c in by}).hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)


def read_partitioned_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read consolidated order lines back with the declared schema and column order."""
    stored = spark.read.schema(SCHEMAS["order_lines"] + ", _DISH string").parquet(path)
    return stored.select(F.col("_DISH").alias("DISH"), *ORDER_COLUMNS[1:])


def run_consolidation(spark: SparkSession, input_path: str, output_path: str, feature_mode: str = "explode") -> DataFrame:
    """The whole cleanup job: read with the declared schema, merge, write by dish."""
    lines = spark.read.schema(SCHEMAS["order_lines"]).parquet(input_path)
    write_partitioned(consolidate_order_lines(lines, feature_mode=feature_mode), output_path, ["DISH"])
    return read_partitioned_orders(spark, output_path)


def order_dish_flags(lines: DataFrame, precedence: Sequence[str] = PRECEDENCE) -> DataFrame:
    """Per order and store, which listed dishes its lines hold and the one preferred among them."""
    dishes = lines.groupBy("ORDERID", "STOREID").agg(
        F.collect_set(F.when(F.col("DISH").isin(list(precedence)), F.col("DISH"))).alias("_listed")
    )
    preferred = F.array_intersect(F.array(*[F.lit(d) for d in precedence]), F.col("_listed"))
    return dishes.select(
        "ORDERID",
        "STOREID",
        contains_any("_listed", precedence).alias("has_listed"),
        contains_any("_listed", precedence[:2]).alias("has_pizza_dosa"),
        contains_any("_listed", precedence[2:]).alias("has_biryani"),
        first_match(preferred, precedence).alias("first_listed"),
    )


def order_dish_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed dishes of every order, for auditing the merged lines' dish."""
    return order_dish_flags(read_table(spark, tables_dir, "order_lines"))


def consolidate_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate all order lines and write them partitioned by dish."""
    out = fresh_output_dir(spark, "consolidated_order_lines")
    return run_consolidation(spark, f"{tables_dir.rstrip('/')}/order_lines.parquet", out)


def consolidate_order_lines_summed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidation with one row per merged group carrying the feature sum."""
    out = fresh_output_dir(spark, "consolidated_order_lines_summed")
    return run_consolidation(spark, f"{tables_dir.rstrip('/')}/order_lines.parquet", out, feature_mode="sum")


def dish_sets_per_order_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per order: its sorted distinct dishes, the first ``n`` of them, and its line count."""
    lines = read_table(spark, tables_dir, "order_lines")
    per_order = lines.groupBy("ORDERID").agg(
        F.array_sort(F.collect_set("DISH")).alias("all_dishes"), F.count(F.lit(1)).alias("n_lines")
    )
    return per_order.select("ORDERID", "all_dishes", F.slice("all_dishes", 1, n).alias("first_three"), "n_lines")


def store_dish_revenue(consolidated: DataFrame) -> DataFrame:
    """Rows, exact amount and exact quantity per (store, dish) of consolidated lines."""
    agg = consolidated.groupBy("STOREID", "DISH").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_exact("TOTALAMOUNT")).alias("amount"),
        F.sum(_exact("QUANTITY")).alias("quantity"),
    )
    return agg.select(
        "STOREID", "DISH", "rows", F.col("amount").cast("double"), F.col("quantity").cast("double")
    )


def store_dish_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and dish totals over the default consolidation of all order lines."""
    return store_dish_revenue(consolidate_order_lines(read_table(spark, tables_dir, "order_lines")))


# --------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests
# --------------------------------------------------------------------------

_CONSOLIDATION_GROUPS_SQL = """
listed AS (SELECT * FROM order_lines WHERE DISH IN ('Biryani', 'Pizza', 'Dosa')),
g AS (
  SELECT ORDERID, STOREID, PRICE, count(*) AS n,
         CASE WHEN bool_or(DISH = 'Pizza') THEN 'Pizza' WHEN bool_or(DISH = 'Dosa') THEN 'Dosa' ELSE 'Biryani' END
           AS DISH,
         sum(CAST(TOTALAMOUNT AS DECIMAL(20,6))) AS amt,
         sum(CAST(QUANTITY AS DECIMAL(20,6))) AS qty,
         sum(CAST(JUSTANOTHERFEATURE AS DECIMAL(20,6))) AS feat
  FROM listed GROUP BY ORDERID, STOREID, PRICE
),
singles AS (
  SELECT l.* FROM listed l JOIN g ON l.ORDERID IS NOT DISTINCT FROM g.ORDERID
    AND l.STOREID IS NOT DISTINCT FROM g.STOREID AND l.PRICE IS NOT DISTINCT FROM g.PRICE
  WHERE g.n = 1
),
m AS (
  SELECT DISH, ORDERID, STOREID, PRICE, CAST(amt AS DOUBLE) AS TOTALAMOUNT,
    CAST(CASE WHEN qty = 0 AND amt > 0 THEN 10 WHEN qty = 0 AND amt < 0 THEN -20 ELSE qty END AS DOUBLE)
      AS QUANTITY,
    CAST(CASE WHEN qty = 0 AND amt > 0 THEN 20 WHEN qty = 0 AND amt < 0 THEN -10 ELSE feat END AS DOUBLE)
      AS feature_sum
  FROM g WHERE n > 1
),
others AS (SELECT * FROM order_lines WHERE DISH IS NULL OR DISH NOT IN ('Biryani', 'Pizza', 'Dosa'))
"""

CONSOLIDATE_ORDER_LINES_SQL = (
    "WITH "
    + _CONSOLIDATION_GROUPS_SQL
    + """,
feats AS (SELECT DISTINCT ORDERID, STOREID, PRICE, JUSTANOTHERFEATURE FROM listed WHERE JUSTANOTHERFEATURE > 1)
SELECT * FROM others
UNION ALL SELECT * FROM singles
UNION ALL
SELECT m.DISH, m.ORDERID, m.STOREID, m.PRICE, m.TOTALAMOUNT, m.QUANTITY, f.JUSTANOTHERFEATURE
FROM m LEFT JOIN feats f ON m.ORDERID IS NOT DISTINCT FROM f.ORDERID
  AND m.STOREID IS NOT DISTINCT FROM f.STOREID AND m.PRICE IS NOT DISTINCT FROM f.PRICE
"""
)

CONSOLIDATE_ORDER_LINES_SUMMED_SQL = (
    "WITH "
    + _CONSOLIDATION_GROUPS_SQL
    + """
SELECT * FROM others
UNION ALL SELECT * FROM singles
UNION ALL SELECT DISH, ORDERID, STOREID, PRICE, TOTALAMOUNT, QUANTITY, feature_sum FROM m
"""
)

ORDER_MERGE_INFLATION_SQL = """
WITH g AS (
  SELECT ORDERID, STOREID, PRICE, count(*) AS lines,
         CASE WHEN bool_or(DISH = 'Pizza') THEN 'Pizza' WHEN bool_or(DISH = 'Dosa') THEN 'Dosa' ELSE 'Biryani' END
           AS DISH,
         coalesce(list_sort(list(DISTINCT JUSTANOTHERFEATURE) FILTER (WHERE JUSTANOTHERFEATURE > 1)), []) AS features,
         sum(CAST(TOTALAMOUNT AS DECIMAL(20,6))) AS total
  FROM order_lines WHERE DISH IN ('Biryani', 'Pizza', 'Dosa') GROUP BY ORDERID, STOREID, PRICE
)
SELECT ORDERID, STOREID, PRICE, DISH, lines, features, CAST(total AS DOUBLE) AS amount,
       CAST(total * greatest(len(features), 1) AS DOUBLE) AS written_amount
FROM g WHERE lines > 1
"""

REPLACED_QUANTITY_LINES_SQL = """
WITH l AS (
  SELECT *, count(*) OVER w AS n, sum(CAST(QUANTITY AS DECIMAL(20,6))) OVER w AS qty,
         sum(CAST(TOTALAMOUNT AS DECIMAL(20,6))) OVER w AS amt
  FROM order_lines WHERE DISH IN ('Biryani', 'Pizza', 'Dosa')
  WINDOW w AS (PARTITION BY ORDERID, STOREID, PRICE)
)
SELECT * EXCLUDE (n, qty, amt), CAST(CASE WHEN amt > 0 THEN 10 ELSE -20 END AS DOUBLE) AS new_quantity
FROM l WHERE n > 1 AND qty = 0 AND amt <> 0
"""

ORDER_DISH_FLAGS_SQL = """
SELECT ORDERID, STOREID, coalesce(bool_or(DISH IN ('Pizza', 'Dosa', 'Biryani')), false) AS has_listed,
       coalesce(bool_or(DISH IN ('Pizza', 'Dosa')), false) AS has_pizza_dosa,
       coalesce(bool_or(DISH = 'Biryani'), false) AS has_biryani,
       CASE WHEN bool_or(DISH = 'Pizza') THEN 'Pizza' WHEN bool_or(DISH = 'Dosa') THEN 'Dosa'
            WHEN bool_or(DISH = 'Biryani') THEN 'Biryani' END AS first_listed
FROM order_lines GROUP BY ORDERID, STOREID
"""

DISH_SETS_PER_ORDER_SQL = """
WITH s AS (
  SELECT ORDERID, coalesce(list_sort(list_distinct(list(DISH) FILTER (WHERE DISH IS NOT NULL))), []) AS all_dishes,
         count(*) AS n_lines
  FROM order_lines GROUP BY ORDERID
)
SELECT ORDERID, all_dishes, all_dishes[1:3] AS first_three, n_lines FROM s
"""

STORE_DISH_REVENUE_SQL = f"""
WITH c AS ({CONSOLIDATE_ORDER_LINES_SQL})
SELECT STOREID, DISH, count(*) AS rows, CAST(sum(CAST(TOTALAMOUNT AS DECIMAL(20,6))) AS DOUBLE) AS amount,
       CAST(sum(CAST(QUANTITY AS DECIMAL(20,6))) AS DOUBLE) AS quantity
FROM c GROUP BY STOREID, DISH
"""

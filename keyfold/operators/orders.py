"""Orders: parsing, quarantine, the large-order filter, 10% tax, and totals.

An order value is ``customer,amount``.  It is well-formed when the value is not
null, at least two fields remain after trailing empty fields are dropped, and
the amount is a number; later fields are ignored, so ``Name,12,50`` orders 12.
An order is *large* above 100, before tax.  ``taxed = amount + 0.1 * amount`` in
double precision, and the label is ``customer-taxed`` with ``taxed`` written as
Java writes doubles (``Alice-220.0``, ``Big-1.1E7``).

Totals come in two groupings: per label, which only adds up orders of one
customer with equal taxed amounts, and per customer.  Both sum the typed
amount, never a number read back from the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions import field, field_count
from keyfold.functions import java_text, parse_number, split_fields, with_column_once

# Amount above which an order is large, before tax.
LARGE_ORDER = 100.0
# Tax rate added to large orders.
TAX_RATE = 0.1
ORDER_FIELDS = 2

NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
BAD_AMOUNT = "bad_amount"


def classify_orders(feed: DataFrame) -> DataFrame:
    """Add ``customer``, ``amount``, ``well_formed`` and ``reason`` to every order record."""
    fields = F.col("_fields")
    split = with_column_once(feed, "_fields", split_fields(F.col("value"), ORDER_FIELDS + 1))
    parsed = with_column_once(
        split,
        "_p",
        F.struct(
            field_count(fields).alias("n_fields"),
            field(fields, 0).alias("customer"),
            parse_number(field(fields, 1)).alias("amount"),
        ),
    )
    n_fields, amount = F.col("_p.n_fields"), F.col("_p.amount")
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(n_fields < ORDER_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(amount.isNull(), F.lit(BAD_AMOUNT))
    )
    return parsed.select(
        *[F.col(c) for c in feed.columns],
        F.col("_p.customer").alias("customer"),
        amount.alias("amount"),
        reason.alias("reason"),
        reason.isNull().alias("well_formed"),
    )


def order_lines(classified: DataFrame) -> DataFrame:
    """Typed orders of the well-formed records: seq, customer, amount."""
    return classified.filter("well_formed").select("seq", "customer", "amount")


def order_lines_or_fail(classified: DataFrame) -> DataFrame:
    """Typed orders of every record, failing the query on the first bad one.

    The error sits inside the amount column, so any filter or aggregate that
    reads the amount of a bad record raises it.
    """
    message = F.concat(
        F.lit("order record cannot be parsed at seq "), F.col("seq").cast("string"),
        F.lit(" ("), F.col("reason"), F.lit(")"),
    )
    amount = F.when(F.col("well_formed"), F.col("amount")).otherwise(
        F.raise_error(message).cast("double")
    )
    return classified.select("seq", "customer", amount.alias("amount"))


def rejects(classified: DataFrame) -> DataFrame:
    """Records that cannot be parsed, with the first failing reason: seq, value, reason."""
    return classified.filter(~F.col("well_formed")).select("seq", "value", "reason")


def large_orders(lines: DataFrame, threshold: float = LARGE_ORDER) -> DataFrame:
    """Orders whose amount exceeds ``threshold`` before tax."""
    return lines.filter(F.col("amount") > F.lit(threshold))


def taxed(amount, rate: float = TAX_RATE):
    """Amount plus tax, the product computed first, in double precision."""
    return amount + F.lit(rate) * amount


def taxed_orders(large: DataFrame, rate: float = TAX_RATE) -> DataFrame:
    """seq, customer, amount, taxed, label (``customer-taxed``)."""
    with_tax = large.withColumn("taxed", taxed(F.col("amount"), rate))
    return with_tax.withColumn(
        "label", F.concat(F.col("customer"), F.lit("-"), java_text(F.col("taxed")))
    ).select("seq", "customer", "amount", "taxed", "label")


def totals(taxed_df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: n orders, total of taxed amounts, total as text.

    Partial aggregation runs before the shuffle by key, which absorbs a customer
    placing a large share of the orders.
    """
    summed = taxed_df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("taxed").alias("_total")
    )
    return with_total_text(summed.select(key, "n", F.col("_total").alias("total")))


def with_total_text(df: DataFrame) -> DataFrame:
    return df.withColumn("total_text", java_text(F.col("total")))


def tax_scenarios(
    lines: DataFrame, minimums: Sequence[float], tax_rates: Sequence[float]
) -> DataFrame:
    """Orders, customers, tax and total for each pair of minimum amount and tax rate.

    ``lines`` holds one row per order.  Orders above each minimum are first summed per
    customer, which also counts the customers without keeping a set of them; a pair that
    no order meets has zeros.
    """
    spark = lines.sparkSession
    minimum = F.explode(F.array(*[F.lit(float(m)) for m in minimums]))
    above = lines.select("customer", "amount", minimum.alias("min_amount")).filter(
        F.col("amount") > F.col("min_amount")
    )
    per_customer = above.groupBy("min_amount", "customer").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )
    sums = per_customer.groupBy("min_amount").agg(
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("amount").alias("amount"),
    )
    pairs = [(float(m), float(r)) for m in minimums for r in tax_rates]
    scenarios = spark.createDataFrame(pairs, "min_amount double, tax_rate double")
    amount = F.coalesce("amount", F.lit(0.0))
    return scenarios.join(sums, "min_amount", "left").select(
        "min_amount",
        "tax_rate",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("customers", F.lit(0)).alias("customers"),
        (F.col("tax_rate") * amount).alias("tax"),
        (amount + F.col("tax_rate") * amount).alias("total"),
    )


def reconciled_totals(records: DataFrame) -> DataFrame:
    """Totals per customer with orders that the producer sent twice set apart.

    ``records`` holds one row per large order record: seq, ts, key, value, customer, taxed.
    Records that agree in ts, key and value are one order; all but one are retries.  They
    are counted per order, so no list of an order's copies is ever built.
    """
    orders = records.groupBy("ts", "key", "value", "customer", "taxed").agg(
        (F.count(F.lit(1)) - 1).alias("again")
    )
    return orders.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("taxed").alias("total"),
        F.sum("again").alias("retries"),
        F.sum(F.col("again") * F.col("taxed")).alias("retried_total"),
    )


def stage_counts(classified_distinct: DataFrame, threshold: float = LARGE_ORDER) -> DataFrame:
    """One row of record counts per stage of the order-totals job.

    Expects one row per record with ``well_formed``, ``amount``, ``customer``
    and ``label`` (null unless large).  Counts are 0 on empty input.
    """
    large = F.col("well_formed") & (F.col("amount") > F.lit(threshold))
    return classified_distinct.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("well_formed")).alias("well_formed"),
        F.count_if(large).alias("large"),
        F.count_if(~F.col("well_formed")).alias("rejected"),
        F.count_distinct(F.when(large, F.col("customer"))).alias("customers"),
        F.count_distinct(F.col("label")).alias("labels"),
    )

"""What applicants owed on the day they applied, from their instalments and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwright.functions.columns import col, present, require_columns

# Payments that fall short by less than half a cent settle an instalment.
TOLERANCE = 0.005


def arrears_features(payments: DataFrame, key: str = "SK_ID_CURR", prefix: str = "INSTALLMENTS") -> DataFrame:
    """Per applicant: instalments due by the application day, those unpaid, the sum owed, the longest delay.

    payments: one row per payment against an instalment; equal rows are one payment. An
    instalment paid in parts is settled on the first day by whose end the parts add up to it.
    Day 0 is the application day: later due days and payments do not count. Rows without an
    applicant are dropped.

    All steps up to the instalment use one shuffle, by loan and instalment number, so an
    applicant with very many loans is spread over the tasks. They also share one sort, which
    can spill, instead of each holding its own table of instalments in memory.
    """
    instalment = [key, "SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
    payment = ["DAYS_ENTRY_PAYMENT", "AMT_PAYMENT"]
    require_columns(payments, [*instalment, *payment], "payment table")
    due = payments.select(*[present(payments, c).alias(c) for c in payments.columns]).where(
        f"{key} IS NOT NULL AND AMT_INSTALMENT > 0 AND DAYS_INSTALMENT <= 0"
    )
    counts = F.expr("DAYS_ENTRY_PAYMENT <= 0 AND AMT_PAYMENT IS NOT NULL")
    due = due.withColumns({c: F.when(counts, F.col(c)) for c in payment}).repartition(key, "SK_ID_PREV", "NUM_INSTALMENT_NUMBER")

    of_one = Window.partitionBy(*instalment)
    in_order = of_one.orderBy(*payment, *[col(c) for c in payments.columns if c not in (*instalment, *payment)])
    # Equal rows share a rank, which is the row number of the first of them.
    paid = due.withColumn("first", F.row_number().over(in_order) == F.rank().over(in_order)).where("first")
    paid = paid.withColumn("paid", F.sum("AMT_PAYMENT").over(of_one.orderBy("DAYS_ENTRY_PAYMENT")))
    settled = F.when(F.col("paid") >= F.col("AMT_INSTALMENT") - TOLERANCE, F.col("DAYS_ENTRY_PAYMENT"))
    each = paid.select(
        key,
        "AMT_INSTALMENT",
        "DAYS_INSTALMENT",
        F.min(settled).over(of_one).alias("settled"),
        F.coalesce("paid", F.lit(0.0)).alias("paid"),
        F.lead(F.lit(True), 1, False).over(of_one.orderBy("DAYS_ENTRY_PAYMENT")).alias("more"),
    ).where("NOT more")
    return each.groupBy(key).agg(
        F.count(F.lit(1)).alias(f"{prefix}_DUE_COUNT"),
        F.count_if(F.col("settled").isNull()).alias(f"{prefix}_UNPAID_COUNT"),
        F.expr("coalesce(sum(CASE WHEN settled IS NULL THEN AMT_INSTALMENT - paid END), 0D)").alias(f"{prefix}_UNPAID_SUM"),
        F.expr("CAST(max(greatest(coalesce(settled, 0) - DAYS_INSTALMENT, 0)) AS double)").alias(f"{prefix}_DELAY_MAX"),
    )

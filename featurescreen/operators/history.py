"""What was known of a customer's earlier applications at the moment of each new one.

All features are read off one sweep through time for each customer: applications change running
sums and maxima at the moment they become known, and new applications read them. No two
applications are paired, and a customer's sweep is split by day, so one with a large
share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.sources.sinks import shared_root

DAY = 86_400_000_000  # microseconds
RECENT, SETTLED = 30 * DAY, 90 * DAY  # outcomes take 90 days
FEATURES = ["n_prior", "n_prior_30d", "n_prior_bad", "days_since_last", "max_prior_amount"]


def running(df: DataFrame, key: str, bucket: str, order: list[str], sums: list[str], tops: list[str]) -> DataFrame:
    """``df`` with sum_x or top_x over a key's rows up to each one, and was_x: top_x before that row.

    ``bucket`` rises with ``order`` and splits a key: totals of earlier buckets are added to those within one.
    """
    totals = df.groupBy(key, bucket).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in tops])
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, bucket, *[F.sum(c).over(earlier).alias(f"_{c}") for c in sums], *[F.max(c).over(earlier).alias(f"_{c}") for c in tops])
    inside = Window.partitionBy(key, bucket).orderBy(*order)
    until, short = (inside.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    top = lambda c, frame: F.array_max(F.array(f"_{c}", F.max(c).over(frame)))
    return df.join(before, [key, bucket]).select(
        *df.columns,
        *[(F.coalesce(f"_{c}", F.lit(0)) + F.sum(c).over(until)).alias(f"sum_{c}") for c in sums],
        *[top(c, until).alias(f"top_{c}") for c in tops],
        *[top(c, short).alias(f"was_{c}") for c in tops],
    )


def known_changes(rows: DataFrame) -> DataFrame:
    """What each application adds to its customer's history, and when: (cust_id, app_id, at, prior, recent, bad, amount, last).

    Differing copies of an application count as one: it is there from the first copy known, bad from the
    first bad one that is old enough, and recent while any copy is.
    """
    copies = rows.select("cust_id", "app_id", "t", F.greatest(F.col("t") + 1, F.col("loaded")).alias("seen"), "amount", "bad").distinct()
    own = Window.partitionBy("cust_id", "app_id")
    by_time = own.orderBy("seen", "t", "amount", "bad")
    settled = F.when(F.col("bad"), F.greatest("seen", F.col("t") + SETTLED))
    # Only the part of a copy's recent time that no earlier copy covers is counted.
    until = F.col("t") + RECENT + 1
    covered = F.max(until).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    copies = copies.select(
        "*", F.row_number().over(by_time).alias("place"), F.min(settled).over(own).alias("bad_from"), until.alias("until"), F.greatest("seen", covered).alias("since")
    )

    def change(at: Column, prior: int | Column = 0, recent: int = 0, bad: int = 0, amount: Column | None = None, last: Column | None = None) -> Column:
        number = lambda v: (v if isinstance(v, Column) else F.lit(v)).cast("long")
        top = lambda v, kind: F.when(v.isNotNull(), F.struct(v.alias("value"), F.col("app_id").alias("app"))) if v is not None else F.lit(None).cast(f"struct<value: {kind}, app: bigint>")
        return F.struct(at.alias("at"), number(prior).alias("prior"), number(recent).alias("recent"), number(bad).alias("bad"), top(amount, "double").alias("amount"), top(last, "bigint").alias("last"))

    first, new = F.col("place") == 1, F.col("since") < F.col("until")
    changes = F.array(
        change(F.col("seen"), prior=first, amount=F.col("amount"), last=F.col("t")),
        F.when(new, change(F.col("since"), recent=1)),
        F.when(new, change(F.col("until"), recent=-1)),
        F.when(first & F.col("bad_from").isNotNull(), change(F.col("bad_from"), bad=1)),
    )
    return copies.select("cust_id", "app_id", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")).select("cust_id", "app_id", "c.*")


def customer_history(applications: DataFrame) -> DataFrame:
    """``applications`` with the ``FEATURES`` of the customer's other applications known when each row was made.

    Needs cust_id, app_id, applied_at, loaded_at, loan_amount and target. An earlier application is known
    from the moment it was loaded, and never to one made at the same moment. Rows without a customer, id or
    time have no history and are in none. Repeated rows are kept and change no value.
    """
    spark = applications.sparkSession
    shared_root(spark)
    amount = F.nanvl(F.col("loan_amount").cast("double"), F.lit(None).cast("double"))
    rows = applications.select(
        "cust_id", F.col("app_id").cast("long").alias("app_id"), F.unix_micros("applied_at").alias("t"), F.unix_micros("loaded_at").alias("loaded"), amount.alias("amount"),
        F.coalesce(F.col("target") == 1, F.lit(False)).alias("bad"),
    ).where("cust_id is not null and app_id is not null and t is not null")
    changes = known_changes(rows.where("loaded is not null"))
    asked = rows.select("cust_id", "app_id", F.col("t").alias("at")).distinct()
    sweep = changes.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    sweep = sweep.na.fill(0, ["prior", "recent", "bad"]).withColumn("day", F.floor(F.col("at") / DAY)).checkpoint()

    sums, tops, order = ["prior", "recent", "bad"], ["amount", "last"], ["at", "asks"]
    own = Window.partitionBy("cust_id", "app_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = running(sweep, "cust_id", "day", order, sums, tops)
    # The greatest value may be the asking application's own. The greatest of all others then is
    # the greatest among former leaders at the moment they were overtaken and values that never led.
    for c in tops:
        overtaken = F.col(f"was_{c}.app") != F.col(f"top_{c}.app")
        beaten = F.col(f"{c}.app") != F.col(f"top_{c}.app")
        swept = swept.withColumn(f"next_{c}", F.when(overtaken, F.col(f"was_{c}")).when(beaten, F.col(c)))
    swept = swept.select("cust_id", "app_id", "day", "at", "asks", *[(F.col(f"sum_{c}") - F.sum(c).over(own)).alias(c) for c in sums], *[f"{p}_{c}" for c in tops for p in ("top", "next")])
    ranked = running(swept.checkpoint(), "cust_id", "day", order, [], [f"next_{c}" for c in tops]).where("asks = 1")
    others = lambda c: F.when(F.col(f"top_{c}.app") != F.col("app_id"), F.col(f"top_{c}.value")).otherwise(F.col(f"top_next_{c}.value"))
    known = ranked.select(
        F.col("cust_id").alias("_cust"), F.col("app_id").alias("_app"), F.col("at").alias("_at"), F.col("prior").alias("n_prior"), F.col("recent").alias("n_prior_30d"),
        F.col("bad").alias("n_prior_bad"), ((F.col("at") - others("last")) / DAY).alias("days_since_last"), others("amount").alias("max_prior_amount"),
    )
    same = (F.col("cust_id") == F.col("_cust")) & (F.col("app_id") == F.col("_app")) & (F.unix_micros("applied_at") == F.col("_at"))
    return applications.join(known, same, "left").drop("_cust", "_app", "_at").na.fill(0, FEATURES[:3])

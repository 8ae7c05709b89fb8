"""What people will spend in the next half year, and how such forecasts would have held up.

People are grouped by how often and how recently they have bought, and a group's average later
spend is the forecast for its people. Regular buyers differ too much for one average. Theirs is
compared with what they have spent per half year so far, and that factor is applied to each.
Small groups are drawn towards the average of all occasional or all regular buyers. All models are
thus sums over one table of groups per month, whose size does not depend on the number of people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import cutoff, month_start, whole_days
from lapse.operators.ranking import materialize
from lapse.plans.backtest import snapshot_number, tested_snapshots
from lapse.plans.churn import CHURN_DAYS
from lapse.plans.panel import CHURN_TRAINING_PANEL_SQL, churn_training_panel
from lapse.plans.purchases import PERSON, TS, order_spend, purchases, snapshot
from lapse.sources.tables import Tables

GROUP = ["regular", "frequency", "recency"]

#: Orders from which on a person is a regular buyer.
REGULAR_ORDERS = 8

#: A group's average counts as much as that of all such buyers once it holds this many people.
PRIOR_PEOPLE = 50


def _group_and_base(days: int) -> list[Column]:
    """The group (doublings of orders, steps of 30 days up to two years) and what factors apply to.

    That ``base`` is 1 for occasional buyers, and the spend in ``days`` days for regular ones.
    """
    regular = F.col("order_count") >= REGULAR_ORDERS
    known_for = F.greatest(F.col("tenure") + F.col("days_since_last"), F.lit(days))
    return [regular.alias("regular"), F.floor(F.log2("order_count")).alias("frequency"),
            F.least(F.floor(F.col("days_since_last") / 30), F.lit(24)).alias("recency"),
            F.when(regular, F.col("total_spend").cast("double") * days / known_for)
            .otherwise(1.0).alias("base")]


def later_spend(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """``later_spend`` of each person in the ``days`` days from each first of a month, if any.

    An order counts once, however many purchase rows it has in that time.
    """
    first = F.add_months(F.to_date(month_start(cutoff(F.col(TS), days))), 1)
    last = F.to_date(month_start(TS))
    bought = (purchases(t, exact=False).where(first <= last)
              .select(PERSON, "order_id", F.explode(F.sequence(
                  first, last, F.expr("interval 1 month"))).alias("snapshot"))
              .withColumn("snapshot", F.col("snapshot").cast("timestamp_ntz")).distinct())
    return bought.join(order_spend(t), "order_id").groupBy("snapshot", PERSON).agg(
        F.sum("spend").alias("later_spend"))


def known_now(t: Tables) -> DataFrame:
    """What is known of every person as of the latest order."""
    orders = purchases(t, exact=False).groupBy(PERSON, "order_id").agg(
        F.min(TS).alias("first"), F.max(TS).alias("last"))
    return (orders.join(order_spend(t), "order_id", "left").groupBy(PERSON).agg(
        F.count("*").alias("order_count"),
        F.coalesce(F.sum("spend"), F.lit(0)).alias("total_spend"),
        F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("tenure", whole_days("first", "last"))
        .withColumn("days_since_last", whole_days("last", snapshot(t))))


def factors(groups: DataFrame, learns_from: dict) -> tuple[DataFrame, DataFrame]:
    """Two small tables, by ``model``: each group's ``factor``, and that of all such buyers.

    ``groups`` holds people, their base and later spend by group and ``number`` of the snapshot; a
    model learns from the snapshots before its own number in ``learns_from``. Each counts half as
    much as the next one, as the market's growth changes how much people buy.
    """
    models = F.explode(F.array(*[
        F.struct(F.lit(m).cast("timestamp_ntz").alias("model"), F.lit(n).alias("n"))
        for m, n in learns_from.items()]))
    weight = F.pow(F.lit(0.5), F.col("m.n") - 1 - F.col("number"))
    seen = groups.withColumn("m", models).where("number < m.n").groupBy("m.model", *GROUP).agg(
        *[F.sum(weight * F.col(c).cast("double")).alias(c)
          for c in ("people", "base", "later_spend")])
    overall = seen.groupBy("model", "regular").agg(
        F.coalesce(F.try_divide(F.sum("later_spend"), F.sum("base")), F.lit(0.0)).alias("overall"),
        (PRIOR_PEOPLE * F.sum("base") / F.sum("people")).alias("prior"))
    by_group = seen.join(F.broadcast(overall), ["model", "regular"]).select(
        "model", *GROUP, F.try_divide(
            F.col("later_spend") + F.col("prior") * F.col("overall"),
            F.col("base") + F.col("prior")).alias("factor"))
    return by_group, overall.drop("prior")


def spend_forecast(t: Tables, path: str, days: int = CHURN_DAYS) -> DataFrame:
    """One row per tested month, and one for the present, with forecast and actual spend.

    Each month's forecast is learned from outcomes known by then; tested months are those of
    ``backtest.walk_forward_backtest``. The present is the latest order's time. Its forecasts are
    written to ``path``, one row per person (``customer_unique_id, forecast``), and its actual
    spend is null. Without any history, forecasts are null; without any order, there is no row.
    """
    spark = t.spark
    schema = ("snapshot timestamp_ntz, people long, forecast_spend double, "
              "actual_spend decimal(31,2)")
    now = t.orders.agg(F.max(TS)).first()[0]
    panel = churn_training_panel(t, days).select("snapshot", PERSON, *_group_and_base(days))
    groups = materialize(
        panel.join(later_spend(t, days), ["snapshot", PERSON], "left")
        .groupBy("snapshot", *GROUP).agg(
            F.count("*").alias("people"), F.sum("base").alias("base"),
            F.coalesce(F.sum("later_spend"), F.lit(0)).cast("decimal(31,2)").alias("later_spend")),
        "spend-groups")
    snapshots, learns_from = tested_snapshots(groups, days)
    people = known_now(t).select(PERSON, *_group_and_base(days))
    if not snapshots:
        people.select(PERSON, F.lit(None).cast("double").alias("forecast")).write.parquet(path)
        total = spark.read.parquet(path).count()
        return spark.createDataFrame([(now, total, None, None)] if now else [], schema)

    numbered = groups.withColumn("number", snapshot_number(snapshots))
    by_group, overall = (materialize(part, "spend-factors") for part in factors(
        numbered, {**learns_from, now: len(snapshots)}))

    def forecast(rows: DataFrame) -> DataFrame:
        """Rows with their model's ``forecast``; both tables joined are small at any scale.

        Regular buyers go on as before if the model has seen none.
        """
        return (rows.join(F.broadcast(by_group), ["model", *GROUP], "left")
                .join(F.broadcast(overall), ["model", "regular"], "left")
                .withColumn("forecast", F.greatest(
                    F.col("base") * F.coalesce("factor", "overall", F.lit(1.0)),
                    F.lit(0.0))))

    present = F.lit(now).cast("timestamp_ntz")
    forecast(people.withColumn("model", present)).select(PERSON, "forecast").write.parquet(path)
    past = forecast(groups.withColumnRenamed("snapshot", "model")).where(
        F.col("model").isin([F.lit(m).cast("timestamp_ntz") for m in learns_from])).groupBy(F.col("model").alias("snapshot")).agg(
        F.sum("people").alias("people"),
        F.sum("forecast").alias("forecast_spend"),
        F.sum("later_spend").cast("decimal(31,2)").alias("actual_spend"))
    return past.unionByName(spark.read.parquet(path).agg(
        F.count("*").alias("people"), F.sum("forecast").alias("forecast_spend")).select(
        present.alias("snapshot"), "people", "forecast_spend",
        F.lit(None).cast("decimal(31,2)").alias("actual_spend")))


# Reference SQL (DuckDB dialect) for the columns that don't depend on the model, of past months.
ACTUAL_SPEND_SQL = f"""WITH panel AS ({CHURN_TRAINING_PANEL_SQL}),
bought AS (
  SELECT DISTINCT snapshot, customer_unique_id, order_id
  FROM (SELECT DISTINCT snapshot FROM panel) m
  JOIN (SELECT * FROM shop_orders WHERE order_status = 'delivered') o
    ON order_purchase_timestamp >= snapshot
    AND order_purchase_timestamp < snapshot + INTERVAL 180 DAY
  JOIN customers USING (customer_id)),
later AS (
  SELECT snapshot, customer_unique_id, sum(price + freight_value) AS spend
  FROM bought JOIN (SELECT DISTINCT * FROM order_items) USING (order_id) GROUP BY ALL)
SELECT snapshot, count(*) AS people, CAST(coalesce(sum(spend), 0) AS DECIMAL(31,2)) AS actual_spend
FROM panel LEFT JOIN later USING (snapshot, customer_unique_id)
WHERE snapshot >= (SELECT min(snapshot) FROM panel) + INTERVAL 180 DAY GROUP BY snapshot"""

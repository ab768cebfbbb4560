"""Operations planning over the raw shipments: warehouse backlog, customers
drifting away, unusual freight bills, the risk of late arrival and where it piles up.

Each works from small aggregates: daily changes instead of one row per open
shipment and day, price counts instead of price lists, and late counts per
carrier and route.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waybill.session import stage


def warehouse_daily_backlog(
    shipments: DataFrame,
    warehouses: DataFrame,
    first_day: dt.date = dt.date(2026, 1, 1),
    last_day: dt.date = dt.date(2026, 6, 30),
) -> DataFrame:
    """Open shipments per origin warehouse and day, against its capacity.

    A distinct row is open from its shipment date until the day before its actual
    date, unless it is cancelled. It adds one change when it opens and one when it
    closes; the changes are summed per warehouse and day and then added up over
    the days. NULL and unknown warehouse ids share the NULL warehouse.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    opens, closes = F.greatest("shipment_date", first), F.col("actual_delivery_date")
    rows = shipments.distinct().where(
        F.col("shipment_date").isNotNull()
        & (opens <= last)
        & (closes.isNull() | (closes > opens))
        & ~F.col("status").eqNullSafe(F.lit("Cancelled"))
    )
    changes = F.array(
        F.struct(opens.alias("day"), F.lit(1).alias("change")),
        F.struct(closes.alias("day"), F.lit(-1).alias("change")),
    )
    per_id = (
        rows.select("warehouse_id", F.inline(changes))
        .where(F.col("day") <= last)
        .groupBy("warehouse_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    known = warehouses.select(F.col("warehouse_id").alias("_known"), "capacity")
    changed = per_id.join(known, per_id["warehouse_id"] == known["_known"], "left").select(
        F.col("_known").alias("warehouse_id"), "day", "capacity", "change"
    )
    # Every warehouse and the NULL one have a row on every day.
    every_day = F.explode(F.sequence(first, last)).alias("day")
    no_change = F.lit(0).cast("long").alias("change")
    calendar = warehouses.select("warehouse_id", every_day, "capacity", no_change)
    nobody = shipments.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("warehouse_id"), every_day, F.lit(None).cast("int").alias("capacity"), no_change
    )
    daily = (
        changed.unionByName(calendar)
        .unionByName(nobody)
        .groupBy("warehouse_id", "day")
        .agg(F.sum("change").alias("_change"), F.max("capacity").alias("capacity"))
    )
    so_far = Window.partitionBy("warehouse_id").orderBy("day")
    return daily.select(
        "warehouse_id", "day", F.sum("_change").over(so_far).alias("open_shipments"), "capacity"
    ).withColumn("capacity_used", F.try_divide(F.col("open_shipments").cast("double"), F.col("capacity").cast("double")))


def customer_churn_gap(shipments: DataFrame, as_of: dt.date = dt.date(2026, 6, 30), factor: int = 3) -> DataFrame:
    """Customers silent for more than ``factor`` times their own mean gap.

    Gaps lie between distinct shipping days up to ``as_of``. They add up to last
    minus first day, so the mean is an aggregate and needs no window.
    """
    day = F.lit(as_of).cast("date")
    rows = shipments.where(F.col("customer_id").isNotNull() & (F.col("shipment_date") <= day))
    per = rows.groupBy("customer_id").agg(
        F.count_distinct("shipment_date").alias("shipping_days"),
        F.min("shipment_date").alias("_first"),
        F.max("shipment_date").alias("last_shipment_date"),
    )
    span, gaps = F.datediff("last_shipment_date", "_first"), F.col("shipping_days") - 1
    silent = F.datediff(day, F.col("last_shipment_date"))
    return per.where((gaps > 0) & (silent * gaps > span * F.lit(factor))).select(
        "customer_id",
        "shipping_days",
        "last_shipment_date",
        (span.cast("double") / gaps).alias("mean_gap_days"),
        silent.alias("days_since_last"),
        ((silent * gaps).cast("double") / span).alias("gap_ratio"),
    )


def freight_cost_audit(shipments: DataFrame, factor: int = 4) -> DataFrame:
    """Distinct rows billed far from what their carrier charges for that weight.

    Peers share carrier and whole kilograms. A row stands out when its cost lies
    more than ``factor`` times the median deviation from the peers' median cost.
    Both medians are exact and come from counts per price, so a group needs memory
    for its different prices only.
    """
    peers = ["carrier_id", "_kg"]
    rows = (
        shipments.distinct()
        .where(F.col("carrier_id").isNotNull() & (F.col("package_weight_kg") > 0) & F.col("shipping_cost").isNotNull())
        .select(
            "shipment_id",
            "carrier_id",
            "package_weight_kg",
            "shipping_cost",
            F.floor("package_weight_kg").cast("long").alias("_kg"),
            (F.col("shipping_cost") * 100).cast("long").alias("_cents"),
        )
    )
    prices = rows.groupBy(*peers, "_cents").agg(F.count(F.lit(1)).alias("_n"))
    typical = prices.groupBy(*peers).agg(F.percentile("_cents", F.lit(0.5), F.col("_n")).alias("_typical"))
    spread = (
        prices.join(typical, peers)
        .groupBy(*peers)
        .agg(
            F.first("_typical").alias("_typical"),
            F.percentile(F.abs(F.col("_cents") - F.col("_typical")), F.lit(0.5), F.col("_n")).alias("_spread"),
        )
    )

    def money(cents: Column) -> Column:
        return (cents.cast("decimal(18,2)") / 100).cast("decimal(16,4)")

    off = F.col("_cents") - F.col("_typical")
    return (
        rows.join(spread, peers)
        .where(F.abs(off) > F.col("_spread") * factor)
        .select(
            "shipment_id",
            "carrier_id",
            "package_weight_kg",
            "shipping_cost",
            money(F.col("_typical")).alias("typical_cost"),
            money(F.col("_spread")).alias("spread"),
            money(off).alias("difference"),
        )
    )


def is_late() -> Column:
    """1 if the shipment arrived after its expected date, 0 if not, NULL if either date is."""
    return (F.col("actual_delivery_date") > F.col("expected_delivery_date")).cast("int")


def _with_mean(risk: Column, mean: Column, wanted: Column) -> Column:
    """``risk`` (0 to 1) moved so that its mean becomes ``wanted``: the nearer end of
    the scale stays fixed, so that every value stays between 0 and 1."""
    lower = risk * wanted / mean
    higher = 1 - (1 - risk) * (1 - wanted) / (1 - mean)
    moved = F.when(mean > wanted, lower).when(mean < wanted, higher).otherwise(risk)
    return F.least(F.greatest(moved, F.lit(0.0)), F.lit(1.0))


def late_delivery_risk(
    shipments: DataFrame, split_date: dt.date = dt.date(2026, 6, 1), prior_rows: int = 50
) -> DataFrame:
    """The chance that each shipment from ``split_date`` on arrives late.

    Learnt from the distinct rows shipped and arrived before ``split_date``: the
    late share of the carrier and destination, drawn towards the carrier's share,
    which is drawn towards the overall share, each as if ``prior_rows`` more rows
    had it. A carrier's risks are then moved so that their mean over the scored rows
    is its own share, whatever the mix of destinations. Unseen or NULL carriers and
    destinations fall back to the wider share, and to one half with nothing to learn
    from. A row's own status and actual date are never used.
    """
    split = F.lit(split_date).cast("date")
    rows = shipments.distinct().withColumn("late", is_late())
    past = F.col("late").isNotNull() & (F.col("shipment_date") < split) & (F.col("actual_delivery_date") < split)
    newer = (F.col("shipment_date") >= split) & F.col("expected_delivery_date").isNotNull()
    routes = stage(
        rows.groupBy("carrier_id", "destination_region").agg(
            F.count_if(past).alias("_n"),
            F.coalesce(F.sum(F.when(past, F.col("late"))), F.lit(0)).alias("_late"),
            F.count_if(newer).alias("_scored"),
        ),
        "late-routes",
    )
    totals = routes.agg(F.sum("_late"), F.sum("_n")).first()
    overall = F.lit(totals[0] / totals[1] if totals[1] else 0.5)

    def drawn(late_rows: Column, n: Column, wider: Column) -> Column:
        return (late_rows + wider * prior_rows) / (n + prior_rows)

    carrier = Window.partitionBy("carrier_id")
    wider = F.when(F.col("carrier_id").isNull(), overall).otherwise(
        drawn(F.sum("_late").over(carrier), F.sum("_n").over(carrier), overall)
    )
    unknown = F.col("carrier_id").isNull() | F.col("destination_region").isNull()
    own = F.when(unknown, F.col("_wider")).otherwise(drawn(F.col("_late"), F.col("_n"), F.col("_wider")))
    mean = F.sum(F.col("_own") * F.col("_scored")).over(carrier) / F.sum("_scored").over(carrier)
    risks = (
        routes.withColumn("_wider", wider)
        .withColumn("_own", own)
        .withColumn("_mean", mean)
        .where("_scored > 0")
        .select(
            F.col("carrier_id").alias("_carrier"),
            F.col("destination_region").alias("_region"),
            _with_mean(F.col("_own"), F.col("_mean"), F.col("_wider")).alias("late_risk"),
        )
    )
    same_route = F.col("carrier_id").eqNullSafe(F.col("_carrier")) & F.col("destination_region").eqNullSafe(F.col("_region"))
    return (
        rows.where(newer)
        .join(risks, same_route)
        .select("shipment_id", "carrier_id", "shipment_date", "expected_delivery_date", "late", "late_risk")
    )


def late_hotspots(shipments: DataFrame, min_shipments: int = 30, factor: float = 3.0) -> DataFrame:
    """Combinations of carrier, warehouse, destination and weekday that run late
    clearly more often than usual.

    Every choice of these four attributes groups the distinct rows with both delivery
    dates; NULL is a value of its own. A group of at least ``min_shipments`` stands
    out when its late rows exceed what the overall late share lets expect by more
    than ``factor`` standard deviations. The rows are counted once per full
    combination, and the coarser groups add up those counts.
    """
    chosen = ["carrier_id", "warehouse_id", "destination_region", "weekday"]
    cells = stage(
        shipments.distinct()
        .withColumn("late", is_late())
        .where(F.col("late").isNotNull())
        .withColumn("weekday", F.weekday("shipment_date") + 1)
        .groupBy(*chosen)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("late").alias("_late")),
        "late-cells",
    )
    totals = cells.agg(F.sum("_late"), F.sum("_n")).first()
    usual = F.lit(totals[0] / totals[1] if totals[1] else 0.0)
    names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in chosen))
    groups = cells.cube(*chosen).agg(
        names.alias("grouped_by"), F.sum("_n").alias("shipments"), F.sum("_late").alias("late_shipments")
    )
    expected = F.col("shipments") * usual
    return groups.where(
        (F.col("grouped_by") != "")
        & (F.col("shipments") >= min_shipments)
        & (F.col("late_shipments") - expected > factor * F.sqrt(expected * (1 - usual)))
    ).select(
        "grouped_by",
        *chosen,
        "shipments",
        "late_shipments",
        (F.col("late_shipments") / F.col("shipments")).alias("late_share"),
        usual.alias("usual_share"),
    )

"""Left outer equi-joins from the fact table to its dimensions.

Dimensions are never deduplicated: a key matching k rows yields k output rows,
and the quality operators detect that fan-out. Spark picks the join: a dimension
under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, a larger one is
shuffled. Customers are many and a few of them hold a large share of the shipments:
the shipments of those stay where they are, see :func:`join_uneven_dimension`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.session import stage

# A key with more than this share of the rows would make one task of a shuffle much larger than the others.
FREQUENT_SHARE = 0.01


def project_dimension(dim: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Select the key and the attributes to attach, renamed as ``{source: target}``."""
    return dim.select(F.col(key), *[F.col(src).alias(dst) for src, dst in columns.items()])


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left-join ``fact`` to the projected ``dim`` on ``key`` by exact equality.

    Joining by name moves ``key`` to the front of the output.
    """
    side = project_dimension(dim, key, columns)
    return fact.join(side, on=key, how="left")


def frequent_values(df: DataFrame, key: str, share: float = FREQUENT_SHARE) -> list:
    """The values that more than ``share`` of the rows hold in ``key``, from one pass
    over that column. Some rarer ones may be among them; there are at most ``1 / share``."""
    found = df.select(key).freqItems([key], share).first()[0]
    return [value for value in found if value is not None]


def join_uneven_dimension(fact: DataFrame, dim: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """:func:`join_dimension` for a ``key`` that some values dominate.

    Rows with a frequent key meet the few dimension rows of those keys by a broadcast,
    so they aren't shuffled into one task; nor are rows without a key. ``fact`` is read for each part.
    """
    frequent = frequent_values(fact, key)
    apart = F.col(key).isNull() | F.col(key).isin(frequent)
    few = F.broadcast(dim.where(F.col(key).isin(frequent)))
    usual = join_dimension(fact.where(~apart), dim, key, columns)
    return usual.unionByName(join_dimension(fact.where(apart), few, key, columns))


CUSTOMER_ATTRIBUTES = {"customer_name": "customer_name", "region": "customer_region"}
WAREHOUSE_ATTRIBUTES = {
    "warehouse_name": "warehouse_name",
    "region": "warehouse_region",
    "capacity": "capacity",
}
CARRIER_ATTRIBUTES = {"carrier_name": "carrier_name", "service_level": "service_level"}


def join_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Adds ``customer_name`` and ``customer_region``."""
    return join_uneven_dimension(df, customers, "customer_id", CUSTOMER_ATTRIBUTES)


def join_warehouses(df: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Adds ``warehouse_name``, ``warehouse_region`` and ``capacity``."""
    return join_dimension(df, warehouses, "warehouse_id", WAREHOUSE_ATTRIBUTES)


def join_carriers(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Adds ``carrier_name`` and ``service_level``."""
    return join_dimension(df, carriers, "carrier_id", CARRIER_ATTRIBUTES)


def star_join(
    shipments: DataFrame,
    customers: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
) -> DataFrame:
    """All shipment columns followed by the seven dimension attributes."""
    joined = join_carriers(
        join_warehouses(join_customers(shipments, customers), warehouses),
        carriers,
    )
    attributes = (
        list(CUSTOMER_ATTRIBUTES.values())
        + list(WAREHOUSE_ATTRIBUTES.values())
        + list(CARRIER_ATTRIBUTES.values())
    )
    return joined.select(*shipments.columns, *attributes)


# A dimension with more different rows than this isn't worth sending to every task.
FOLDED_ROWS = 10_000


def numbered_attributes(dim: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """The different rows of ``key`` and its attributes, each with a ``<key>_row`` number;
    written once, so that the numbers stay the same."""
    rows = project_dimension(dim, key, columns).distinct()
    return stage(rows.withColumn(f"{key}_row", F.monotonically_increasing_id()), "numbered-attributes")


def fold_attributes(df: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Put the number of their row in ``known`` (:func:`numbered_attributes`) in place of the
    attributes joined to ``df``, so that a shuffle moves less. Attributes not in ``known`` stay."""
    number = f"{key}_row"
    names = [c for c in known.columns if c not in (key, number)]
    side = known.select(number, *[F.col(c).alias(f"_{c}") for c in (key, *names)])
    same = F.col(key) == F.col(f"_{key}")
    for c in names:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = df.join(F.broadcast(side), same, "left")
    kept = {c: F.when(F.col(number).isNull(), F.col(c)) for c in names}
    return joined.withColumns(kept).select(*df.columns, number)


def unfold_attributes(df: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows as they were before :func:`fold_attributes`."""
    number = f"{key}_row"
    names = [c for c in known.columns if c not in (key, number)]
    side = known.select(number, *[F.col(c).alias(f"_{c}") for c in names])
    joined = df.join(F.broadcast(side), number, "left")
    full = {c: F.coalesce(c, f"_{c}") for c in names}
    return joined.withColumns(full).select(*[c for c in df.columns if c != number])


def repeated_keys(dim: DataFrame, key: str) -> DataFrame:
    """The non-NULL keys that ``dim`` holds more than once, with their ``key_rows``."""
    per_key = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("key_rows"))
    return per_key.where("key_rows > 1")


def with_joined_rows(
    shipments: DataFrame, customers: DataFrame, warehouses: DataFrame, carriers: DataFrame | None = None
) -> DataFrame:
    """Add ``joined_rows``: how many rows the left joins to the dimensions make of
    each shipment row.

    Only keys stored more than once make more than one, so only those are joined.
    The repeated customers are written out first: Spark then plans the join to the
    shipments by their true, small size, not by that of all customers.
    """
    repeated = {
        "customer_id": stage(repeated_keys(customers, "customer_id"), "repeated-customers"),
        "warehouse_id": repeated_keys(warehouses, "warehouse_id"),
    }
    if carriers is not None:
        repeated["carrier_id"] = repeated_keys(carriers, "carrier_id")
    out = shipments.withColumn("joined_rows", F.lit(1).cast("long"))
    for key, counts in repeated.items():
        out = out.join(counts, key, "left")
        out = out.withColumn("joined_rows", F.col("joined_rows") * F.coalesce("key_rows", F.lit(1))).drop("key_rows")
    return out

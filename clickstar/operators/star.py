"""The star schema of one batch: five dimensions and the view fact.

Keys are computed once per row (``with_star_keys``) and shared by the fact and
every dimension, so fact keys always find their dimension row without a join.
Dimensions are grouped aggregates; their surviving attributes come from one
deterministic row (earliest event, then attributes ascending, NULL first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.agents import device_type, operating_system
from clickstar.functions.keys import surrogate_key, view_id
from clickstar.functions.time import date_key, epoch_millis_floor, is_weekend
from clickstar.schema import DIMENSION_COLUMNS, DIMENSION_KEYS, FACT_VIEW_COLUMNS, STAR_TABLES

# Key columns added to a curated batch; the leading underscore keeps them apart
# from the curated columns of the same name.
KEY_COLUMNS = ["_product_key", "_store_key", "_user_key", "_device_key", "_date_id", "_view_id"]
_NEEDED = ["original_id", "event_time", "product_id", "store_id", "user_id_db", "device_id", "ip",
           "user_agent", "resolution", "api_version", "referrer_url", "email_address"]


def with_star_keys(curated: DataFrame, null_preserving: bool = False) -> DataFrame:
    """The columns the star needs plus every key, computed once per row."""
    def k(c: str) -> Column:
        return surrogate_key(F.col(c), null_preserving)

    return curated.select(
        *_NEEDED,
        k("product_id").alias("_product_key"),
        k("store_id").alias("_store_key"),
        k("user_id_db").alias("_user_key"),
        k("device_id").alias("_device_key"),
        date_key(F.col("event_time")).alias("_date_id"),
        view_id(F.col("original_id"), F.col("ip"), F.col("event_time")).alias("_view_id"),
    )


def _earliest(*attrs: str) -> Column:
    """Order of the surviving row: earliest event_time (NULL last), then attributes."""
    t = F.col("event_time")
    return F.min(F.struct(t.isNull().alias("_t_null"), t.alias("_t"), *[F.col(a) for a in attrs]))


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def dim_product(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_product_key").alias("product_id")).distinct() \
        .select("product_id", _null("string").alias("product_name"))


def dim_store(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_store_key").alias("store_id")).distinct() \
        .select("store_id", _null("string").alias("store_name"))


def dim_user(keyed: DataFrame) -> DataFrame:
    return (keyed.groupBy(F.col("_user_key").alias("user_id"))
            .agg(_earliest("email_address").alias("_s"))
            .select("user_id", F.col("_s.email_address").alias("email_address")))


def dim_device(keyed: DataFrame) -> DataFrame:
    attrs = ("device_id", "resolution", "user_agent")
    return (keyed.groupBy(F.col("_device_key").alias("_key"))
            .agg(_earliest(*attrs).alias("_s"))
            .select(F.col("_key").alias("device_id"),
                    F.col("_s.device_id").alias("raw_device_id"),
                    F.col("_s.resolution").alias("resolution"),
                    F.col("_s.user_agent").alias("user_agent"),
                    _null("string").alias("os"),
                    _null("string").alias("device_model"),
                    _null("string").alias("device_type")))


def profiled_dim_device(keyed: DataFrame) -> DataFrame:
    """The device dimension with os and device_type filled from the user-agent rules."""
    dims = dim_device(keyed)
    return dims.select("device_id", "raw_device_id", "resolution", "user_agent",
                       operating_system(F.col("user_agent")).alias("os"), "device_model",
                       device_type(F.col("user_agent"), F.col("resolution")).alias("device_type"))


def dim_date(keyed: DataFrame) -> DataFrame:
    """One row per observed day (and one all-NULL row for NULL times)."""
    t = F.col("_first")
    return (keyed.groupBy("_date_id").agg(F.min("event_time").alias("_first"))
            .select(F.to_date(t).alias("full_date"), F.hour(t).alias("hour"),
                    F.dayofmonth(t).alias("day"), F.month(t).alias("month"), F.year(t).alias("year"),
                    is_weekend(t).alias("is_weekend"), F.col("_date_id").alias("date_id")))


def fact_view(keyed: DataFrame) -> DataFrame:
    """One fact per event; no filter and no deduplication."""
    return keyed.select(
        F.col("_view_id").alias("view_id"),
        F.col("_product_key").alias("product_id"),
        F.col("_device_key").alias("device_id"),
        F.col("_date_id").alias("date_id"),
        F.col("_store_key").alias("store_id"),
        F.col("_user_key").alias("user_id"),
        _null("int").alias("location_id"),
        F.col("ip").alias("ip_address"),
        "api_version", "referrer_url",
        epoch_millis_floor(F.col("event_time")).alias("time_stamp"),
    )


BUILDERS = {
    "dim_product": dim_product,
    "dim_store": dim_store,
    "dim_user": dim_user,
    "dim_device": dim_device,
    "dim_date": dim_date,
    "fact_view": fact_view,
}


def build_star(curated: DataFrame, null_preserving: bool = False, materialize: bool = False,
               profile_devices: bool = False) -> dict[str, DataFrame]:
    """All six tables of a batch, keyed by table name in write order.

    With ``materialize`` the keyed batch is checkpointed to the shared folder
    first, so plans that use several tables (reports, loads) parse the input
    once instead of once per table.  With ``profile_devices`` the device
    dimension's os and device_type are filled instead of left NULL.
    """
    keyed = with_star_keys(curated, null_preserving)
    if materialize:
        keyed = keyed.checkpoint()
    builders = dict(BUILDERS, dim_device=profiled_dim_device) if profile_devices else BUILDERS
    return {name: builders[name](keyed) for name in STAR_TABLES}


def star_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table and, per dimension, the fact rows with no dimension row.

    Facts are counted per key first, so a hot key joins as one row.  The anti-joins are
    NULL-safe, so the NULL date matches the NULL date row.
    """
    fact = tables["fact_view"]
    parts = []
    for name in STAR_TABLES:
        rows = tables[name].groupBy().agg(F.count(F.lit(1)).alias("rows"))
        if name == "fact_view":
            orphans = rows.select(F.lit(name).alias("table_name"), "rows", _null("bigint").alias("orphan_facts"))
        else:
            key = DIMENSION_KEYS[name]
            dim_keys = tables[name].select(F.col(key).alias("_k")).distinct()
            missing = (fact.groupBy(F.col(key).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
                       .join(dim_keys, F.col("_fk").eqNullSafe(F.col("_k")), "left_anti")
                       .groupBy().agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_facts")))
            orphans = rows.crossJoin(missing).select(F.lit(name).alias("table_name"), "rows", "orphan_facts")
        parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def named_dimension(dim: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    """``dim`` (its key, then its name) with the items' current names from the catalog's change log.

    The latest change of a key counts, then the highest ``change_id``.  Changes without an
    id or a name are no names; a key without one stays, unnamed.
    """
    key, name = dim.columns
    given = ~F.col("item_id").rlike(r"^\s*$") & ~F.col("item_name").rlike(r"^\s*$")
    current = (catalog.filter((F.col("kind") == kind) & given)
               .groupBy(surrogate_key(F.col("item_id")).alias("_key"))
               .agg(F.max_by("item_name", F.struct("changed_at", "change_id")).alias("_name")))
    return (dim.join(current, dim[key] == current["_key"], "left")
            .select(key, F.regexp_replace("_name", r"^\s+|\s+$", "").alias(name)))


def new_dimension_rows(batch_dim: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of a batch dimension whose key (NULL-safe) is not stored yet."""
    stored_keys = stored.select(F.col(key).alias("_stored")).distinct()
    return batch_dim.join(stored_keys, batch_dim[key].eqNullSafe(stored_keys["_stored"]), "left_anti")


def non_null_keys(curated: DataFrame) -> DataFrame:
    """Distinct non-NULL keys per dimension in NULL-preserving mode."""
    keyed = with_star_keys(curated, null_preserving=True)
    parts = [keyed.select(F.lit(dim).alias("dimension"), F.col(col).alias("key_value"))
             for dim, col in (("product", "_product_key"), ("store", "_store_key"),
                              ("user", "_user_key"), ("device", "_device_key"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("key_value").isNotNull()).distinct()


__all__ = ["DIMENSION_COLUMNS", "FACT_VIEW_COLUMNS", "build_star", "dim_date", "dim_device",
           "dim_product", "dim_store", "dim_user", "fact_view", "new_dimension_rows",
           "non_null_keys", "star_report", "with_star_keys"]

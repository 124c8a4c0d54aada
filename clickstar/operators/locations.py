"""Where views come from: networks of known location, and the location of each address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar import session
from clickstar.functions.addresses import address_bits, network_prefix
from clickstar.functions.keys import surrogate_key
from clickstar.operators.traffic import strip_ws

PLACE = ["country", "region", "city"]


def located_networks(networks: DataFrame) -> DataFrame:
    """(prefix, network_id, location_id, country, region, city) of the networks that are valid and have a location."""
    return (networks.filter(strip_ws(F.col("location_code")) != "")
            .select(network_prefix(F.col("network")).alias("prefix"), "network_id",
                    surrogate_key(F.col("location_code")).alias("location_id"), *PLACE).filter("prefix IS NOT NULL"))


def dim_location(located: DataFrame) -> DataFrame:
    """One row per location, as its latest network (the highest ``network_id``) names it."""
    latest = F.max_by(F.struct(*PLACE), "network_id").alias("place")
    return located.groupBy("location_id").agg(latest).select("location_id", *[f"place.{c}" for c in PLACE])


def address_locations(addresses: DataFrame, located: DataFrame) -> DataFrame:
    """(ip_address, location_id) by the smallest network that holds the address.

    An address is looked up once for each length that networks have, at most 162, by
    its beginning of that length.  So this is a join of equal keys, not of ranges.
    """
    best = located.groupBy("prefix").agg(F.max_by("location_id", "network_id").alias("location_id"))
    lengths = sorted(r[0] for r in best.select(F.length("prefix")).distinct().collect())
    bits = addresses.select("ip_address").distinct().withColumn("bits", address_bits(F.col("ip_address"))).filter("bits IS NOT NULL")
    tries = (bits.withColumn("size", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))).filter("size <= length(bits)")
             .select("ip_address", F.substring("bits", F.lit(1), F.col("size")).alias("prefix")))
    return tries.join(best, "prefix").groupBy("ip_address").agg(F.max_by("location_id", F.length("prefix")).alias("location_id"))


def backfill_locations(facts: DataFrame, networks: DataFrame, sink) -> DataFrame:
    """Store ``dim_location`` and the facts with their location in ``sink``; return the facts with their place.

    Every fact row stays.  Addresses that are missing, invalid or in no network have no location.
    """
    spark = facts.sparkSession
    located = session.stored(located_networks(networks), "located_networks")
    sink.write("dim_location", dim_location(located), 0)
    found = address_locations(facts, located).select(F.col("ip_address").alias("_ip"), F.col("location_id").alias("_location"))
    joined = facts.join(found, facts["ip_address"] == found["_ip"], "left")
    sink.write("fact_view", joined.select(*[F.col("_location").alias(c) if c == "location_id" else facts[c] for c in facts.columns]), 0)
    stored, places = sink.read(spark, "fact_view"), sink.read(spark, "dim_location").withColumnRenamed("location_id", "_location")
    return stored.join(places, stored["location_id"] == places["_location"], "left").drop("_location")

"""The relay and the star load as programs of their own, started from a settings file.

    spark-submit clickstar/programs.py relay relay.json
    spark-submit clickstar/programs.py star star.json

Settings of the relay: ``source`` and ``target`` topics and a ``checkpoint`` folder.
Settings of the star load: a ``source`` topic, a ``sink`` and a ``checkpoint`` folder.

A topic is ``{"topic": name, "kafka": {"bootstrap_servers": ..., ...}}`` with the fields of
``KafkaSettings``, or ``{"folder": path}`` for record files that stand in for one; a source
may name an ``isolation_level`` (``read_committed`` by default) or a ``glob`` of files.  A
sink is ``{"parquet": folder}`` or ``{"jdbc": {"url": ..., ...}}`` with the fields of
``JdbcTarget``.  Instead of ``password``, ``password_env`` names the environment variable
that holds it.  With ``"drain": true`` a program stops once all records are processed.
"""

from __future__ import annotations

import json
import logging
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from clickstar import session
from clickstar.sources.jdbc import JdbcTarget
from clickstar.sources.sinks import JdbcStarSink, ParquetStarSink
from clickstar.sources.topics import (EXTERNAL_TOPIC, LOCAL_TOPIC, READ_COMMITTED, KafkaSettings, read_kafka_stream,
                                      read_record_stream)
from clickstar.streaming.relay import start_relay
from clickstar.streaming.star_stream import TRIGGER_INTERVAL, start_star_stream

log = logging.getLogger("clickstar.programs")


def _login(fields: dict) -> dict:
    """``fields`` with the password taken from the environment, if they name a variable."""
    fields = dict(fields)
    variable = fields.pop("password_env", None)
    return fields | ({"password": os.environ[variable]} if variable else {})


def read_topic(spark: SparkSession, settings: dict, topic: str) -> DataFrame:
    """The records of a topic as a stream, from the earliest on."""
    if "kafka" in settings:
        return read_kafka_stream(spark, KafkaSettings(**_login(settings["kafka"])), settings.get("topic", topic),
                                 isolation_level=settings.get("isolation_level", READ_COMMITTED))
    return read_record_stream(spark, settings["folder"], glob=settings.get("glob"))


def star_sink(settings: dict):
    if "jdbc" in settings:
        return JdbcStarSink(JdbcTarget(**_login(settings["jdbc"])))
    return ParquetStarSink(settings["parquet"])


def relay(spark: SparkSession, settings: dict) -> None:
    """Copy decodable values from the source topic to the target topic."""
    target = settings["target"]
    kafka = KafkaSettings(**_login(target["kafka"])) if "kafka" in target else None
    query = start_relay(read_topic(spark, settings["source"], EXTERNAL_TOPIC), settings["checkpoint"],
                        target.get("topic", LOCAL_TOPIC), settings=kafka, folder=target.get("folder"),
                        available_now=settings.get("drain", False))
    query.awaitTermination()


def star(spark: SparkSession, settings: dict) -> None:
    """Load the star from the source topic, one micro-batch after the other."""
    query = start_star_stream(read_topic(spark, settings["source"], LOCAL_TOPIC), star_sink(settings["sink"]), settings["checkpoint"],
                              trigger_interval=None if settings.get("drain") else TRIGGER_INTERVAL)
    query.awaitTermination()


PROGRAMS = {"relay": relay, "star": star}


def main(arguments: list[str]) -> None:
    if len(arguments) != 2 or arguments[0] not in PROGRAMS:
        raise SystemExit(f"usage: programs.py {'|'.join(PROGRAMS)} SETTINGS.json")
    name, path = arguments
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    spark = session.configure(SparkSession.builder.appName(f"clickstar-{name}").getOrCreate())
    log.info("starting %s, checkpoint %s", name, settings["checkpoint"])
    PROGRAMS[name](spark, settings)


if __name__ == "__main__":
    main(sys.argv[1:])

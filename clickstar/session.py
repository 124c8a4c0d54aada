"""Session settings every clickstar job relies on, and the shared scratch folder."""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on.

    All times are read in UTC: dates, hours and fallback view ids depend on it.
    Strict JSON allows repeated keys in an object (the last one wins), so the
    JSON validator must accept them too.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write lineage cuts, stream checkpoints and staged tables below it.  A
    local-mode session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, since executors cannot share a
    machine-local folder.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder all executors share")
        path = tempfile.mkdtemp(prefix="clickstar-")
        spark.conf.set(CHECKPOINT_DIR_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    What is read more than once is computed once, and a lost executor does not repeat it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

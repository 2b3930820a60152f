"""Spark session defaults and shared work locations.

Jobs pin the session time zone to UTC, enable adaptive query execution (which
coalesces small shuffle partitions, splits skewed join partitions and turns
sort-merge joins into broadcast joins once the runtime size of a side is known
to be small), and keep the Spark UI off for batch runs.

Intermediate tables, stream checkpoints and staging folders live under the
folder the cluster names in ``spark.checkpoint.dir``. That setting is read
from the session; only a local-mode session without it gets a fresh
temporary folder, so a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "marketlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging data and job outputs.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set and the session runs in local mode, a fresh
    temporary folder becomes the checkpoint folder; on a cluster the
    setting is required.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and staging data")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work folder for one run."""
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", label)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/marketlens/{safe}/{stamp}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage of iterative jobs and keeps costly steps from running
    twice. Every executor can read the files, so a lost executor costs nothing.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of landed Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"

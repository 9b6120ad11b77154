"""Session-level helpers: where jobs write, and how small tables are joined.

Jobs that write tables put them under one shared folder.  It is read from the
session: ``riskframe.output.dir`` when set, otherwise a ``riskframe`` folder
inside ``spark.checkpoint.dir`` (the shared folder a cluster names for
checkpoints).  Only a local-mode session with neither setting gets a fresh
temporary folder, so a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "riskframe.output.dir"

# Largest row count of a dimension-like table that may be broadcast.
BROADCAST_MAX_ROWS = 100_000


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def work_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs, taken from the session."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if checkpoint:
        return checkpoint.rstrip("/") + "/riskframe"
    if _is_local(spark):
        local = tempfile.mkdtemp(prefix="riskframe-")
        spark.sparkContext.setCheckpointDir(local + "/checkpoints")
        spark.conf.set(OUTPUT_CONF, local)
        return local
    raise RuntimeError(
        "Set spark.checkpoint.dir or riskframe.output.dir to a shared folder "
        "before running jobs that write tables."
    )


def output_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's tables.

    The folder is keyed by the job name and by the input paths, so rerunning a
    job over the same inputs replaces (or, for streams, resumes) its own
    output, while runs over other inputs never mix with it.
    """
    tag = ""
    if inputs:
        digest = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()[:12]
        tag = "/" + digest
    return f"{work_root(spark)}/{job}{tag}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data set."""
    return spark.read.parquet(table_path(tables_dir, name))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size.

    The row count is measured with a cheap aggregate; above ``max_rows`` the
    frame is returned unmarked and the planner keeps a shuffle join (with
    adaptive execution free to switch at run time).
    """
    n = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return F.broadcast(df) if n <= max_rows else df


def resolve(df: DataFrame, name: str) -> str:
    """Return the column of ``df`` whose name equals ``name`` ignoring case."""
    wanted = name.lower()
    matches = [c for c in df.columns if c.lower() == wanted]
    if not matches:
        raise KeyError(f"no column {name!r} in {df.columns}")
    if len(matches) > 1:
        raise KeyError(f"column {name!r} is ambiguous in {df.columns}")
    return matches[0]

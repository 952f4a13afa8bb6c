"""Shared storage locations for jobs that persist state.

Stateful jobs (streams, incremental loads, published tables) keep their data in
the shared folder that the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; this module never invents a machine-local
folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder, without a trailing slash.

    ``spark.checkpoint.dir`` itself names a folder that outlives the
    application; the context's checkpoint folder has a new random part in
    each application, so it serves only sessions without the setting.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over ``inputs`` under the shared root.

    The same job over the same inputs gets the same folder, also in a later
    application with the same ``spark.checkpoint.dir``, so a rerun resumes
    from the state a previous run left there.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/marquee/{job}-{digest}"


def checkpoint(df):
    """Cut lineage with a reliable checkpoint in the shared folder.

    Writing a checkpoint runs the plan once more after the job that
    materialises it, so the rows are cached for the write and released
    once the checkpoint files exist.  If an executor holding cached blocks
    is lost meanwhile, Spark recomputes those blocks from the plan; the
    returned frame reads only the checkpoint files.
    """
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def saved(df):
    """Write ``df`` once to the shared folder and return the stored table.

    Cuts the lineage like a checkpoint, in compressed columnar files whose
    exact size Spark knows when it picks a join.  The files stay until the
    shared folder's retention removes them, as checkpoint files do.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/marquee/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def gathered(df, key: str, rows: int, rows_per_task: int = 50_000):
    """Deal about ``rows`` rows of ``df`` to tasks by ``key``, few enough for each to stay in memory.

    Windows and groupings by ``key``, with or without more columns, then need
    no other shuffle, also where they first turn a row into many.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, -(-rows // rows_per_task)), key)


def read_if_there(spark: SparkSession, path: str, schema: str | None = None):
    """The Parquet table at ``path``, or None where nothing has been written yet.

    Any other failure to read it is raised, so damaged state is never taken
    for a first run.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None

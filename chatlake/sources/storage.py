"""Where jobs keep the tables they write and the state of their streams.

Every written table and every stream checkpoint lives under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting (tests, a laptop) gets a folder of its own, created
once and recorded on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset and the
    session is local, a private folder is created and set, so that local
    runs behave like the cluster. On a cluster without the setting the job
    fails rather than write to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_ROOT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_ROOT_KEY)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables or checkpoint "
            "need a shared folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="chatlake-")
    spark.conf.set(_ROOT_KEY, root)
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/chatlake/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used by iterative jobs (graph walks, pointer doubling) so that a lost
    executor recomputes from the last written step, never from the start.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

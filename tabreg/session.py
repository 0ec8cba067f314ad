"""Session helpers: the shared work folder where jobs write tables, bundles and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
from urllib.parse import unquote

from pyspark.sql import SparkSession

#: Most bytes of a single file that are dealt to one task; as rows they take several times as much.
FILE_BYTES_A_TASK = 8_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    On a cluster the setting must name shared storage; only a local-mode session without it
    gets a fresh folder of its own, which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="tabreg-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a folder, and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, source_dir: str, stage: str) -> str:
    """A stage's output folder for one input folder, under the shared checkpoint folder."""
    key = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tabreg/{key}/{stage}"


def spread(df, bytes_a_task: int = FILE_BYTES_A_TASK):
    """Deal the rows of a table stored as a single file to all cores, and to more tasks if it is large.

    One file is often one row group, which a single task has to read whole. A table of
    several files is split by Spark's own read settings and passes without a shuffle.
    """
    files = df.inputFiles()
    if len(files) == 1:
        spark = df.sparkSession
        size = spark.read.format("binaryFile").load(unquote(files[0])).select("length").first()["length"]
        return df.repartition(max(spark.sparkContext.defaultParallelism, -(-size // bytes_a_task)))
    return df


def compile_wide_rows(spark: SparkSession) -> None:
    """Let Spark split the code it generates for projections of many long expressions.

    The JVM never compiles a method of more than 8,000 bytes of code, it interprets it row by row. Above
    this limit Spark runs the same projection as many short methods. The setting holds for the session.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)

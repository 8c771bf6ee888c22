"""Where jobs write their tables, and how a table is replaced atomically.

Output goes below the shared folder the cluster names in
``spark.checkpoint.dir``.  Each run writes to a fresh sub-folder, so a job never
overwrites its own input and a retried run never sees a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster: ``spark.checkpoint.dir`` or the context's."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their tables"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared folder for one table of one run."""
    return f"{shared_dir(spark)}/farelens/{name}/run-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the table read back.

    Reading back cuts the lineage: later actions scan the written files instead
    of recomputing the plan, and a lost executor costs a file re-read only.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh path named ``name`` and return the landed table."""
    return write_parquet(df, new_path(df.sparkSession, name))


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for a plan that reads it several times.

    The rows are checkpointed to the shared folder, so each later read scans
    them instead of repeating the scan and shuffle that produced them, and a
    lost executor costs a re-read rather than a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def _committed(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """``(version, folder name)`` of every finished version folder under ``table_dir``."""
    fs, root = _hadoop_fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        number = name[2:].split("-", 1)[0]
        if status.isDirectory() and name.startswith("v=") and number.isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append((int(number), name))
    return sorted(out)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` with at least one finished write (``_SUCCESS`` present)."""
    return sorted({v for v, _ in _committed(spark, table_dir)})


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame | None:
    """Version ``version`` of a versioned table, or None if no write of it finished."""
    names = [n for v, n in _committed(spark, table_dir) if v == version]
    return spark.read.parquet(f"{table_dir}/{names[0]}") if names else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest finished version of a versioned table, or None if it has none."""
    versions = committed_versions(spark, table_dir)
    return read_version(spark, table_dir, versions[-1]) if versions else None


def write_version(df: DataFrame, table_dir: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as a version of ``table_dir`` (the next one by default) and return it read back.

    Every write goes to its own folder ``v=<version>-<attempt>``; a version
    becomes visible only when Spark's job commit writes its ``_SUCCESS``
    marker, so readers switch from the old version to the new one in one step
    and never see a partial table.  Nothing is deleted: a write that failed
    half-way stays invisible, and writing a version again (a replayed
    micro-batch, say) adds an equal copy that readers may pick instead.
    """
    spark = df.sparkSession
    if version is None:
        versions = committed_versions(spark, table_dir)
        version = (versions[-1] + 1) if versions else 1
    path = f"{table_dir}/v={version:08d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def completed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first finished attempt saved under ``path``, marked by a ``_COMPLETE-<attempt>`` folder."""
    fs, root = _hadoop_fs(spark, path)
    if not fs.exists(root):
        return None
    done = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith("_COMPLETE-"))
    return f"{path}/{done[0][len('_COMPLETE-'):]}" if done else None


def mark_complete(spark: SparkSession, path: str, attempt: str) -> None:
    """Mark attempt ``attempt`` under ``path`` as finished; written last, after its data."""
    spark.createDataFrame([(attempt,)], "attempt string").write.parquet(f"{path}/_COMPLETE-{attempt}")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of input files or folders: qualified path, size and modification time."""
    import hashlib

    parts = []
    for p in paths:
        fs, jpath = _hadoop_fs(spark, p)
        st = fs.getFileStatus(jpath)
        size = fs.getContentSummary(jpath).getLength()
        parts.append(f"{fs.makeQualified(jpath).toString()}:{size}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def code_fingerprint(*modules) -> str:
    """Identity of the code in ``modules``, so that results saved by other code are not reused."""
    import hashlib
    import inspect

    return hashlib.sha1("".join(inspect.getsource(m) for m in modules).encode()).hexdigest()[:16]


def derived_table(spark: SparkSession, name: str, key: str, build) -> DataFrame:
    """A table derived from fixed inputs, built once per ``key`` and reused by later jobs.

    ``build()`` returns the DataFrame to land.  Each build writes to its own
    attempt folder and is marked complete last, so concurrent or interrupted
    builds never expose a partial table.
    """
    path = f"{shared_dir(spark)}/farelens/{name}/{key}"
    done = completed_attempt(spark, path)
    if done is None:
        attempt = uuid.uuid4().hex
        build().write.parquet(f"{path}/{attempt}")
        mark_complete(spark, path, attempt)
        done = f"{path}/{attempt}"
    return spark.read.parquet(done)

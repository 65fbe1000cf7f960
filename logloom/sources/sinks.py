"""Result sinks: versioned tables, quarantine tables and keyed merges.

A result table is a folder whose sub-folders ``run=<id>`` each hold one
complete version.  Publishing writes a new version and reads it back, which
also cuts the lineage of the plan that produced it.  Nothing is deleted: the
current table is the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.sources.locations import job_dir, run_id


def table_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    return job_dir(spark, "tables", name, root=root)


def publish(df: DataFrame, name: str, root: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of result table ``name``; return that version.

    With ``partition_by``, each value of that column has a folder of its own.
    """
    spark = df.sparkSession
    path = f"{table_dir(spark, name, root)}/run={run_id()}"
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def read_versions(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """All versions of a result table with their ``run`` column, or None if it has none yet."""
    base = table_dir(spark, name, root)
    try:
        return spark.read.option("basePath", base).parquet(base)
    except Exception as err:  # the folder does not exist before the first run
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_version(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The newest version of a result table, or None."""
    versions = read_versions(spark, name, root)
    if versions is None:
        return None
    newest = versions.agg(F.max("run").alias("run"))
    return versions.join(F.broadcast(newest), "run", "left_semi").drop("run")


def merge_keyed(
    df: DataFrame, name: str, keys: list[str], root: str | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Merge ``df`` into table ``name`` by ``keys``; return the merged version and change counts.

    New values replace old ones, new keys are added and keys that ``df`` no
    longer holds are deleted, so the merged table equals ``df``.  The counts of
    inserted, updated, unchanged and deleted keys are observed while writing.
    """
    spark = df.sparkSession
    previous = latest_version(spark, name, root)
    value_cols = [c for c in df.columns if c not in keys]
    new = df.select(*keys, F.struct(*value_cols).alias("_new"))
    if previous is None:
        joined = new.withColumn("_old", F.lit(None).cast(new.schema["_new"].dataType))
    else:
        old = previous.select(*keys, F.struct(*value_cols).alias("_old"))
        joined = new.join(old, keys, "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_new").isNull(), "delete")
        .when(F.col("_old") == F.col("_new"), "same")
        .otherwise("update")
    )
    obs = Observation(f"merge_{name}")
    marked = joined.withColumn("_change", change).observe(
        obs,
        F.count_if(F.col("_change") == "insert").alias("inserted"),
        F.count_if(F.col("_change") == "update").alias("updated"),
        F.count_if(F.col("_change") == "same").alias("unchanged"),
        F.count_if(F.col("_change") == "delete").alias("deleted"),
    )
    kept = marked.where(F.col("_change") != "delete").select(*keys, "_new.*")
    merged = publish(kept, name, root)
    return merged, dict(obs.get)


def stage(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write an intermediate result to a fresh folder under the shared folder and read it back.

    Used where a plan would otherwise evaluate one expensive subtree several
    times (an ordered scan feeding several scans); the written copy also cuts
    the lineage, so a lost executor recomputes from it rather than from the
    source tables.
    """
    spark = df.sparkSession
    path = job_dir(spark, "stages", name, f"run={run_id()}", root=root)
    df.write.parquet(path)
    return spark.read.parquet(path)

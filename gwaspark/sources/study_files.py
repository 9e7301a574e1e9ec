"""One association table from the result files that a manifest lists.

Each study has a file of its own, or a folder of part files. The files name no
study, and their columns differ: what a file lacks is null. All files are read
in one plan, however many there are; only their paths pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.operators.manifest import with_study_ids
from gwaspark.sources.sinks import _fs_and_path
from gwaspark.sources.tables import GWAS_SCHEMA

FILE_SCHEMA = {name: kind for name, kind in GWAS_SCHEMA.items() if name != "study_id"}
LISTED_DDL = "study_id string, file string, found boolean"


def _comparable(path):
    """A path with one slash after its scheme, as Spark and the file systems write them differently."""
    return F.regexp_replace(path, "^([A-Za-z0-9+.-]+:)/+", "$1/")


def study_files(manifest: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of all listed files with the study id from the path, and which files were found.

    A listed path is opened as it stands, or as ``<folder>/<study_id>.parquet`` if a folder is
    given. A study listed several times is read once, from its first path. Missing files are
    reported and give no rows.
    """
    spark = manifest.sparkSession
    studies = with_study_ids(manifest).groupBy("study_id").agg(F.min_by("path", "line_no").alias("path"))
    listed, keys = [], {True: [], False: []}
    for study, path in studies.where("study_id <> ''").collect():
        file = f"{folder.rstrip('/')}/{study}.parquet" if folder else path
        fs, hadoop_path = _fs_and_path(spark, file)
        found = bool(fs.exists(hadoop_path))
        listed.append((study, file, found))
        if found:
            keys[bool(fs.getFileStatus(hadoop_path).isDirectory())].append((fs.makeQualified(hadoop_path), study))
    rows = spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in GWAS_SCHEMA.items()))
    for is_folder, found in keys.items():
        if found:
            rows = rows.unionByName(_read(spark, found, is_folder))
    return rows, spark.createDataFrame(listed, LISTED_DDL)


def _read(spark, found: list[tuple], are_folders: bool) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind in FILE_SCHEMA.items())
    path = F.col("_metadata.file_path")
    path = F.regexp_replace(path, "/[^/]*$", "") if are_folders else path
    rows = spark.read.schema(schema).parquet(*[file.toString() for file, _ in found]).select("*", _comparable(path).alias("_file"))
    # One row for each listed study; files are named by their encoded paths.
    names = spark.createDataFrame([(file.toUri().toString(), study) for file, study in found], "_file string, study_id string").withColumn("_file", _comparable(F.col("_file")))
    return rows.join(F.broadcast(names), "_file").select(*GWAS_SCHEMA)

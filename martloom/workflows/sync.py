"""Copy datasets between two storage roots. Swap the roots to sync in the opposite direction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)

from martloom.functions.text import ends_with_any
from martloom.session import create_small_dataframe
from martloom.sources.files import DATA_SUFFIXES
from martloom.sources.listing import copy_files, list_files, relative_path
from martloom.sources.storage import DatasetSwap, Folder
from martloom.workflows.outcomes import STEP_ERRORS, format_error, log_job_totals


def list_dataset_files(
    spark: SparkSession, root: str, suffixes: Sequence[str] = DATA_SUFFIXES
) -> DataFrame:
    """List all dataset files under ``root``, each with its ``dataset`` name."""
    files_df = list_files(
        spark,
        root,
        skip=(col("folder") == "") & ~ends_with_any(col("file_name"), suffixes),
    )
    return files_df.withColumn("dataset", substring_index(relative_path(), "/", 1))


def copy_datasets(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    suffixes: Sequence[str] = DATA_SUFFIXES,
    overwrite: bool = True,
) -> DataFrame:
    """Copy the datasets in ``source_root`` whose names end in one of ``suffixes``.

    Files are copied byte for byte on the executors. A target dataset is replaced only after all
    of its files have been copied, and a failed dataset does not stop the others. If ``overwrite``
    is false, datasets that already exist in the target are skipped. Returns each dataset's ``action``
    (``copied``, ``skipped`` or ``failed``) and ``error``.
    """
    source = Folder(spark, source_root)
    swap = DatasetSwap(spark, target_root)
    if not source.exists():
        raise FileNotFoundError(source.root)
    if source.root == swap.folder.root:
        raise ValueError(f"Source and target are the same: {source.root}")
    files_df = to_copy_df = list_dataset_files(spark, source_root, suffixes)
    if not overwrite and swap.folder.exists():
        existing_df = (
            list_dataset_files(spark, target_root, suffixes)
            .select("dataset")
            .distinct()
        )
        to_copy_df = files_df.join(existing_df, "dataset", "anti")

    # Executors copy single-file datasets directly to the target. Only directories, and files
    # whose name conflicts with a target directory, need to be staged and swapped in.
    is_single_file = col("folder") == ""
    direct_copies_df = copy_files(
        to_copy_df.filter(is_single_file), source_root, target_root
    )
    to_stage_df = to_copy_df.filter(~is_single_file).unionByName(
        direct_copies_df.filter(isnotnull("error")).drop("error")
    )
    staged_copies_df = copy_files(
        to_stage_df, source_root, swap.folder.path(swap.incoming)
    )

    def publish_dataset(name: str, copy_error: str | None) -> tuple[str, str | None]:
        try:
            if not copy_error:
                swap.publish(name)
        except STEP_ERRORS as error:
            return name, format_error(error)
        return name, copy_error

    swap_results = [
        publish_dataset(*row)
        for row in staged_copies_df.groupBy("dataset").agg(F.min("error")).collect()
    ]
    direct_successes_df = direct_copies_df.filter(isnull("error")).select(
        "dataset", "error"
    )
    attempted_df = direct_successes_df.union(
        create_small_dataframe(spark, swap_results, "dataset string, error string")
    )
    outcomes_df = attempted_df.withColumn(
        "action", when(isnull("error"), "copied").otherwise("failed")
    )
    results_df = (
        files_df.select("dataset")
        .distinct()
        .join(outcomes_df, "dataset", "left")
        .select("dataset", coalesce("action", lit("skipped")).alias("action"), "error")
    )
    log_job_totals("copy", results_df, col("action") != "failed")
    return results_df

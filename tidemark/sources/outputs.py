"""Read and write the six CSV outputs consumed by downstream stages and investigators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_distinct, lit, raise_error, when

from tidemark.operators.frames import union_all
from tidemark.operators.thresholds import pivot_columns
from tidemark.session import run_concurrently
from tidemark.settings import METRICS, PERCENTILES
from tidemark.sources import schemas
from tidemark.sources.csv_files import read_csv, write_csv
from tidemark.sources.folders import Folder

# An output's provenance. The manifest is written last, into the output's own folder, and is deleted on
# overwrite, so it never accompanies a partial output. The file also records the row and file counts written.
Manifest = Mapping[str, Any]
_MANIFEST_FILE = "_receipt.json"


class OutputStore:
    """Saves and reads outputs by name, using their declared schemas."""

    def __init__(
        self, folder: Folder, percentiles: Sequence[float] = PERCENTILES
    ) -> None:
        self.folder = folder
        alerts_schema = {
            **schemas.ALERTS_SCHEMA,
            **dict.fromkeys(pivot_columns(percentiles), "double"),
        }
        self.columns: dict[str, schemas.Columns] = {
            "profiles": schemas.PROFILES_SCHEMA,
            "segments": schemas.HOLDER_SEGMENTS_SCHEMA,
            **dict.fromkeys(
                metric_output_names("thresholds"), schemas.THRESHOLDS_SCHEMA
            ),
            **dict.fromkeys(metric_output_names("alerts"), alerts_schema),
        }

    def save(self, outputs: Mapping[str, DataFrame], manifest: Manifest) -> None:
        """Overwrite the named outputs."""
        run_concurrently(
            self.folder.spark,
            *[partial(self._save, name, df, manifest) for name, df in outputs.items()],
        )

    def _save(self, name: str, df: DataFrame, manifest: Manifest) -> None:
        observation = Observation()
        observed_df = df.select(*self.columns[name]).observe(
            observation, count("*").alias("rows")
        )
        write_csv(observed_df, (self.folder / name).path)
        write_stats = {"rows": observation.get["rows"], "files": self._file_count(name)}
        (self.folder / name).create_json(
            _MANIFEST_FILE, {**manifest, "written": write_stats}
        )

    def save_by_metric(
        self, output_type: str, df: DataFrame, manifest: Manifest
    ) -> None:
        """Save "thresholds" or "alerts" as one output per metric. ``df`` is evaluated once per metric."""
        self.save(
            {
                f"{output_type}_{metric}": df.filter(col("metric") == metric)
                for metric in METRICS
            },
            manifest,
        )

    def receipt(self, name: str) -> Manifest | None:
        """Return an output's provenance, or None if the output is absent, incomplete or missing a data file."""
        manifest = self._saved_receipt(name)
        if not manifest or self._lacks_files(name):
            return None
        return {key: value for key, value in manifest.items() if key != "written"}

    def read(self, name: str) -> DataFrame:
        """Read a complete output, either saved by this store or written externally with a _SUCCESS marker."""
        if not any(map((self.folder / name).contains, (_MANIFEST_FILE, "_SUCCESS"))):
            raise FileNotFoundError(
                f"{self.folder / name} is missing or unfinished; run the job that saves it"
            )
        if self._lacks_files(name):
            raise FileNotFoundError(
                f"{self.folder / name} has lost a file; run the job that saves it again"
            )
        return read_csv(
            self.folder.spark, (self.folder / name).path, self.columns[name]
        )

    def read_by_metric(self, output_type: str) -> DataFrame:
        return union_all(
            self.read(f"{output_type}_{metric}").select(
                lit(metric).alias("metric"), "*"
            )
            for metric in METRICS
        )

    def summary(self) -> DataFrame:
        """Return the row and distinct holder counts of each output. The holder count is null for thresholds.

        Evaluating the result fails if an output's row count differs from the count in its manifest.
        """
        summary_dfs = []
        for name, columns in self.columns.items():
            holder_count = (
                count_distinct("holder_id")
                if "holder_id" in columns
                else lit(None).cast("bigint")
            )
            counts_df = self.read(name).agg(
                count("*").alias("row_count"), holder_count.alias("holder_count")
            )
            if write_stats := self._saved_receipt(name).get("written"):
                error_message = f"{self.folder / name} no longer has the {write_stats['rows']} rows that were written"
                row_count_check = when(
                    col("row_count") != write_stats["rows"], raise_error(error_message)
                )
                counts_df = counts_df.withColumn(
                    "row_count", row_count_check.otherwise(col("row_count"))
                )
            summary_dfs.append(counts_df.select(lit(name).alias("output_name"), "*"))
        return union_all(summary_dfs)

    def _saved_receipt(self, name: str) -> Manifest:
        output_folder = self.folder / name
        return (
            output_folder.read_json(_MANIFEST_FILE)
            if output_folder.contains(_MANIFEST_FILE)
            else {}
        )

    def _file_count(self, name: str) -> int:
        return sum(
            not filename.startswith(("_", "."))
            for filename in (self.folder / name).names()
        )

    def _lacks_files(self, name: str) -> bool:
        return self._file_count(name) < self._saved_receipt(name).get(
            "written", {}
        ).get("files", 0)


def metric_output_names(output_type: str) -> list[str]:
    return [f"{output_type}_{metric}" for metric in METRICS]

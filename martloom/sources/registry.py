"""The source registry: one YAML or JSON file that lists a project's files, APIs and databases.

``examples/sources.yml`` shows every setting.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martloom.session import create_small_dataframe
from martloom.sources.files import Dataset, find_datasets
from martloom.sources.raw import RAW_SCHEMAS

try:
    import yaml
except ImportError:
    yaml = None

POLICIES = ("notify", "auto_ingest", "ignore")


@dataclass(frozen=True)
class IngestionSettings:
    """File ingestion settings: new-file policy, polling interval and row count checks."""

    on_new_file: str = "notify"
    interval_seconds: float = 60
    check_empty_files: bool = True
    min_row_count: int = 1

    def __post_init__(self) -> None:
        if self.on_new_file not in POLICIES:
            raise ValueError(f"on_new_file must be one of {', '.join(POLICIES)}")

    @classmethod
    def from_section(cls, section: Mapping) -> IngestionSettings:
        config = {
            **section,
            **(section.get("watch") or {}),
            **(section.get("quality_checks") or {}),
        }
        return cls(
            **{
                field.name: config[field.name]
                for field in fields(cls)
                if field.name in config
            }
        )

    @property
    def min_rows(self) -> int:
        """The minimum row count a file needs to overwrite its target table."""
        return max(self.min_row_count, int(self.check_empty_files))


def _parse_endpoint(entry: Mapping) -> dict:
    params = [
        {"key": key, "value": str(value)}
        for key, raw_value in (entry.get("params") or {}).items()
        for value in (raw_value if isinstance(raw_value, list) else [raw_value])
        if value is not None
    ]
    return {**entry, "params": params}

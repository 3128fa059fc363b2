"""Read and write CSV, Parquet and JSON datasets. A dataset is a single file or a folder of files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_csv,
    lit,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from martloom.functions.json_text import is_json
from martloom.operators.nested import union_all
from martloom.operators.profiling import cast_columns, infer_column_types
from martloom.session import create_small_dataframe
from martloom.sources.json_schemas import infer_record_schema
from martloom.sources.listing import HIDDEN_PREFIXES, copy_to_visible_paths
from martloom.sources.storage import Folder, escape_glob

Options = Mapping[str, str | bool]

# Reader options per format. CSV follows RFC 4180 and has a header. Line breaks in quoted fields
# require multiLine, which makes files non-splittable.
STRICT_READ_OPTIONS: dict[str, Options] = {
    ".csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    ".parquet": {},
    ".json": {"mode": "FAILFAST"},
}
DATA_SUFFIXES = tuple(STRICT_READ_OPTIONS)
DATA_PATTERNS = tuple(f"*{suffix}" for suffix in DATA_SUFFIXES)
CSV_DELIMITERS = (",", ";", "\t", "|")

# Writer options per format. By default, Spark trims CSV fields, omits null fields from JSON
# and truncates timestamps to milliseconds.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
WRITE_OPTIONS: dict[str, Options] = {
    ".csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **TIMESTAMP_FORMAT_OPTIONS,
    },
    ".parquet": {},
    ".json": {"ignoreNullFields": False, **TIMESTAMP_FORMAT_OPTIONS},
}


@dataclass(frozen=True)
class Dataset:
    """A file or folder to load. If omitted, ``table`` is derived from the file name and ``schema``
    (a DDL string) is inferred. Fractional numbers are inferred as doubles, so values with more
    than 15 digits of precision need an explicit schema."""

    path: str
    table: str | None = None
    schema: str | None = None
    options: Options = field(default_factory=dict)

    @property
    def name(self) -> str:
        return PurePosixPath(self.path).name

    @property
    def table_name(self) -> str:
        return self.table or "raw_" + re.sub(
            "[- ]", "_", PurePosixPath(self.path).stem.lower()
        )


def find_datasets(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str] = DATA_PATTERNS,
    schemas: Mapping[str, str] | None = None,
    options: Options | None = None,
) -> list[Dataset]:
    """List the datasets directly in ``folder`` that match any pattern. ``schemas`` is keyed by dataset name."""
    landing_folder = Folder(spark, folder)
    if not landing_folder.exists():
        raise FileNotFoundError(landing_folder.root)
    return [
        Dataset(
            landing_folder.path(name),
            schema=(schemas or {}).get(name),
            options=options or {},
        )
        for name in landing_folder.names()
        if any(fnmatchcase(name, pattern) for pattern in patterns)
    ]


def find_seeds(
    spark: SparkSession, folder: str, schemas: Mapping[str, str] | None = None
) -> list[Dataset]:
    """List a project's CSV seed files, using each file's stem as its table name."""
    return [
        Dataset(seed.path, PurePosixPath(seed.path).stem, seed.schema)
        for seed in find_datasets(spark, folder, ["*.csv"], schemas)
    ]


def get_suffix(path: str) -> str:
    return PurePosixPath(path).suffix.lower()


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read a dataset in the format indicated by its suffix, inferring the schema if none is given.

    A malformed record fails the read instead of producing a row of nulls.
    """
    readers = {".csv": read_csv, ".parquet": read_parquet, ".json": read_json}
    if get_suffix(path) not in readers:
        raise ValueError(f"Unsupported file type: {path}")
    return readers[get_suffix(path)](
        spark, _ensure_visible_path(spark, path), schema, options
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    options: Options | None = None,
) -> DataFrame:
    return _build_reader(spark, schema, options or {}).parquet(escape_glob(path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read CSV, validating each file's header against the schema to prevent misaligned columns.

    Unless set in ``options``, the delimiter and ``multiLine`` are detected from the full dataset.
    If no quoted field contains a line break, files can be split across tasks.
    """
    user_options = {
        "sep" if name == "delimiter" else name: value
        for name, value in (options or {}).items()
    }
    infer_by_line = not schema and user_options.keys() <= {"sep"}
    detected_options = (
        {}
        if user_options.keys() >= {"sep", "multiLine"}
        else _detect_csv_dialect(
            _read_nonblank_text(spark, [path]), user_options, infer_by_line
        )
    )
    read_options = {**STRICT_READ_OPTIONS[".csv"], **detected_options, **user_options}
    if schema:
        return _build_reader(spark, schema, read_options).csv(escape_glob(path))
    if infer_by_line and "multiLine" not in detected_options:
        return _infer_csv_types_by_line(spark, path, read_options)
    return infer_column_types(_read_csv_as_strings(spark, path, read_options))


def read_json(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read JSON Lines files or multiline JSON files that each contain one object or array.

    The layout is detected per file unless the ``multiLine`` option is set.
    """
    read_options = {**STRICT_READ_OPTIONS[".json"], **(options or {})}

    def read_files(multi_line: bool, paths: list[str]) -> DataFrame:
        read_schema = schema
        if multi_line and not schema and any(map(_breaks_schema_inference, paths)):
            read_schema = infer_record_schema(
                _read_nonblank_text(spark, paths, whole_files=True), "value"
            )
        return _build_reader(
            spark, read_schema, {**read_options, "multiLine": multi_line}
        ).json(list(map(escape_glob, paths)))

    layouts = (
        {read_options["multiLine"]: [path]}
        if "multiLine" in read_options
        else _detect_json_layouts(spark, path)
    )
    return union_all(read_files(*layout) for layout in layouts.items())


def write_dataset(df: DataFrame, path: str) -> None:
    """Write a new dataset in the format indicated by its suffix, preserving string values exactly."""
    suffix = get_suffix(path)
    if suffix not in DATA_SUFFIXES:
        raise ValueError(f"Unsupported file type: {path}")
    df.write.save(path, suffix.lstrip("."), **WRITE_OPTIONS[suffix])


def _build_reader(
    spark: SparkSession, schema: StructType | str | None, options: Options
) -> DataFrameReader:
    reader = spark.read.options(**options)
    return reader.schema(schema) if schema else reader


def _breaks_schema_inference(path: str) -> bool:
    """Check for glob characters, which Spark's ``multiLine`` schema inference expands even when escaped."""
    return escape_glob(path) != path


def _ensure_visible_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the path of a visible copy if it is a hidden file that Spark would skip."""
    location = Folder(spark, path)
    folder, _, name = location.root.rpartition("/")
    if not (name.startswith(HIDDEN_PREFIXES) and location.is_file()):
        return path
    listing_df = create_small_dataframe(
        spark, [("", name)], "folder string, file_name string"
    )
    return copy_to_visible_paths(listing_df, folder).first()["copy"]


def _read_csv_as_strings(spark: SparkSession, path: str, options: Options) -> DataFrame:
    """Read CSV with every column as a string."""
    header_options = (
        {**options, "multiLine": False} if _breaks_schema_inference(path) else options
    )
    string_schema = (
        _build_reader(spark, None, header_options).csv(escape_glob(path)).schema
    )
    return _build_reader(spark, string_schema, options).csv(escape_glob(path))


def _infer_csv_types_by_line(
    spark: SparkSession, path: str, options: Options
) -> DataFrame:
    """Read CSV, inferring types and checking that each line is one record in a single pass.

    Only an unclosed quote or a malformed line triggers a second pass with the regular CSV reader.
    """
    strings_df = _read_csv_as_strings(spark, path, {**options, "multiLine": False})
    # Lines never contain a carriage return, so this reads whole lines while skipping each file's header.
    lines = spark.read.csv(
        escape_glob(path), "line string", sep="\r", quote="\r", header=True
    )
    line = col("line")
    field_names = [f"_{index}" for index in range(len(strings_df.columns))]
    dialect = {
        "sep": options["sep"],
        "escape": options["escape"],
        "columnNameOfCorruptRecord": "malformed",
    }
    record = from_csv(
        line,
        ", ".join(f"{name} string" for name in (*field_names, "malformed")),
        dialect,
    )
    # A flag column is inferred as boolean if any line sets it. from_csv treats U+FFFF as end of line.
    flags = {
        "malformed": when(
            col("malformed").isNotNull() | line.contains("\uffff"), "true"
        ),
        "open_quote": when(
            line.contains('"') & _strip_quoted_text(line).contains('"'), "true"
        ),
    }
    parsed_df = (
        lines.withColumn("record", record)
        .select("line", "record.*")
        .withColumns(flags)
        .drop("line")
    )
    inferred_types = dict(infer_column_types(parsed_df).dtypes)
    if inferred_types["open_quote"] == "boolean":
        return infer_column_types(
            _read_csv_as_strings(spark, path, {**options, "multiLine": True})
        )
    if inferred_types["malformed"] == "boolean":
        return infer_column_types(strings_df)
    return cast_columns(strings_df, [inferred_types[name] for name in field_names])


def _strip_quoted_text(line: Column) -> Column:
    return regexp_replace(line, '"[^"]*"', "")


def _detect_csv_dialect(
    lines: DataFrame, user_options: Options, infer_by_line: bool = False
) -> Options:
    """Detect ``sep`` and ``multiLine``. Of the ``CSV_DELIMITERS`` found in the header, prefer the first
    that gives every line the same field count, falling back to the first found.

    If ``infer_by_line`` is set and the header is enough to determine the delimiter, only the header is read
    and ``multiLine`` detection is deferred to type inference.
    """
    unquoted = _strip_quoted_text(col("value"))
    delimiter_counts = [
        regexp_count(unquoted, lit(re.escape(delimiter)))
        for delimiter in CSV_DELIMITERS
    ]
    is_header_complete, *header_counts = lines.select(
        ~unquoted.contains('"'), *delimiter_counts
    ).first() or [False] + [0] * len(delimiter_counts)
    candidates = [
        delimiter
        for delimiter, count in zip(CSV_DELIMITERS, header_counts, strict=True)
        if count
    ]
    if (
        infer_by_line
        and is_header_complete
        and (len(candidates) < 2 or "sep" in user_options)
    ):
        return {"sep": (candidates or CSV_DELIMITERS)[0]}
    consistency_checks = [F.min(count) == F.max(count) for count in delimiter_counts]
    has_open_quote, *is_consistent = lines.agg(
        F.max(unquoted.contains('"')), *consistency_checks
    ).first()
    best_index = max(
        range(len(delimiter_counts)),
        key=lambda index: header_counts[index] and 1 + is_consistent[index],
    )
    parsing_overrides = user_options.keys() & {"quote", "escape", "encoding"}
    return {
        "sep": CSV_DELIMITERS[best_index],
        "multiLine": bool(has_open_quote or parsing_overrides),
    }


def _detect_json_layouts(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group paths by whether they need ``multiLine``. Files are listed individually only for mixed layouts."""
    is_invalid_json = ~is_json(col("value"))
    files = (
        _read_nonblank_text(spark, [path])
        .groupBy("file")
        .agg(F.max(is_invalid_json).alias("indented"))
    )
    layouts = {
        multi_line: [path]
        for (multi_line,) in files.select("indented").distinct().collect()
    }
    if len(layouts) > 1:
        files_by_layout = files.groupBy("indented").agg(collect_list("file")).collect()
        layouts = {
            multi_line: list(map(unquote, uris)) for multi_line, uris in files_by_layout
        }
    # In multiLine mode, Spark would read only the first JSON value in a file and silently drop the rest.
    if (
        True in layouts
        and not _read_nonblank_text(spark, layouts[True], whole_files=True)
        .filter(is_invalid_json)
        .isEmpty()
    ):
        raise ValueError(f"Neither JSON lines nor one JSON value per file: {path}")
    return layouts or {False: [path]}


def _read_nonblank_text(
    spark: SparkSession, paths: Sequence[str], whole_files: bool = False
) -> DataFrame:
    """Read non-blank lines or whole files into a ``value`` column, stripping any byte-order mark."""
    text_df = spark.read.text(list(map(escape_glob, paths)), wholetext=whole_files)
    value = regexp_replace("value", r"\A\x{FEFF}", "").alias("value")
    return text_df.select(value, col("_metadata.file_path").alias("file")).filter(
        col("value").rlike(r"\S")
    )

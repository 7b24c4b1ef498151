"""Typed Parquet scans of the staged tables.

The declared schema is always applied on read; nothing is inferred.  A
declared column the files lack reads as null (``strict`` rejects that), and
stored columns that are not declared are never read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.concurrency import run_concurrently
from ledgerline.errors import LedgerError, SchemaMismatchError, SourceNotFoundError
from ledgerline.schemas import SCHEMAS, SOURCE_TABLES


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether there is a data file at ``path``; looks for one and reads none."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return False
        raise
    return not files.select("path").isEmpty()


def stored_schema_problems(stored: StructType, declared: StructType) -> dict[str, str]:
    """Declared columns that are absent from ``stored`` or stored with another type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = {}
    for f in declared.fields:
        if f.name not in by_name:
            problems[f.name] = "absent"
        elif by_name[f.name] != f.dataType:
            problems[f.name] = f"stored as {by_name[f.name].simpleString()}, declared {f.dataType.simpleString()}"
    return problems


def read_table(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    *,
    strict: bool = False,
    require_files: bool = False,
) -> DataFrame:
    """Read a Parquet table at ``path`` with the declared ``schema``.

    Raises ``SourceNotFoundError`` when the location does not exist, or
    with ``require_files`` when it holds no data files.  With ``strict``
    the schema in the footer of every file is compared first, and every
    declared column that a file lacks or stores with another type is named in
    one error before any row is read.
    """
    if not path:
        raise LedgerError("table has no location")
    try:
        df = spark.read.schema(schema).parquet(path)
        if strict:
            stored = run_concurrently([lambda f=f: spark.read.parquet(f).schema for f in df.inputFiles()])
            problems = {}
            for file_schema in stored:
                problems.update(stored_schema_problems(file_schema, schema))
            if problems:
                raise SchemaMismatchError(path, problems)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise SourceNotFoundError(f"no table at {path}") from err
        raise
    if require_files and not has_files(spark, path):
        raise SourceNotFoundError(f"no data files at {path}")
    return df


def read_tables(
    spark: SparkSession,
    paths: Mapping[str, str | None],
    *,
    names: tuple[str, ...] = SOURCE_TABLES,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Read each named source table from ``paths`` with its declared schema.

    A name without a location raises before anything is read.
    """
    for name in names:
        if not paths.get(name):
            raise LedgerError(f'table "{name}" has no location')
    return {name: read_table(spark, paths[name], SCHEMAS[name], strict=strict, require_files=True) for name in names}

"""Declared schemas of the ledger tables and their typed loaders.

The ledger has three stored tables (``users``, ``expenses``, ``budgets``)
and several feeds of raw form posts. Every table is read with its declared
schema; a file whose column types differ is an error rather than being cast
or dropped silently.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendspark.functions.dates import month_key

_L, _S, _D, _TS, _B = T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.BooleanType()
_M = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", _L), ("username", _S), ("email", _S), ("recurring_budget", _M),
                     ("registered_at", _TS), ("avatar", _S), ("display_name", _S)),
    "expenses": _schema(("expense_id", _L), ("user_id", _L), ("expense_date", _D), ("category", _S),
                        ("amount", _M), ("description", _S), ("payment_method", _S),
                        ("created_at", _TS), ("year_month", _S)),
    "budgets": _schema(("user_id", _L), ("year_month", _S), ("amount", _M)),
    "raw_expenses": _schema(("seq", _L), ("user_id", _L), ("submitted_at", _TS), ("date", _S),
                            ("category", _S), ("amount", _S), ("description", _S),
                            ("payment_method", _S)),
    "expense_edits": _schema(("seq", _L), ("user_id", _L), ("expense_id", _L), ("submitted_at", _TS),
                             ("date", _S), ("category", _S), ("amount", _S), ("description", _S),
                             ("payment_method", _S)),
    "expense_deletes": _schema(("seq", _L), ("user_id", _L), ("expense_id", _L), ("submitted_at", _TS)),
    "budget_commands": _schema(("seq", _L), ("user_id", _L), ("submitted_at", _TS), ("year", _S),
                               ("month", _S), ("amount", _S), ("recurring", _B)),
    "budget_adjustments": _schema(("seq", _L), ("user_id", _L), ("submitted_at", _TS),
                                  ("year_month", _S), ("action", _S), ("amount", _S)),
    "registrations": _schema(("seq", _L), ("submitted_at", _TS), ("username", _S), ("email", _S)),
    "profile_updates": _schema(("seq", _L), ("user_id", _L), ("submitted_at", _TS), ("username", _S),
                               ("email", _S), ("avatar", _S), ("display_name", _S)),
    "login_attempts": _schema(("seq", _L), ("client_key", _S), ("attempted_at", _TS),
                              ("identifier", _S), ("has_password", _B), ("password_ok", _B)),
    "login_bursts": _schema(("seq", _L), ("client_key", _S), ("attempted_at", _TS),
                            ("identifier", _S), ("has_password", _B), ("password_ok", _B)),
}

EXPENSE_COLUMNS = [f.name for f in SCHEMAS["expenses"].fields]


#: Name of the log of published versions in a table's folder.
VERSIONS = "_versions"


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(found: T.StructType, name: str, declared: T.StructType | None = None) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has the declared names and types."""
    declared = declared or SCHEMAS[name]
    want = {f.name: f.dataType for f in declared.fields}
    have = {f.name: f.dataType for f in found.fields}
    problems = [f"{c}: missing" for c in want if c not in have]
    problems += [f"{c}: stored {have[c].simpleString()}, declared {t.simpleString()}"
                 for c, t in want.items() if c in have and have[c] != t]
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet folder ``path``, or None while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the latest version of table ``name`` published under ``root``; None if there is none."""
    log = read_if_written(spark, f"{table_folder(root, name)}/{VERSIONS}", "published_ns long, version string")
    latest = log and log.orderBy(F.desc("published_ns")).first()
    return latest and f"{table_folder(root, name)}/{latest['version']}"


def table_folder(root: str, name: str) -> str:
    """Folder under ``root`` that holds the published versions of table ``name``."""
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    The stored schema (from the Parquet footers; no data is scanned) is
    compared with the declaration, so a type change fails here instead of
    surfacing as silently cast values. The same read then serves the data,
    so a large folder is listed once. A version that an earlier run published
    under ``root`` comes before the plain table, so the next run goes on from it.
    """
    return read_stored(spark, table_path(root, name), name) if (path := published_path(spark, root, name)) is None \
        else read_version(spark, path, name)


def read_version(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A version written by this library, in the declared column order; its folders by month can be pruned."""
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(*[f.name for f in SCHEMAS[name].fields])


def additions_path(version: str) -> str:
    """Folder of the expenses that a stream has added to the ledger version at path ``version``."""
    return f"{version}-added"


def read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table written elsewhere. Each file's own columns are checked, since reading or merging them together hides differences."""
    df = spark.read.parquet(path)
    check_schema(df.schema, name)
    files = df.inputFiles()
    if len(files) > 1:
        # Only footers are read, several files at a time. inputFiles() escapes what a path can't hold.
        schema_of = inheritable_thread_target(spark)(lambda file: spark.read.parquet(unquote(file)).schema)
        with ThreadPoolExecutor(16) as pool:
            for found in pool.map(schema_of, files):
                check_schema(found, name)
    return df.select(*[f.name for f in SCHEMAS[name].fields])


def load_ledger(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The typed ``(expenses, users, budgets)`` tables under ``root``.

    ``year_month`` of every expense is recomputed from ``expense_date``, so a
    wrongly stored month key can never move a row to another month. Published
    versions were written that way and keep theirs, by which whole months are
    skipped. Expenses that a stream has added to the version since are part of the
    ledger. Nothing is filtered, merged or deduplicated.
    """
    users = read_table(spark, root, "users")
    budgets = read_table(spark, root, "budgets")
    published = published_path(spark, root, "expenses")
    if published:
        ledger = read_version(spark, published, "expenses")
        added = read_if_written(spark, additions_path(published), SCHEMAS["expenses"])
        return ledger if added is None else ledger.unionByName(added.select(EXPENSE_COLUMNS)), users, budgets
    expenses = read_stored(spark, table_path(root, "expenses"), "expenses").withColumn(
        "year_month", month_key(F.col("expense_date")))
    return expenses, users, budgets

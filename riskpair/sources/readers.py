"""Readers for the raw inputs: header CSV files, lake (columnar) folders and streams.

Raw inputs are read as text and bound by column name; parsing happens in the
scoring rules, so an id such as ``007`` or an amount such as `` 12.00 `` reaches
them exactly as delivered.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.config import MESSAGE_COLUMNS, TRANSACTION_COLUMNS

TRANSACTION_STREAM_SCHEMA = (
    "user_id STRING, transaction_id STRING, amount STRING, is_new_recipient STRING, loaded_at TIMESTAMP"
)
MESSAGE_STREAM_SCHEMA = "user_id STRING, message_id STRING, message_text STRING, loaded_at TIMESTAMP"


#: Files whose headers are read at the same time.
HEADER_READERS = 16


class MissingColumnError(ValueError):
    """An input lacks a column the job binds by name."""


def require_columns(df: DataFrame, names: Sequence[str], source: str) -> None:
    present = {c.lower() for c in df.columns}
    missing = [n for n in names if n.lower() not in present]
    if missing:
        raise MissingColumnError(f"{source}: missing column(s) {', '.join(missing)}; found {df.columns}")


def as_text(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Select ``names`` as strings (values already text pass unchanged) plus ``keep`` as is."""
    return df.select(*[F.col(n).cast("string").alias(n) for n in names], *[F.col(k) for k in keep])


def _read_header_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    # Every field stays text (no inference); quoted fields may hold the
    # delimiter, doubled quotes and line breaks; each file's header must name
    # the same columns as the first, which header_groups() sees to.
    # Multi-line records make files unsplittable:
    # many moderate files, or Parquet, parallelise better at scale.  An
    # unquoted empty field is null and a quoted empty field ("") is empty
    # text; Spark's default null marker is the empty string, which would turn
    # both into null, so the marker is set to a NUL character instead.
    return (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def header_groups(spark: SparkSession, path: str | Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path``, grouped by the columns that their headers name, in order.

    Only the first record of each file is read, which may be compressed and may
    have line breaks within quotes. Files without any record are left out.
    """
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(name: str) -> tuple[str, ...]:
        file = jvm.org.apache.hadoop.fs.Path(name)
        stream, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        try:
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
            record = line = lines.readLine()
            while line is not None and record.count('"') % 2:
                line = lines.readLine()
                record += "\n" + (line or "")
        finally:
            stream.close()
        return tuple(next(csv.reader(io.StringIO((record or "").lstrip("\ufeff"), newline="")), ()))

    files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for name, columns in zip(files, pool.map(header, files)):
            if columns:
                groups.setdefault(columns, []).append(name)
    return groups


def read_by_header(spark: SparkSession, path: str | Sequence[str], names: Sequence[str], source: str) -> DataFrame:
    """Columns ``names`` of header CSV files as text, whatever order each file has them in.

    Files with the same header are scanned together; a file that lacks a column
    fails the read.
    """
    groups = header_groups(spark, path)
    if not groups:
        raise MissingColumnError(f"{source}: no file with a header")
    parts = []
    for columns, files in groups.items():
        part = _read_header_csv(spark, files)
        require_columns(part, names, f"{source} ({files[0]} with columns {', '.join(columns)})")
        parts.append(as_text(part, names))
    return reduce(DataFrame.unionAll, parts)


def read_transactions(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw transaction CSV files -> user_id, transaction_id, amount, is_new_recipient as text."""
    return read_by_header(spark, path, TRANSACTION_COLUMNS, f"transactions at {path}")


def read_messages(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw message CSV files -> user_id, message_id, message_text as text."""
    return read_by_header(spark, path, MESSAGE_COLUMNS, f"messages at {path}")


def read_lake(
    spark: SparkSession,
    root: str,
    path: str,
    columns: Sequence[str] = TRANSACTION_COLUMNS,
    fmt: str = "parquet",
) -> DataFrame:
    """Columnar files under ``root/path`` presented in the raw text schema.

    Only the named columns are selected, so the scan reads nothing else.
    """
    location = root.rstrip("/") + "/" + path.lstrip("/") if path else root
    df = spark.read.format(fmt).load(location)
    require_columns(df, columns, f"lake input at {location}")
    return as_text(df, columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_transactions(spark: SparkSession, data_dir: str, keep_loaded_at: bool = False) -> DataFrame:
    """Raw transactions from a Parquet data folder, as text, bound by name."""
    df = read_table(spark, data_dir, "transactions")
    require_columns(df, TRANSACTION_COLUMNS, f"transactions in {data_dir}")
    return as_text(df, TRANSACTION_COLUMNS, keep=("loaded_at",) if keep_loaded_at else ())


def load_messages(spark: SparkSession, data_dir: str, keep_loaded_at: bool = False) -> DataFrame:
    """Raw messages from a Parquet data folder, as text, bound by name."""
    df = read_table(spark, data_dir, "messages")
    require_columns(df, MESSAGE_COLUMNS, f"messages in {data_dir}")
    return as_text(df, MESSAGE_COLUMNS, keep=("loaded_at",) if keep_loaded_at else ())


def stream_path(data_dir: str, name: str) -> str:
    """A file-stream path matching exactly ``<data_dir>/<name>.parquet``.

    File streams take a folder or a glob; a one-alternative brace glob lets a
    single file, or a folder of that name, be followed as a stream.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def stream_transactions(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appended transaction files as an unbounded stream (raw text plus loaded_at)."""
    reader = spark.readStream.schema(TRANSACTION_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appended message files as an unbounded stream (raw text plus loaded_at)."""
    reader = spark.readStream.schema(MESSAGE_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# Reference statements in DuckDB SQL: the raw columns exactly as stored (tests only).
READ_TRANSACTIONS_SQL = "SELECT user_id, transaction_id, amount, is_new_recipient FROM transactions"
READ_MESSAGES_SQL = "SELECT user_id, message_id, message_text FROM messages"

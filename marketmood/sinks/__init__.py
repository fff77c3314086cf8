"""Writers: CSV and JSON per company, feature and post files, and tables.

Spark writes folders of part files; a company's rows land in one file under
``company=<name>/``. CSV quotes are escaped by doubling and empty strings stay
empty, as spreadsheet tools expect.
"""

from __future__ import annotations

import csv
import io
import os
import sys
import uuid

from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketmood.sources.prices import BAR_COLUMNS, ingest_price_bars, nan_to_null

BARS_SCHEMA = ("symbol string, date date, open double, high double, low double, close double, volume bigint, "
               "ingested_at timestamp")

# Folders in a version of the bars table.
SYMBOL_GROUPS = 32

# Bytes copied at once when the parts of a file are joined.
COPY_BYTES = 8 << 20

# Python workers get the writers below with the task, so they need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_OPTIONS = {"header": "true", "escape": '"', "emptyValue": "", "encoding": "UTF-8"}


def _dynamic_overwrite(df: DataFrame):
    return (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"))


def _file_system(root: str) -> tuple[FileSystem, str]:
    """The file system of a local path or URI, and the path there."""
    fs, base = FileSystem.from_uri(root) if "://" in root or root.startswith("file:") else (LocalFileSystem(), root)
    return fs, base.rstrip("/")


def write_company_csv(df: DataFrame, path: str, company_col: str = "company") -> None:
    """Exactly one CSV with header per company, ``<path>/company=<name>/rows.csv``,
    replacing only the companies written.

    All tasks write their rows of a company at the same time, as parts without
    a header. Then one task per company copies its parts, in order, behind a
    header, so a company of any size passes through a small buffer. A file
    appears under its name only when it is complete. ``path`` is a local path or
    any URI that pyarrow can open, and every executor must reach it.
    """
    parts = f"{path.rstrip('/')}/.parts-{uuid.uuid4().hex}"
    df.write.options(**{**CSV_OPTIONS, "header": "false"}).partitionBy(company_col).csv(parts)
    names = io.StringIO()
    csv.writer(names, lineterminator="\n").writerow([c for c in df.columns if c != company_col])
    header = names.getvalue().encode("utf-8")

    def join_parts(rows):
        fs, base = _file_system(parts)
        for (folder,) in rows:
            target = f"{os.path.dirname(base)}/{folder}"
            fs.create_dir(target, recursive=True)
            whole = f"{target}/.{uuid.uuid4().hex}.part"
            files = sorted(f.path for f in fs.get_file_info(FileSelector(f"{base}/{folder}")) if f.base_name.startswith("part-"))
            with fs.open_output_stream(whole) as out:
                out.write(header)
                for file in files:
                    with fs.open_input_stream(file) as rows_in:
                        while block := rows_in.read(COPY_BYTES):
                            out.write(block)
            fs.move(whole, f"{target}/rows.csv")

    fs, base = _file_system(parts)
    folders = [(f.base_name,) for f in fs.get_file_info(FileSelector(base)) if "=" in f.base_name]
    if folders:
        spark = df.sparkSession
        spark.createDataFrame(folders, "folder string").repartition(len(folders)).foreachPartition(join_parts)
    fs.delete_dir(base)


def write_article_csv(tagged: DataFrame, path: str) -> None:
    """Attributed per-symbol articles as one CSV per company with the report headers."""
    out = tagged.select(F.col("symbol").alias("company"), F.col("title").alias("Title"),
                        F.col("description").alias("Description"),
                        F.col("publication_date").alias("Publication Date"),
                        F.col("sentiment_score").alias("Sentiment Score"))
    write_company_csv(out, path)


def write_highlight_csv(report: DataFrame, path: str) -> None:
    """The highlight report as one CSV per company."""
    out = report.select("company", F.col("title").alias("Title"), F.col("url").alias("URL"),
                        F.col("description").alias("Description"), F.col("highlight").alias("Highlight"),
                        F.col("sentiment_score").alias("Sentiment Score"))
    write_company_csv(out, path)


def write_feature_csv(df: DataFrame, path: str) -> None:
    """Feature rows as CSV with a header; key columns stand in for an index."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_posts_csv(df: DataFrame, path: str) -> int:
    """(timestamp, text) rows as CSV with a header; returns the number of rows written.

    The count is observed during the write itself, so the data is read once.
    """
    obs = Observation("posts_written")
    df.select("timestamp", "text").observe(obs, F.count(F.lit(1)).alias("rows")) \
        .write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def write_company_json(df: DataFrame, path: str, channel: str = "forum", source: str = "posts",
                       company_col: str = "company") -> None:
    """Records as JSON lines under company / channel / source folders."""
    out = df.withColumns({"channel": F.lit(channel), "source": F.lit(source)})
    _dynamic_overwrite(out).partitionBy(company_col, "channel", "source").json(path)


def write_json_arrays(lists: DataFrame, root: str, path_col: str = "path", rows_col: str = "posts") -> None:
    """One file per row at ``root``/``path_col``, holding ``rows_col`` as one JSON array.

    An empty list gives ``[]``. Executors write the files, each under a new
    name first and then moved into place, so a reader never sees half a file
    and a repeated task or run replaces it. ``root`` is a local path or any
    URI that pyarrow can open, and every executor must reach it.
    """
    texts = lists.select(path_col, F.to_json(rows_col, {"ignoreNullFields": "false"}).alias("_json"))

    def write(rows):
        fs, base = _file_system(root)
        for target, text in rows:
            path = f"{base}/{target}"
            fs.create_dir(os.path.dirname(path), recursive=True)
            part = f"{path}.{uuid.uuid4().hex}.part"
            with fs.open_output_stream(part) as out:
                out.write(text.encode("utf-8"))
            fs.move(part, path)

    texts.foreachPartition(write)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """A Parquet table (quarantine, reject, fitted-scaler or bars table)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)


def outcome_counts(split: DataFrame) -> dict[str, int]:
    """Responses per outcome, as a small dictionary for reporting."""
    return {r["outcome"]: int(r["n"]) for r in split.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}

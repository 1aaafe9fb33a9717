"""Landing tables: raw export lines as they arrive.

Each of the four inputs (transactions, blocks, contracts, scam reports) lands as
a table of raw lines with the same layout: the export file a line came from,
its line number in that file (0 is the header), when it landed, and the line
itself. Nothing is parsed or deduplicated at this stage.

Landing tables are Parquet, one table per input, stored as ``<root>/<name>.parquet``
(a file or a folder of part files). Plain comma-separated export files can
stand in for a table, as ``<root>/<name>.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscope.sinks import storage

#: Layout shared by the four landing tables.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

#: Landing table names and the number of comma fields a valid line of each has.
TX_LINES = "tx_lines"
BLOCK_LINES = "block_lines"
CONTRACT_LINES = "contract_lines"
SCAM_LINES = "scam_lines"
INPUT_WIDTHS = {TX_LINES: 15, BLOCK_LINES: 19, CONTRACT_LINES: 6, SCAM_LINES: 8}


def landing_path(root: str, name: str) -> str:
    """Location of landing table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table; only the columns a query uses are scanned.

    Export files at ``<root>/<name>.csv`` (a file or a folder) are read where
    there is no Parquet table.
    """
    if name not in INPUT_WIDTHS:
        raise ValueError(f"unknown landing table {name!r}")
    exports = f"{root.rstrip('/')}/{name}.csv"
    if not storage.exists(spark, landing_path(root, name)) and storage.exists(spark, exports):
        return read_export_text(spark, exports)
    return spark.read.schema(LINE_SCHEMA).parquet(landing_path(root, name))


def read_export_text(spark: SparkSession, uri: str) -> DataFrame:
    """Read comma-separated export files as landing rows.

    ``uri`` is any Hadoop path or glob (local, HDFS, ``s3a://`` and so on); the
    files of subfolders count too. ``src_file`` is the path below that folder,
    ``line_no`` the line's place in its file from 0, and ``ingested_at`` the
    file's modification time.

    A large file is read by several tasks, and none knows how many lines came
    before its part. The lines are therefore checkpointed with their place in
    their part; the parts are counted, and each is moved on by the counts of the
    earlier ones. To read the same files often, land them once
    (``ledgerscope.sources.exports``).
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = f"{storage.qualified(spark, uri)}/"
    below = F.when(F.startswith(path, F.lit(folder)), F.substr(path, F.lit(len(folder) + 1))).otherwise(
        F.regexp_extract(path, r"([^/]*)$", 1) if storage.exists(spark, uri) else path
    )
    lines = (
        spark.read.option("recursiveFileLookup", True).text(uri)
        .select(
            below.alias("src_file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("at"),
            F.col("_metadata.file_modification_time").alias("ingested_at"),
            F.col("value").alias("line"),
        )
        .checkpoint()
    )
    parts = lines.groupBy("src_file", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("src_file").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifts = parts.select("src_file", "part", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"))
    return lines.join(shifts, ["src_file", "part"]).select(
        "src_file", (F.col("at") + F.col("shift")).alias("line_no"), "ingested_at", "line"
    )

"""Landing of plain-text export files: the first step of every report over files that other systems write.

The exports of the four inputs lie side by side in one folder, each as a file
or a folder of files. Landing numbers their lines and writes them as Parquet
tables, which every report, upsert and stream then reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.sources.landing import BLOCK_LINES, CONTRACT_LINES, SCAM_LINES, TX_LINES, landing_path, read_export_text

#: What each input is called, and the landing table that holds its lines.
INPUTS = {"transactions": TX_LINES, "blocks": BLOCK_LINES, "contracts": CONTRACT_LINES, "scams": SCAM_LINES}


def land_text_exports(spark: SparkSession, exports_root: str, landing_root: str) -> DataFrame:
    """Land ``<exports_root>/<input>.csv`` of every input as landing tables below ``landing_root``.

    Every line is kept as written, headers, empty and repeated lines included.
    Existing tables are never overwritten. Returns the landed lines with the
    name of their input.
    """
    landed = []
    for name, table in INPUTS.items():
        path = landing_path(landing_root, table)
        read_export_text(spark, f"{exports_root.rstrip('/')}/{name}.csv").write.parquet(path)
        landed.append(spark.read.parquet(path).select(F.lit(name).alias("input"), "src_file", "line_no", "ingested_at", "line"))
    return reduce(DataFrame.unionByName, landed)

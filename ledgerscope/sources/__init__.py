"""Sources: landing tables of raw export lines and the typed tables parsed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.sources.landing import (
    BLOCK_LINES,
    CONTRACT_LINES,
    INPUT_WIDTHS,
    LINE_SCHEMA,
    SCAM_LINES,
    TX_LINES,
    landing_path,
    read_export_text,
    read_landing,
)


class Ledger:
    """The four landing tables stored under one root folder.

    Tables are read lazily, one scan per use; Catalyst prunes each scan to the
    columns the query needs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def lines(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.root, name)

    @property
    def tx_lines(self) -> DataFrame:
        return self.lines(TX_LINES)

    @property
    def block_lines(self) -> DataFrame:
        return self.lines(BLOCK_LINES)

    @property
    def contract_lines(self) -> DataFrame:
        return self.lines(CONTRACT_LINES)

    @property
    def scam_lines(self) -> DataFrame:
        return self.lines(SCAM_LINES)


__all__ = [
    "BLOCK_LINES",
    "CONTRACT_LINES",
    "INPUT_WIDTHS",
    "LINE_SCHEMA",
    "Ledger",
    "SCAM_LINES",
    "TX_LINES",
    "landing_path",
    "read_export_text",
    "read_landing",
]

"""Sources: plain comma-separated export files read into landing rows."""

from __future__ import annotations

from pathlib import Path

from ledgerscope import jobs
from ledgerscope.sources import Ledger, read_export_text
from ledgerscope.sources import ledger as L
from ledgerscope.sources.exports import INPUTS


def test_text_exports_parse_like_landing_tables(spark, data_dir, scratch):
    lines = Ledger(spark, f"{data_dir}/sf0.001").tx_lines
    folder = Path(scratch) / "exports"
    folder.mkdir()
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in lines.select("src_file", "line_no", "line").collect():
        by_file.setdefault(r.src_file, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        (folder / name).write_text("".join(line + "\n" for _, line in sorted(rows)))
    text = read_export_text(spark, str(folder))
    assert sorted(r.src_file for r in text.select("src_file").distinct().collect()) == sorted(by_file)
    want = L.clean_transactions(lines).drop("line_no")
    got = L.clean_transactions(text).drop("line_no")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_reports_read_export_files_like_landing_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/tx_lines.parquet").select("line")
    lines.write.text(f"{scratch}/tx_lines.csv")
    want = jobs.monthly_transaction_count(spark, folder).collect()
    assert want and jobs.monthly_transaction_count(spark, scratch).collect() == want


def test_lines_are_numbered_without_gaps_in_files_read_by_several_tasks(spark, scratch):
    """All line breaks end a line, files of one name in different folders stay apart, and names are kept as they are."""
    files = {
        "day 1/a+b%20.csv": "".join(f"{i} {'x' * (i % 90)}\n" for i in range(3000)),
        "day é/a+b%20.csv": "h\r\n\r\n\nlast without a break",
        "top.csv": "\n",
        "empty.csv": "",
        "mac.csv": "a\rb\r",
    }
    for name, text in files.items():
        path = Path(scratch) / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_export_text(spark, f"{scratch}/exports")
        got = {}
        for r in lines.collect():
            got.setdefault(r.src_file, {})[r.line_no] = r.line
        one = read_export_text(spark, f"{scratch}/exports/mac.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {name: dict(enumerate(text.replace("\r\n", "\n").replace("\r", "\n").split("\n"))) for name, text in files.items()}
    for name, text in files.items():
        if not text or text[-1] in "\r\n":
            want[name].popitem()
    assert got == {name: lines for name, lines in want.items() if lines}
    assert sorted((r.src_file, r.line_no, r.line) for r in one) == [("mac.csv", 0, "a"), ("mac.csv", 1, "b")]


def test_reports_and_upserts_on_landed_exports_equal_those_on_the_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    for name, table in INPUTS.items():
        Ledger(spark, folder).lines(table).select("line").repartition(3).write.text(f"{scratch}/exports/{name}.csv")
    landed = jobs.land_text_exports(spark, f"{scratch}/exports", f"{scratch}/landing")
    assert landed.count() == landed.select("input", "src_file", "line_no").distinct().count()
    assert {r.input: r["count"] for r in landed.groupBy("input").count().collect()} == {
        name: Ledger(spark, folder).lines(table).count() for name, table in INPUTS.items()
    }
    for report in (jobs.top_contracts_by_value, jobs.scam_report, jobs.miner_block_stats, jobs.upsert_monthly_totals):
        assert sorted(report(spark, f"{scratch}/landing", **own(report, scratch)).collect()) == sorted(report(spark, folder, **own(report, f"{scratch}/own")).collect())
    addresses = lambda root, table: {r.address for r in jobs.upsert_contract_registry(spark, root, table).select("address").collect()}
    assert addresses(f"{scratch}/landing", f"{scratch}/r1") == addresses(folder, f"{scratch}/r2")


def own(report, folder: str) -> dict[str, str]:
    """A table for the reports that keep one."""
    return {"table_path": f"{folder}/totals"} if report is jobs.upsert_monthly_totals else {}

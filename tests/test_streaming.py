"""Streams and upserts: files land one by one, jobs restart, and results equal the batch reports."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
import datetime as dt
import time

from pyspark.sql import functions as F

from ledgerscope import jobs
from ledgerscope.plans import contracts as C
from ledgerscope.plans import incremental as I
from ledgerscope.plans import upserts as U
from ledgerscope.sources import INPUT_WIDTHS, Ledger, landing_path
from ledgerscope.streaming import jobs as streaming


def files_in_arrival_order(lines):
    firsts = lines.groupBy("src_file").agg(F.min("ingested_at").alias("first")).orderBy("first", "src_file")
    return [r.src_file for r in firsts.collect()]


def _land(spark, source_root, target_root, name):
    """Copy a landing table into a folder one file at a time, yielding after each file."""
    lines = Ledger(spark, source_root).lines(name)
    files = files_in_arrival_order(lines)
    for f in files:
        lines.where(F.col("src_file") == f).coalesce(1).write.mode("append").parquet(landing_path(target_root, name))
        time.sleep(0.01)
        yield f


def _copy_all(spark, source_root, target_root, *names):
    for name in names:
        for _ in _land(spark, source_root, target_root, name):
            pass


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_monthly_stream_catches_up_file_by_file_and_survives_restarts(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    landing = f"{scratch}/landing"
    state = f"{scratch}/state"
    for _ in _land(spark, source, landing, "tx_lines"):
        streaming.stream_monthly_average_value(spark, landing, state)
    # A restart with nothing new changes nothing.
    got = streaming.stream_monthly_average_value(spark, landing, state)
    assert _rows(got) == _rows(jobs.monthly_transaction_summary(spark, source).drop("n_zero_value"))
    counts = streaming.stream_monthly_transaction_count(spark, landing, state)
    assert _rows(counts) == _rows(jobs.monthly_transaction_summary(spark, source).select("month", "n_transactions"))


def test_stream_over_a_single_landing_file(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    got = streaming.stream_top_miners(spark, source, f"{scratch}/miners")
    want = jobs.miner_block_stats(spark, source).select("miner", "total_size", "n_blocks")
    assert _rows(got) == _rows(want)


def test_contract_and_scam_streams_equal_batch(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    landing = f"{scratch}/landing"
    _copy_all(spark, source, landing, "tx_lines")
    _copy_all(spark, source, landing, "contract_lines", "scam_lines")
    got = streaming.stream_top_contracts_by_value(spark, landing, f"{scratch}/contracts")
    tx = jobs._tx(spark, source)
    want = C.contract_pair_totals(tx, jobs.clean_contracts(spark, source))
    assert _rows(got) == _rows(want)
    scams = streaming.stream_scam_value_by_category(spark, landing, f"{scratch}/scams")
    assert _rows(scams) == _rows(jobs.monthly_value_by_category(spark, source))


def test_quarantine_stream_appends_each_rejected_line_once(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    landing = f"{scratch}/landing"
    state = f"{scratch}/quarantine"
    for _ in _land(spark, source, landing, "tx_lines"):
        streaming.stream_transaction_quarantine(spark, landing, state)
    got = streaming.stream_transaction_quarantine(spark, landing, state)
    assert _rows(got) == _rows(jobs.transaction_line_quarantine(spark, source))


def test_upserts_skip_replayed_files(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    table = f"{scratch}/monthly"
    lines = Ledger(spark, source).tx_lines
    first_file = files_in_arrival_order(lines)[0]
    U.upsert_monthly_totals(spark, lines.where(F.col("src_file") == first_file), table)
    once = U.upsert_monthly_totals(spark, lines, table)
    again = U.upsert_monthly_totals(spark, lines, table)
    want = jobs.monthly_transaction_summary(spark, source).select("month", "n_transactions", "total_value")
    assert _rows(once) == _rows(want) == _rows(again)


def test_contract_registry_keeps_latest_bytecode(spark, make_lines, scratch):
    # Made-up contract lines: 0xa is listed in two files with different code; one row is stored twice.
    early = make_lines(["address,bytecode,,,,", "0xa,0x01,,,,", "0xb,0x02,,,,", "0xb,0x02,,,,"], "c-000.csv")
    late = make_lines(["0xa,0x03,,,,", "0xc,0x04,,,"], "c-001.csv", start=dt.datetime(2021, 1, 1))
    lines = early.unionByName(late)
    # The repeated row in c-000.csv has its own line number, so it is a second listing.
    got = {r.address: r for r in U.upsert_contract_registry(spark, lines, f"{scratch}/registry").collect()}
    assert got["0xa"].bytecode == "0x03" and got["0xa"].n_listings == 2
    assert got["0xb"].n_listings == 2
    assert sorted(got) == ["0xa", "0xb", "address"]
    stored_twice = early.unionByName(early.where(F.col("line_no") == 1)).unionByName(late)
    again = {r.address: r for r in U.upsert_contract_registry(spark, stored_twice, f"{scratch}/registry2").collect()}
    assert again["0xa"].n_listings == 2


def test_an_upsert_that_stopped_before_it_named_its_files_is_repeated_without_harm(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    lines = Ledger(spark, source).tx_lines
    U.upsert_monthly_totals(spark, lines, scratch)
    Path(f"{scratch}/files").rename(f"{scratch}/lost")
    want = jobs.monthly_transaction_summary(spark, source).select("month", "n_transactions", "total_value")
    assert _rows(U.upsert_monthly_totals(spark, lines, scratch)) == _rows(want)


def test_a_replayed_micro_batch_changes_nothing(spark, data_dir, scratch):
    """A stream that stopped after writing a batch, but before recording it, writes the batch again."""
    source, state = f"{data_dir}/sf0.001", f"{scratch}/state"
    want = _rows(streaming.stream_top_miners(spark, source, state))
    last = max((p for p in Path(f"{state}/checkpoint/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    before = len(list(Path(f"{state}/result").glob("part-*")))
    assert _rows(streaming.stream_top_miners(spark, source, state)) == want
    assert len(list(Path(f"{state}/result").glob("part-*"))) > before


def test_the_first_export_of_a_transaction_counts_in_any_order_of_arrival(spark, make_lines, scratch):
    # Made-up lines: hash h1 is exported three times, the latest copy with another value; "" is a hash like any other.
    line = lambda h, value, to="0xb": f"{h},,,,,0xa,{to},{value},21000,1,,1500000000,,,"
    first = make_lines([line("h1", 5), line("h2", 7), line("h1 ", 1)], "b.csv", dt.datetime(2020, 1, 1))
    same_time = make_lines([line("h1", 6), line("", 2)], "c.csv", dt.datetime(2020, 1, 1))
    late = make_lines([line("h1", 9), line("H2", 3), line("h2", "x"), line("", 4)], "a.csv", dt.datetime(2021, 1, 1))
    want = [("", 2), ("H2", 3), ("h1", 5), ("h1 ", 1), ("h2", 7)]
    for i, order in enumerate([(first, same_time, late), (late, first, same_time), (late, same_time, first)]):
        root = f"{scratch}/{i}"
        for batch in order:  # the stream restarts for every file
            batch.coalesce(1).write.mode("append").parquet(landing_path(root, "tx_lines"))
            ledger = streaming.stream_unique_ledger(spark, root, f"{root}/state")
        assert sorted((r.hash, int(r.value)) for r in ledger.collect()) == want
    moved = {r.hash: r.first_ingested_at for r in ledger.collect()}
    assert moved["h1"] == dt.datetime(2020, 1, 1)


def test_replaced_landing_files_are_read_again(spark, data_dir, scratch):
    """Without a folder to continue from, streams and upserts start from fresh state."""
    root = Path(scratch) / "landing"
    root.mkdir()
    for size in ("sf0.001", "odd"):
        for source in Path(f"{data_dir}/{size}").glob("*_lines.parquet"):
            shutil.copyfile(source, root / source.name)
        spark.catalog.clearCache()
        streamed = jobs.stream_monthly_transaction_count(spark, str(root))
        merged = jobs.upsert_monthly_totals(spark, str(root))
        batch = sum(r.n_transactions for r in jobs.monthly_transaction_count(spark, str(root)).collect())
        assert sum(r.n_transactions for r in streamed.collect()) == batch
        assert sum(r.n_transactions for r in merged.collect()) == batch


def test_reports_stay_right_wherever_batches_are_cut(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    inputs = jobs._inputs(spark, source)
    want = _rows(I.catch_up(spark, inputs, f"{scratch}/one", n_batches=1))
    assert _rows(I.catch_up(spark, inputs, f"{scratch}/five", n_batches=5)) == want
    # Applied again, a batch changes nothing, and neither do rows of a batch that stopped before its end was noted.
    assert _rows(I.catch_up(spark, inputs, f"{scratch}/five", n_batches=3)) == want
    last = max(r.until for r in I._finished(spark, f"{scratch}/five").collect())
    middle = dt.datetime(2018, 1, 1)
    I.apply_batch(spark, inputs, f"{scratch}/stopped", middle)
    Path(f"{scratch}/stopped/batches").rename(f"{scratch}/lost")
    I.apply_batch(spark, inputs, f"{scratch}/stopped", middle)
    I.apply_batch(spark, inputs, f"{scratch}/stopped", last)
    assert _rows(I.current_reports(spark, f"{scratch}/stopped")) == want


def test_an_alert_is_raised_once_whichever_side_lands_first(spark, make_lines, scratch):
    # Made-up lines: 0xb is paid before it is reported, 0xc after; both kinds of line are exported twice.
    pay = lambda h, to: f"{h},,,,,0xa,{to},5,21000,1,,1500000000,,,"
    report = lambda i, address: f"{i},Name,https://x.example/,ETH,Phishing,,{address},Active"
    day = lambda n: dt.datetime(2020, 1, n)
    steps = [
        ("tx_lines", make_lines([pay("h1", "0xb"), pay("h2", "0xB"), pay("h3", "")], "a.csv", day(1))),
        ("scam_lines", make_lines([report(1, "0xc")], "s.csv", day(2))),
        ("tx_lines", make_lines([pay("h4", "0xc")], "b.csv", day(3))),
        ("scam_lines", make_lines([report(1, "0xb"), report(2, ""), report("x", "0xb")], "t.csv", day(4))),
        ("scam_lines", make_lines([report(1, "0xb"), report(1, "0xc")], "u.csv", day(5))),
        ("tx_lines", make_lines([pay("h1", "0xb")], "c.csv", day(6))),
    ]
    want = [("h1", 1, day(4)), ("h4", 1, day(3))]
    for i, order in enumerate([steps, steps[::-1]]):
        root = f"{scratch}/{i}"
        for name in ("tx_lines", "scam_lines"):
            make_lines(["header"], "h.csv").write.parquet(landing_path(root, name))
        for name, lines in order:  # the stream restarts for every file
            lines.coalesce(1).write.mode("append").parquet(landing_path(root, name))
            alerts = streaming.stream_scam_alerts(spark, root, f"{root}/state")
        assert sorted((r.hash, r.scam_id, r.alerted_at) for r in alerts.collect()) == want


def test_nothing_landed_gives_no_rows(spark, make_lines, scratch):
    for name in INPUT_WIDTHS:
        make_lines(["header"]).limit(0).write.parquet(landing_path(scratch, name))
    new = [jobs.scam_operator_groups, jobs.monthly_total_revisions]
    kept = [jobs.incremental_ledger_reports, jobs.stream_scam_alerts]
    assert all(job(spark, scratch).count() == 0 for job in new)
    assert all(job(spark, scratch, f"{scratch}/{job.__name__}").count() == 0 for job in kept)

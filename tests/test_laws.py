"""Laws the reports obey on every input, checked on the tables with odd rows and at sf0.01."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerscope import jobs
from ledgerscope.plans import monthly as M
from ledgerscope.plans import scams as S
from ledgerscope.plans import transfers
from ledgerscope.sources import INPUT_WIDTHS, Ledger
from ledgerscope.sources import ledger as L

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_clean_plus_quarantine_is_every_line(spark, folder):
    ledger = Ledger(spark, folder)
    pairs = [
        (jobs.clean_transactions, jobs.transaction_line_quarantine, ledger.tx_lines),
        (jobs.clean_sized_blocks, jobs.block_line_quarantine, ledger.block_lines),
        (jobs.clean_contracts, jobs.contract_line_quarantine, ledger.contract_lines),
        (jobs.clean_scams, jobs.scam_line_quarantine, ledger.scam_lines),
    ]
    for clean, quarantine, lines in pairs:
        assert clean(spark, folder).count() + quarantine(spark, folder).count() == lines.count()


def test_summaries_add_up_to_inputs(spark, folder):
    ledger = Ledger(spark, folder)
    totals = {name: ledger.lines(name).count() for name in INPUT_WIDTHS}
    per_rule = defaultdict(int)
    for r in jobs.ingest_validation_summary(spark, folder).collect():
        per_rule[r.rule] += r.n_lines
    rule_input = {
        "transactions": "tx_lines",
        "scam_transactions": "tx_lines",
        "sized_blocks": "block_lines",
        "blocks": "block_lines",
        "contracts": "contract_lines",
        "scams": "scam_lines",
    }
    assert {rule: per_rule[rule] for rule in rule_input} == {rule: totals[name] for rule, name in rule_input.items()}
    per_source = defaultdict(int)
    for r in jobs.field_count_profile(spark, folder).collect():
        per_source[r.source] += r.n_lines
    assert dict(per_source) == totals
    audit = jobs.transaction_integer_field_audit(spark, folder).collect()
    wide = ledger.tx_lines.where(F.size(F.split("line", ",", -1)) == 15).count()
    assert all(r.n_integer + r.n_empty + r.n_other == wide for r in audit)


def test_monthly_reports_agree(spark, folder):
    clean = jobs.clean_transactions(spark, folder).count()
    counts = jobs.monthly_transaction_count(spark, folder).collect()
    assert sum(r.n_transactions for r in counts) == clean
    summary = {r.month: r for r in jobs.monthly_transaction_summary(spark, folder).collect()}
    averages = {r.month: r.avg_value for r in jobs.monthly_average_value(spark, folder).collect()}
    for r in counts:
        mm, yyyy = r.month.split(" ")
        row = summary[f"{yyyy}-{mm}"]
        assert row.n_transactions == r.n_transactions
        assert averages[r.month] == row.avg_value
    bands = defaultdict(int)
    for r in jobs.monthly_value_bands(spark, folder).collect():
        bands[r.month] += r.n_transactions
    assert dict(bands) == {m: r.n_transactions for m, r in summary.items()}
    assert sum(r.n_transactions for r in jobs.transaction_count_by_recipient(spark, folder).collect()) == clean


def test_scam_reports_agree(spark, folder):
    payments = jobs._payments(spark, folder)
    categories = {r.category: r.total_value for r in S.top_scam_categories(payments, k=10**6).collect()}
    by_month = defaultdict(int)
    for r in jobs.monthly_value_by_category(spark, folder).collect():
        by_month[r.category] += r.total_value
    assert dict(by_month) == categories
    for name, category in S.REPORTED_CATEGORIES.items():
        monthly = getattr(jobs, f"monthly_{name}_value")(spark, folder).collect()
        assert sum(r.total_value for r in monthly) == categories.get(category, 0)
    per_id = defaultdict(int)
    for r in jobs.scam_value_by_id_and_month(spark, folder).collect():
        per_id[r.scam_id] += r.total_value
    assert dict(per_id) == {r.scam_id: r.total_value for r in S.top_scams_by_value(payments, k=10**6).collect()}
    pairs = jobs.scam_transactions(spark, folder).count()
    assert sum(r.n_pairs for r in jobs.scam_category_transaction_counts(spark, folder).collect()) == pairs


def test_contract_pairs_and_rankings_agree(spark, folder):
    pairs = jobs.contract_transactions(spark, folder)
    totals = {r.address: r.total for r in pairs.groupBy("address").agg(F.sum("value").alias("total")).collect()}
    top = jobs.top_contracts_by_value(spark, folder).collect()
    assert [r.total_value for r in top] == sorted(totals.values(), reverse=True)[: len(top)]
    assert all(totals[r.address] == r.total_value for r in top)


def test_miner_reports_agree(spark, folder):
    ranked = {r.miner: r for r in jobs.miners_ranked_by_size(spark, folder).collect()}
    for row in ranked.values():
        assert row.rank == 1 + sum(1 for other in ranked.values() if other.total_size > row.total_size)
    top = jobs.top_miners_by_size(spark, folder).collect()
    assert [r.total_size for r in top] == sorted((r.total_size for r in ranked.values()), reverse=True)[: len(top)]
    shares = jobs.miner_size_share(spark, folder).collect()
    assert sum(r.share for r in shares) == pytest.approx(1.0)


def test_approximate_reports_stay_within_their_bounds(spark, folder):
    tx = jobs.clean_transactions(spark, folder)
    exact = {r.month: r.n for r in tx.groupBy("month").agg(F.count_distinct("to_address").alias("n")).collect()}
    for r in jobs.approx_distinct_recipients_by_month(spark, folder).collect():
        assert abs(r.approx_recipients - exact[r.month]) <= 0.05 * exact[r.month]
    values = defaultdict(list)
    for r in tx.select("month", "value").collect():
        values[r.month].append(float(r.value))
    for r in jobs.approx_monthly_value_quantiles(spark, folder).collect():
        ordered = sorted(values[r.month])
        n = len(ordered)
        assert r.n_transactions == n and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
    total = tx.count()
    counts = {r.to_address: r.n for r in tx.groupBy("to_address").agg(F.count(F.lit(1)).alias("n")).collect()}
    heavy = {r.to_address: r.est_count for r in jobs.approx_top_recipients(spark, folder).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(counts[a] >= 0.009 * total and abs(est - counts[a]) <= 0.001 * total for a, est in heavy.items())


def test_sampled_counts_are_within_four_sigma(spark, folder):
    p = 0.5
    exact = {r.month: r.n_transactions for r in jobs.monthly_transaction_summary(spark, folder).collect()}
    got = jobs.sampled_monthly_transaction_count(spark, folder, p=p, seed=5).collect()
    for r in got:
        c = exact[r.month]
        assert abs(r.est_count - c) <= 4 * math.sqrt(c * (1 - p) / p)
    full = {r.month: r.est_count for r in jobs.sampled_monthly_transaction_count(spark, folder, p=1.0).collect()}
    assert full == {m: float(c) for m, c in exact.items()}


def test_repartitioning_changes_nothing(spark, folder):
    lines = Ledger(spark, folder).tx_lines
    once = M.monthly_average_value(L.valid_transactions(lines)).collect()
    spread = M.monthly_average_value(L.valid_transactions(lines.repartition(7))).collect()
    assert once == spread


def test_all_that_accounts_receive_is_sent_by_others(spark, folder):
    both = transfers.unique_ledger(transfers.first_exports(Ledger(spark, folder).tx_lines)).where("from_address != '' and to_address != ''")
    ledger = jobs.monthly_account_ledger(spark, folder)
    creations = transfers.unique_ledger(transfers.first_exports(Ledger(spark, folder).tx_lines)).where("to_address = '' and from_address != ''")
    received, sent = ledger.agg(F.sum("received"), F.sum("sent")).first()
    assert received == both.agg(F.sum("value")).first()[0] > 0
    assert sent - received == (creations.agg(F.sum("value")).first()[0] or 0)
    last = ledger.groupBy("address").agg(F.max_by("balance", "month").alias("last"), F.sum(F.col("received") - F.col("sent")).alias("sum"))
    assert last.where("last != sum").count() == 0


def test_swapping_senders_and_recipients_swaps_the_directions_of_round_trips(spark, folder):
    lines = Ledger(spark, folder).tx_lines
    f = F.split("line", ",", -1)
    swapped = F.concat_ws(",", F.slice(f, 1, 5), F.get(f, F.lit(6)), F.get(f, F.lit(5)), F.slice(f, 8, 100))
    back = lines.withColumn("line", F.when(F.size(f) >= 7, swapped).otherwise(F.col("line")))
    there = {tuple(r) for r in transfers.round_trip_transfers(lines).collect()}
    again = transfers.round_trip_transfers(back).select(
        "address_a", "address_b", "n_b_to_a", "value_b_to_a", "n_a_to_b", "value_a_to_b", "match_ratio"
    )
    assert {tuple(r) for r in again.collect()} == there
    assert all(0 < r[-1] <= 1 for r in there)


def test_losses_of_senders_add_up_to_what_scams_received(spark, folder):
    scams = jobs.clean_scams(spark, folder)
    share = jobs.scam_share_of_monthly_value(spark, folder).agg(F.sum("scam_value")).first()[0] or 0
    nobody = jobs.clean_scam_transactions(spark, folder).where("to_address = ''").agg(F.sum("value")).first()[0] or 0
    listed_nobody = nobody if scams.where("address = ''").count() else 0
    lost = jobs.scam_victim_losses(spark, folder).agg(F.sum("total_value")).first()[0] or 0
    assert lost == share - listed_nobody


def test_months_become_final(spark, folder):
    rows = defaultdict(list)
    for r in jobs.monthly_total_revisions(spark, folder).collect():
        rows[r.month].append(r)
    final = {month: max(known, key=lambda r: r.known_by) for month, known in rows.items()}
    summary = jobs.monthly_transaction_summary(spark, folder).collect()
    assert {m: (r.n_transactions, r.total_value) for m, r in final.items()} == {r.month: (r.n_transactions, r.total_value) for r in summary}
    assert all(r.share_known == 1 for r in final.values())


def test_groups_of_scams_take_what_senders_lost(spark, folder):
    groups = jobs.scam_operator_groups(spark, folder)
    lost = jobs.scam_victim_losses(spark, folder).agg(F.sum("total_value")).first()[0] or 0
    assert groups.agg(F.sum("total_value")).first()[0] == lost
    assert groups.agg(F.sum("n_scams")).first()[0] == jobs.clean_scams(spark, folder).select("scam_id").distinct().count()

"""Entry points: one job per report, each taking a session and the landing root.

``root`` is the folder holding the four landing tables (``tx_lines``,
``block_lines``, ``contract_lines``, ``scam_lines``; see
``ledgerscope.sources.landing``). Every job returns a lazy DataFrame; nothing
is collected. Jobs that write (report runs, typed-table loads, upserts and
streams) live in ``ledgerscope.plans.runs``, ``ledgerscope.plans.upserts`` and
``ledgerscope.streaming`` and are re-exported here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.plans import blocks as B
from ledgerscope.plans import chain as CH
from ledgerscope.plans import contracts as C
from ledgerscope.plans import graph as GR
from ledgerscope.plans import incremental as I
from ledgerscope.plans import models as MD
from ledgerscope.plans import monthly as M
from ledgerscope.plans import quality as Q
from ledgerscope.plans import recipients as R
from ledgerscope.plans import runs
from ledgerscope.plans import scams as S
from ledgerscope.plans import transfers as T
from ledgerscope.plans import upserts as U
from ledgerscope.sinks import storage
from ledgerscope.streaming import jobs as streaming
from ledgerscope.sources import BLOCK_LINES, CONTRACT_LINES, SCAM_LINES, TX_LINES, Ledger
from ledgerscope.sources import exports
from ledgerscope.sources import ledger as L


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return L.valid_transactions(Ledger(spark, root).tx_lines)


def _scam_tx(spark: SparkSession, root: str) -> DataFrame:
    return L.valid_scam_transactions(Ledger(spark, root).tx_lines)


def _contracts(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_contracts(Ledger(spark, root).contract_lines)


def _scams(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_scams(Ledger(spark, root).scam_lines)


def _sized_blocks(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_sized_blocks(Ledger(spark, root).block_lines)


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_blocks(Ledger(spark, root).block_lines)


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return S.scam_payments(_scam_tx(spark, root), _scams(spark, root))


def _inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    ledger = Ledger(spark, root)
    return {name: ledger.lines(name) for name in (TX_LINES, BLOCK_LINES, CONTRACT_LINES, SCAM_LINES)}


# --------------------------------------------------------------------------- typed tables


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions: 15 fields, integer value (field 7) and time (field 11)."""
    return L.clean_transactions(Ledger(spark, root).tx_lines)


def clean_scam_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions valid for the scam reports: as ``clean_transactions`` and field 8 an integer."""
    return L.clean_scam_transactions(Ledger(spark, root).tx_lines)


def clean_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract lines of exactly six fields (header lines included)."""
    return _contracts(spark, root)


def clean_sized_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Block lines of 19 fields whose size (field 12) is a 64-bit integer."""
    return _sized_blocks(spark, root)


def clean_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Block lines of 19 fields with no other check; ``size`` is null where not an integer."""
    return _blocks(spark, root)


def clean_scams(spark: SparkSession, root: str) -> DataFrame:
    """Scam lines of eight fields whose id is a 64-bit integer; address case kept."""
    return _scams(spark, root)


def transaction_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines rejected by ``clean_transactions``, with the first failed check."""
    return L.transaction_line_quarantine(Ledger(spark, root).tx_lines)


def block_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Block lines rejected by ``clean_sized_blocks``, with the first failed check."""
    return L.block_line_quarantine(Ledger(spark, root).block_lines)


def contract_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Contract lines that do not split into exactly six fields."""
    return L.contract_line_quarantine(Ledger(spark, root).contract_lines)


def scam_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Scam lines rejected by ``clean_scams``, with the first failed check."""
    return L.scam_line_quarantine(Ledger(spark, root).scam_lines)


def scam_rows_by_category(spark: SparkSession, root: str, category: str = "Phishing") -> DataFrame:
    """Valid scam lines whose category equals ``category`` exactly (case and blanks count)."""
    return L.scam_rows_by_category(Ledger(spark, root).scam_lines, category)


# --------------------------------------------------------------------------- quality


def field_count_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (input, number of comma fields), flagging the expected width."""
    return Q.field_count_profile(_inputs(spark, root))


def ingest_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept and rejected (by first failed check) for each validation rule."""
    return Q.ingest_validation_summary(_inputs(spark, root))


def transaction_integer_field_audit(spark: SparkSession, root: str) -> DataFrame:
    """For value, gas and time of 15-field lines: integer, empty and other counts."""
    return Q.transaction_integer_field_audit(Ledger(spark, root).tx_lines)


# --------------------------------------------------------------------------- monthly


def monthly_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions per UTC month; months labelled ``MM yyyy`` by default."""
    return M.monthly_transaction_count(_tx(spark, root))


def monthly_average_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean value in wei per UTC month: the exact sum, rounded to double once, over the count."""
    return M.monthly_average_value(_tx(spark, root))


def monthly_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month (yyyy-MM): count, zero-value count, exact total and mean, in one aggregate."""
    return M.monthly_transaction_summary(_tx(spark, root))


def monthly_value_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month and order of magnitude of value: transactions and exact wei."""
    return M.monthly_value_bands(_tx(spark, root))


def monthly_unique_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: valid lines, distinct transaction hashes, and the re-exported surplus."""
    return M.monthly_unique_transaction_count(_tx(spark, root))


def late_transaction_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: lines that landed more than a day after their block time, and the longest delay."""
    return M.late_transaction_arrivals(_tx(spark, root))


def transaction_month_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each valid transaction with its UTC month in the three label forms."""
    return M.transaction_month_labels(_tx(spark, root))


def sampled_monthly_transaction_count(
    spark: SparkSession, root: str, p: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Estimate monthly valid transaction counts from a Bernoulli sample of lines."""
    return M.sampled_monthly_transaction_count(Ledger(spark, root).tx_lines, p, seed)


# --------------------------------------------------------------------------- recipients


def transaction_count_by_recipient(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions received per recipient address."""
    return R.transaction_count_by_recipient(_tx(spark, root))


def value_by_recipient(spark: SparkSession, root: str) -> DataFrame:
    """Exact wei and transaction count per recipient address."""
    return R.value_by_recipient(_tx(spark, root))


def top_recipients_by_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` recipients, contract or not, that received the most wei."""
    return R.top_recipients_by_value(_tx(spark, root), k)


def approx_distinct_recipients_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: exact count and a HyperLogLog++ estimate of distinct recipients."""
    return R.approx_distinct_recipients_by_month(_tx(spark, root))


def approx_monthly_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: count and approximate 50th, 90th and 99th percentiles of value."""
    return R.approx_monthly_value_quantiles(_tx(spark, root))


def approx_top_recipients(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Recipients of at least ``share`` of all valid transactions, with their counts."""
    return R.approx_top_recipients(_tx(spark, root), share)


# --------------------------------------------------------------------------- contracts


def contract_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a valid transaction and a valid contract line of the same address."""
    return C.contract_transactions(_tx(spark, root), _contracts(spark, root))


def top_contracts_by_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` contract addresses that received the most wei over all pairs."""
    return C.top_contracts_by_value(_tx(spark, root), _contracts(spark, root), k)


def top_contracts_by_transaction_count(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` contract addresses with the most transaction pairs."""
    return C.top_contracts_by_transaction_count(_tx(spark, root), _contracts(spark, root), k)


def monthly_contract_value(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: transactions to listed contract addresses (each once) and their wei."""
    return C.monthly_contract_value(_tx(spark, root), _contracts(spark, root))


def duplicate_contract_listings(spark: SparkSession, root: str) -> DataFrame:
    """Addresses listed by two or more valid contract lines, which multiply their totals."""
    return C.duplicate_contract_listings(_contracts(spark, root))


# --------------------------------------------------------------------------- blocks


def top_miners_by_size(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` miners whose valid blocks add up to the largest size."""
    return B.top_miners_by_size(_sized_blocks(spark, root), k)


def miner_block_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per miner: blocks, total size and mean block size."""
    return B.miner_block_stats(_sized_blocks(spark, root))


def miner_size_share(spark: SparkSession, root: str) -> DataFrame:
    """Each miner's share of the total size of all valid blocks; null when that total is 0."""
    return B.miner_size_share(_sized_blocks(spark, root))


def miners_ranked_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Every miner with its total size and SQL rank (1, 2, 2, 4) by descending size."""
    return B.miners_ranked_by_size(_sized_blocks(spark, root))


def block_hash_field_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Per hash field: total characters after the two-character prefix, and the line count."""
    return B.block_hash_field_overhead(_blocks(spark, root))


def block_hash_measures_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per block line and hash field with the field's length minus two."""
    return B.block_hash_measures_long(_blocks(spark, root))


def block_hash_payload_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Per block line, the length minus two of each of the five hash fields."""
    return B.block_hash_payload_lengths(_blocks(spark, root))


def block_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Block numbers held by two or more 19-field lines, and how much the copies disagree."""
    return B.block_number_conflicts(L.parse_blocks(Ledger(spark, root).block_lines))


def monthly_block_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of the block time: blocks, total and mean size, and distinct miners."""
    return B.monthly_block_summary(L.parse_blocks(Ledger(spark, root).block_lines))


def monthly_miner_share(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month and miner: total valid block size and its share of the month's total."""
    return B.monthly_miner_share(L.parse_blocks(Ledger(spark, root).block_lines))


# --------------------------------------------------------------------------- scams


def scam_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a scam-valid transaction and a valid scam line of the same address."""
    return S.scam_transactions(_scam_tx(spark, root), _scams(spark, root))


def top_scams_by_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` scam ids whose addresses received the most wei over all pairs."""
    return S.top_scams_by_value(_payments(spark, root), k)


def top_scam_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` categories, exactly as written, that received the most wei."""
    return S.top_scam_categories(_payments(spark, root), k)


def monthly_category_value(spark: SparkSession, root: str, category: str = "Scamming") -> DataFrame:
    """Wei per UTC month (``MM yy``) sent to addresses listed under ``category`` exactly."""
    return S.monthly_category_value(_payments(spark, root), category)


def monthly_scamming_value(spark: SparkSession, root: str) -> DataFrame:
    """Wei per UTC month sent to addresses reported under ``Scamming``."""
    return S.monthly_scamming_value(_payments(spark, root))


def monthly_phishing_value(spark: SparkSession, root: str) -> DataFrame:
    """Wei per UTC month sent to addresses reported under ``Phishing``."""
    return S.monthly_phishing_value(_payments(spark, root))


def monthly_fake_ico_value(spark: SparkSession, root: str) -> DataFrame:
    """Wei per UTC month sent to addresses reported under ``Fake ICO``."""
    return S.monthly_fake_ico_value(_payments(spark, root))


def scam_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    # The four parts share one small reduced table; checkpoint it so transactions are read once.
    """The four scam reports as one table of (report, label, total_value)."""
    return S.scam_report(_payments(spark, root).checkpoint(), k)


def monthly_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category (as written) and UTC month (yyyy-MM): pairs and wei."""
    return S.monthly_value_by_category(_payments(spark, root))


def scam_value_by_id_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Per scam id and UTC month (yyyy-MM): pairs and wei."""
    return S.scam_value_by_id_and_month(_payments(spark, root))


def scam_category_transaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per category as written: pairs, distinct scams with payments, and wei."""
    return S.scam_category_transaction_counts(_payments(spark, root))


def scam_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per scam id: first and last paying transaction time, pairs and active months."""
    return S.scam_activity_span(_payments(spark, root))


def scams_without_payments(spark: SparkSession, root: str) -> DataFrame:
    """Scam ids none of whose addresses received a scam-valid transaction."""
    return S.scams_without_payments(_scams(spark, root), _payments(spark, root))


def shared_scam_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses listed under two or more scam ids, with their categories."""
    return S.shared_scam_addresses(_scams(spark, root))


def top_scam_addresses_by_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` scam addresses that received the most wei, each transaction counted once."""
    return S.top_scam_addresses_by_value(_scam_tx(spark, root), _scams(spark, root), k)


def scam_share_of_monthly_value(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: all wei, wei to scam addresses (each transaction once) and the share."""
    return S.scam_share_of_monthly_value(_scam_tx(spark, root), _scams(spark, root))


def scam_address_case_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Scam addresses written with capitals, and the payments their lower-case form gets."""
    return S.scam_address_case_mismatch(_scam_tx(spark, root), _scams(spark, root))


def scam_first_payment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per paid scam id: first payment, first landing of its report lines, and the lag in seconds."""
    return S.scam_first_payment_lag(_payments(spark, root), L.parse_scams(Ledger(spark, root).scam_lines))


def category_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Category texts with their normalised form (trimmed, case folded) and spelling count."""
    return S.category_label_variants(_scams(spark, root))


# --------------------------------------------------------------------------- jobs that write


def ledger_report_run(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish the fourteen report results in one run folder; list each result and its rows."""
    return runs.ledger_report_run(spark, root, out_root, run_id)


def load_typed_ledger_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the five typed tables and four quarantine tables; list each with its rows."""
    return runs.load_typed_ledger_tables(spark, root, out_root)


def export_results_json(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export the monthly summary and the top contracts as JSON; return the summary as read back.

    The read-back rows equal ``monthly_transaction_summary`` digit for digit.
    """
    out_root = out_root or storage.shared_folder(spark, "ledgerscope/exports")
    summary = monthly_transaction_summary(spark, root)
    run = runs.export_results_json(
        spark,
        {"monthly_transaction_summary": summary, "top_contracts_by_value": top_contracts_by_value(spark, root)},
        out_root,
    )
    return runs.read_result(spark, run, "monthly_transaction_summary", summary)


def _state_folder(spark: SparkSession, job: str, root: str) -> str:
    return streaming.stream_folder(spark, job, root)


def upsert_monthly_totals(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge transaction files, in arrival order, into monthly totals; return the table."""
    table_path = table_path or _state_folder(spark, "upsert_monthly_totals", root)
    return U.upsert_monthly_totals(spark, Ledger(spark, root).tx_lines, table_path)


def upsert_contract_registry(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge contract files, in arrival order, into a registry keyed by address; return it."""
    table_path = table_path or _state_folder(spark, "upsert_contract_registry", root)
    return U.upsert_contract_registry(spark, Ledger(spark, root).contract_lines, table_path)


# --------------------------------------------------------------------------- streams


def stream_monthly_transaction_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The monthly count of valid transactions, kept current as lines arrive."""
    return streaming.stream_monthly_transaction_count(spark, root, folder)


def stream_monthly_average_value(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Monthly count, exact total and mean value, kept current as lines arrive."""
    return streaming.stream_monthly_average_value(spark, root, folder)


def stream_top_miners(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every miner's total valid block size and block count, kept current as block lines arrive."""
    return streaming.stream_top_miners(spark, root, folder)


def stream_top_contracts_by_value(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every contract address's total received wei over all pairs, kept current as lines arrive."""
    return streaming.stream_top_contracts_by_value(spark, root, folder)


def stream_scam_value_by_category(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Wei and pairs per scam category (as written) and UTC month, kept current as lines arrive."""
    return streaming.stream_scam_value_by_category(spark, root, folder)


def stream_transaction_quarantine(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Append rejected transaction lines, with their reason, to a quarantine table as they arrive."""
    return streaming.stream_transaction_quarantine(spark, root, folder)


def stream_unique_ledger(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One row per transaction hash, kept current as lines arrive; copies that are exported again add none."""
    return streaming.stream_unique_ledger(spark, root, folder)


def stream_scam_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One alert per payment to a reported scam address, also when the report lands long after the payment."""
    return streaming.stream_scam_alerts(spark, root, folder)


def incremental_ledger_reports(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """All ledger reports as one table of sums, kept current batch by batch as lines of the four inputs land."""
    table_path = table_path or _state_folder(spark, "incremental_reports", root)
    return I.catch_up(spark, _inputs(spark, root), table_path)


# --------------------------------------------------------------------------- landing


def land_text_exports(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Land the export files ``<root>/transactions.csv`` and so on as the landing tables below ``out_root``."""
    return exports.land_text_exports(spark, root, out_root)


# --------------------------------------------------------------------------- transfers between addresses


def monthly_account_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per address and month, the wei received and sent and the balance so far, each transaction counted once."""
    return T.monthly_account_ledger(Ledger(spark, root).tx_lines)


def round_trip_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of addresses that sent wei to each other, with the value each way."""
    return T.round_trip_transfers(Ledger(spark, root).tx_lines)


def scam_victim_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per sender, the wei that went to reported scam addresses, to how many scams and over what time."""
    return S.scam_victim_losses(_scam_tx(spark, root), _scams(spark, root))


def scam_value_lower_case(spark: SparkSession, root: str) -> DataFrame:
    """Per scam category and month, wei sent to reported addresses in whatever case, and what exact matching misses."""
    return S.scam_value_lower_case(_scam_tx(spark, root), _scams(spark, root))


def monthly_sender_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first activity, how many of its senders were still active in each later month."""
    return R.monthly_sender_retention(_tx(spark, root))


def scam_operator_groups(spark: SparkSession, root: str) -> DataFrame:
    """Scams that share an address or a website, as likely operators, with the wei that each group took."""
    return S.scam_operator_groups(_scam_tx(spark, root), L.parse_scams(Ledger(spark, root).scam_lines))


def monthly_total_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What each month's count and total were at the end of later months, as late lines landed."""
    return M.monthly_total_revisions(_tx(spark, root))


def first_monthly_counts(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """The first ``n`` UTC months that have valid transactions, with their counts."""
    return M.first_monthly_counts(_tx(spark, root), n)


# --------------------------------------------------------------------------- chain, gas and contract code


def contract_method_calls(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and method, its calls and senders, and whether the contract's listing declares it."""
    return C.contract_method_calls(_tx(spark, root), Ledger(spark, root).contract_lines)


def miner_fee_income(spark: SparkSession, root: str) -> DataFrame:
    """Per miner, the most that its blocks can have earned in transaction fees."""
    return CH.miner_fee_income(L.parse_blocks(Ledger(spark, root).block_lines), _tx(spark, root))


def unbroken_block_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of exported blocks joined by their parent hashes, with missing parents and forks."""
    return CH.unbroken_block_runs(L.parse_blocks(Ledger(spark, root).block_lines))


def block_transaction_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose exported transactions don't match the number they declare."""
    return CH.block_transaction_gaps(L.parse_blocks(Ledger(spark, root).block_lines), _tx(spark, root))


def monthly_gas_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month, gas prices, the gas allowed to contract calls and the fullness of blocks."""
    return M.monthly_gas_report(_tx(spark, root), _contracts(spark, root), L.parse_blocks(Ledger(spark, root).block_lines))


def monthly_token_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month, transactions and wei sent to token contracts, other contracts and plain accounts."""
    return C.monthly_token_activity(_tx(spark, root), Ledger(spark, root).contract_lines)


def contract_code_families(spark: SparkSession, root: str) -> DataFrame:
    """Contracts that share identical bytecode, with what each family received."""
    return C.contract_code_families(_tx(spark, root), _contracts(spark, root))


# --------------------------------------------------------------------------- graph


def scam_fund_flow_hops(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    """Non-seed addresses within ``max_hops`` transfers downstream of a reported scam address."""
    return GR.scam_fund_flow_hops(_tx(spark, root), _scams(spark, root), max_hops)


def transfer_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Each address with its undirected component (smallest address) and the component's size."""
    return GR.transfer_graph_components(_tx(spark, root))


def address_rank(spark: SparkSession, root: str) -> DataFrame:
    """Random-surfer importance of each address in the weighted directed transfer graph."""
    return GR.address_rank(_tx(spark, root))


# --------------------------------------------------------------------------- models


def scam_address_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Scores for unreported recipient addresses, most scam-like first."""
    return MD.scam_address_classifier(_scam_tx(spark, root), _scams(spark, root))


def address_behaviour_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Recipient addresses grouped by receiving behaviour with k-means on standardised features."""
    return MD.address_behaviour_clusters(_tx(spark, root), k)

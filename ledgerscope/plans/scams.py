"""Scam reports: value sent to reported scam addresses by scam, category and month.

A scam-valid transaction pairs with every valid scam line of the same address
(exact text, case counting). An address listed under two scams counts for both,
and a line listed twice counts twice.

All reports derive from one reduced table, ``scam_payments``, with a row per
(address, scam id, category, month). Scam lines are reduced to a listing count
per (address, scam id, category) and transactions to one row per (address,
month). The two are joined: pair counts and totals are the products, the join
never sees a raw transaction, and a hot address is one row per month.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscope.functions import month_key, month_label, month_of, short_month_key
from ledgerscope.operators.graph import connected_components
from ledgerscope.operators.ranking import order_bounded, top_k
from ledgerscope.plans.contracts import listing_counts, payments_to_listed
from ledgerscope.sources.ledger_sql import utc_month_sql, with_tables

#: The three categories the scam report follows month by month, exactly as reported.
REPORTED_CATEGORIES = {"scamming": "Scamming", "phishing": "Phishing", "fake_ico": "Fake ICO"}

_M = "_month"


def scam_transactions(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Every pair of a scam-valid transaction and a valid scam line of the same address."""
    side = scams.select("scam_id", "category", "address")
    tx = transactions.select("to_address", "value", "ts", "src_file", "line_no")
    pairs = tx.join(side, tx.to_address == side.address, "inner")
    return pairs.select(
        "scam_id",
        "category",
        "address",
        "value",
        "ts",
        month_of(F.col("ts"), "iso").alias("month"),
        F.col("src_file").alias("tx_src_file"),
        F.col("line_no").alias("tx_line_no"),
    )


def scam_payments(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Pairs reduced to one row per (address, scam_id, category, UTC month).

    Columns: address, scam_id, category, ``_month`` (``year * 100 + month``),
    n_pairs, total_value, min_ts, max_ts.
    """
    listed = listing_counts(scams, "address", "scam_id", "category")
    paid = payments_to_listed(
        transactions,
        listed,
        [month_key(F.col("ts")).alias(_M)],
        [F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")],
    )
    joined = paid.join(listed, "address")
    return joined.select(
        "address",
        "scam_id",
        "category",
        _M,
        (F.col("n") * F.col("n_listings")).alias("n_pairs"),
        (F.col("total") * F.col("n_listings")).cast("decimal(38,0)").alias("total_value"),
        "min_ts",
        "max_ts",
    )


def _total(col: str = "total_value"):
    return F.sum(col).cast("decimal(38,0)").alias("total_value")


def top_scams_by_value(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` scam ids whose addresses received the most wei over all pairs."""
    return top_k(payments.groupBy("scam_id").agg(_total()), "total_value", "scam_id", k)


def top_scam_categories(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories, exactly as written, that received the most wei."""
    return top_k(payments.groupBy("category").agg(_total()), "total_value", "category", k)


def monthly_category_value(payments: DataFrame, category: str) -> DataFrame:
    """Wei per UTC month (``MM yy``) sent to addresses listed under ``category`` exactly.

    Months a century apart share a label and a row, as the label does.
    Rows are ordered by label.
    """
    rows = payments.where(F.col("category") == F.lit(category))
    agg = rows.groupBy(short_month_key(F.col(_M)).alias("_short")).agg(_total())
    labelled = agg.select(month_label(F.col("_short"), "short").alias("month"), "total_value")
    return order_bounded(labelled, "month")


def monthly_scamming_value(payments: DataFrame) -> DataFrame:
    """Wei per UTC month sent to addresses reported under ``Scamming``."""
    return monthly_category_value(payments, REPORTED_CATEGORIES["scamming"])


def monthly_phishing_value(payments: DataFrame) -> DataFrame:
    """Wei per UTC month sent to addresses reported under ``Phishing``."""
    return monthly_category_value(payments, REPORTED_CATEGORIES["phishing"])


def monthly_fake_ico_value(payments: DataFrame) -> DataFrame:
    """Wei per UTC month sent to addresses reported under ``Fake ICO``."""
    return monthly_category_value(payments, REPORTED_CATEGORIES["fake_ico"])


def scam_report(payments: DataFrame, k: int = 10) -> DataFrame:
    """The four scam reports as one table of (report, label, total_value).

    ``top_scams`` holds the ``k`` largest scam ids (label: the id as text); the
    ``scamming``, ``phishing`` and ``fake_ico`` reports hold every month
    (label: ``MM yy``). All four read the same reduced payments.
    """
    top = top_scams_by_value(payments, k).select(
        F.lit("top_scams").alias("report"), F.col("scam_id").cast("string").alias("label"), "total_value"
    )
    report_of = F.create_map(*[F.lit(x) for pair in REPORTED_CATEGORIES.items() for x in reversed(pair)])
    reported = payments.where(F.col("category").isin(list(REPORTED_CATEGORIES.values())))
    monthly = reported.groupBy(
        F.try_element_at(report_of, F.col("category")).alias("report"),
        short_month_key(F.col(_M)).alias("_short"),
    ).agg(_total())
    monthly = monthly.select("report", month_label(F.col("_short"), "short").alias("label"), "total_value")
    return top.unionByName(order_bounded(monthly, "report", "label"))


def monthly_value_by_category(payments: DataFrame) -> DataFrame:
    """Per category (as written) and UTC month (yyyy-MM): pairs and wei."""
    agg = payments.groupBy("category", _M).agg(F.sum("n_pairs").alias("n_pairs"), _total())
    return agg.orderBy("category", _M).select(
        "category", month_label(F.col(_M), "iso").alias("month"), "n_pairs", "total_value"
    )


def scam_value_by_id_and_month(payments: DataFrame) -> DataFrame:
    """Per scam id and UTC month (yyyy-MM): pairs and wei."""
    agg = payments.groupBy("scam_id", _M).agg(F.sum("n_pairs").alias("n_pairs"), _total())
    return agg.orderBy("scam_id", _M).select(
        "scam_id", month_label(F.col(_M), "iso").alias("month"), "n_pairs", "total_value"
    )


def scam_category_transaction_counts(payments: DataFrame) -> DataFrame:
    """Per category as written: pairs, distinct scams with payments, and wei."""
    return payments.groupBy("category").agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.count_distinct("scam_id").alias("n_scams"),
        _total(),
    )


def scam_activity_span(payments: DataFrame) -> DataFrame:
    """Per scam id: first and last paying transaction time, pairs and active months."""
    return payments.groupBy("scam_id").agg(
        F.timestamp_seconds(F.min("min_ts")).alias("first_payment"),
        F.timestamp_seconds(F.max("max_ts")).alias("last_payment"),
        F.sum("n_pairs").alias("n_pairs"),
        F.count_distinct(_M).alias("n_months"),
    )


def _sorted_set(col: str):
    return F.array_sort(F.collect_set(col))


def scams_without_payments(scams: DataFrame, payments: DataFrame) -> DataFrame:
    """Scam ids none of whose addresses received a scam-valid transaction."""
    paid_ids = payments.select("scam_id").distinct()
    unpaid = scams.join(paid_ids, "scam_id", "left_anti")
    return unpaid.groupBy("scam_id").agg(
        F.count_distinct("address").alias("n_addresses"),
        _sorted_set("category").alias("categories"),
    )


def shared_scam_addresses(scams: DataFrame) -> DataFrame:
    """Addresses listed under two or more scam ids, with their categories."""
    agg = scams.groupBy("address").agg(
        F.count_distinct("scam_id").alias("n_scams"),
        F.count(F.lit(1)).alias("n_lines"),
        _sorted_set("category").alias("categories"),
    )
    return agg.where(F.col("n_scams") >= 2)


def top_scam_addresses_by_value(transactions: DataFrame, scams: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` scam addresses that received the most wei, each transaction counted once."""
    ids = scams.groupBy("address").agg(F.count_distinct("scam_id").alias("n_scams"))
    paid = payments_to_listed(transactions, ids)
    totals = paid.join(ids, "address").select(
        "address", F.col("total").alias("total_value"), F.col("n").alias("n_transactions"), "n_scams"
    )
    return top_k(totals, "total_value", "address", k)


def scam_share_of_monthly_value(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Per UTC month: all wei, wei to scam addresses (each transaction once) and the share."""
    per = transactions.groupBy(F.col("to_address").alias("address"), month_key(F.col("ts")).alias(_M)).agg(
        F.sum("value").alias("total")
    )
    addresses = scams.select("address").distinct().withColumn("_scam", F.lit(True))
    flagged = per.join(addresses, "address", "left")
    agg = flagged.groupBy(_M).agg(
        F.sum("total").alias("total_value"),
        F.coalesce(F.sum(F.when(F.col("_scam"), F.col("total"))), F.lit(0)).cast("decimal(38,0)").alias("scam_value"),
    )
    share = F.when(
        F.col("total_value") != 0, F.col("scam_value").cast("double") / F.col("total_value").cast("double")
    )
    return order_bounded(agg, _M).select(
        month_label(F.col(_M), "iso").alias("month"), "total_value", "scam_value", share.alias("scam_share")
    )


def scam_address_case_mismatch(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Scam addresses written with capitals, and the payments their lower-case form gets."""
    mixed = (
        scams.select("address")
        .distinct()
        .select("address", F.lower("address").alias("lower_address"))
        .where(F.col("address") != F.col("lower_address"))
    )
    wanted = mixed.select("address").union(mixed.select(F.col("lower_address").alias("address"))).distinct()
    paid = payments_to_listed(transactions, wanted)
    exact = paid.select("address", F.col("n").alias("n_exact"))
    lower = paid.select(F.col("address").alias("lower_address"), F.col("n").alias("n_lower"), F.col("total").alias("value_lower"))
    out = mixed.join(exact, "address", "left").join(lower, "lower_address", "left")
    return out.select(
        "address",
        "lower_address",
        F.coalesce("n_exact", F.lit(0)).alias("n_exact"),
        F.coalesce("n_lower", F.lit(0)).alias("n_lower"),
        F.coalesce("value_lower", F.lit(0)).cast("decimal(38,0)").alias("value_lower"),
    )


@F.pandas_udf(T.StringType())
def _normalize_category(s: pd.Series) -> pd.Series:
    # Python's strip and casefold: Unicode white space and full case folding.
    return s.map(lambda text: None if text is None else text.strip().casefold())


def category_label_variants(scams: DataFrame) -> DataFrame:
    """Category texts with their normalised form (trimmed, case folded) and spelling count.

    Normalisation runs on the distinct category texts only.
    """
    per = scams.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"))
    per = per.select("category", _normalize_category("category").alias("normalized"), "n_lines")
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return per.select("category", "normalized", "n_lines", variants.alias("n_variants"))


def scam_victim_losses(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Per sender, the payments and wei that went to reported addresses, to how many scams and over what time.

    Payments are reduced to one row per sender and recipient before the join.
    An address listed under several scams yields a row for each, of which only
    the first carries the payments, so each payment counts once.
    """
    paid = (
        transactions.where("to_address != ''")
        .groupBy(F.col("from_address").alias("sender"), F.col("to_address").alias("address"))
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    place = F.row_number().over(Window.partitionBy("address").orderBy("scam_id"))
    listed = scams.select("address", "scam_id").distinct().withColumn("once", place == 1)
    return paid.join(listed, "address").groupBy("sender").agg(
        F.sum(F.when(F.col("once"), F.col("n"))).alias("n_payments"),
        F.count_distinct("scam_id").alias("n_scams"),
        F.sum(F.when(F.col("once"), F.col("total"))).cast("decimal(38,0)").alias("total_value"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def scam_value_lower_case(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Per category and UTC month, wei sent to reported addresses in whatever case, and what exact matching misses.

    Case is only a checksum in hexadecimal addresses. Both sides are reduced
    per address as written before they meet in lower case.
    """
    paid = transactions.groupBy("to_address", month_key(F.col("ts")).alias(_M)).agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    listed = listing_counts(scams, "address", "category")
    pairs = paid.withColumn("low", F.lower("to_address")).join(listed.withColumn("low", F.lower("address")), "low")
    same = F.col("to_address") == F.col("address")
    count, value = F.col("n") * F.col("n_listings"), (F.col("total") * F.col("n_listings")).cast("decimal(38,0)")
    none = F.lit(0).cast("decimal(38,0)")
    exact = F.sum(F.when(same, value).otherwise(none)).cast("decimal(38,0)")
    return pairs.groupBy("category", _M).agg(
        F.sum(count).alias("n_pairs"), F.sum(value).cast("decimal(38,0)").alias("total_value"),
        F.sum(F.when(same, count).otherwise(0)).alias("n_exact"), exact.alias("exact_value"),
    ).select(
        "category", month_label(F.col(_M), "iso").alias("month"), "n_pairs", "total_value", "n_exact", "exact_value",
        (F.col("total_value") - F.col("exact_value")).cast("decimal(38,0)").alias("missed_value"),
    )


def website(url: Column) -> Column:
    """The host that a web address names, in lower case; empty where it has none."""
    return F.lower(F.regexp_extract(url, "(?s)^.*?://([^/?#:]*)", 1))


def scam_operator_groups(transactions: DataFrame, parsed_scams: DataFrame) -> DataFrame:
    """Scams that share an address or a website, directly or through others, with the payments that each group took.

    ``parsed_scams`` is ``parse_scams`` output. Every scam is linked to the
    smallest id that lists the same address or website, so a website of many
    scams costs one link for each of them. Addresses and websites are compared in
    lower case, payments with the address as written. ``group_id`` is the
    smallest scam id of the group.
    """
    scams = parsed_scams.where(F.col("reason").isNull())
    traits = scams.select(
        "scam_id",
        F.inline(F.array(*(
            F.struct(F.lit(kind).alias("kind"), value.alias("trait"))
            for kind, value in (("address", F.lower("address")), ("website", website(F.col("url"))))
        ))),
    ).where("trait != ''").distinct()
    first = traits.groupBy("kind", "trait").agg(F.min("scam_id").alias("dst"))
    links = traits.join(first, ["kind", "trait"]).select(F.col("scam_id").alias("src"), "dst")
    alone = scams.select(F.col("scam_id").alias("src"), F.col("scam_id").alias("dst"))
    groups = connected_components(links.unionByName(alone).distinct()).toDF("scam_id", "group_id").checkpoint()

    listed = scams.where("address != ''").join(groups, "scam_id").select("address", "group_id").distinct()
    paid = payments_to_listed(transactions, listed).join(listed, "address").groupBy("group_id").agg(
        F.sum("n").alias("n_payments"), _total("total")
    )
    held = traits.join(groups, "scam_id").select("group_id", "kind", "trait").distinct().groupBy("group_id").agg(
        F.count_if(F.col("kind") == "address").alias("n_addresses"), F.count_if(F.col("kind") == "website").alias("n_websites")
    )
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_scams"))
    none = F.lit(0).cast("long")
    return sizes.join(held, "group_id", "left").join(paid, "group_id", "left").select(
        "group_id", "n_scams", *(F.coalesce(c, none).alias(c) for c in ("n_addresses", "n_websites", "n_payments")),
        F.coalesce("total_value", F.lit(0).cast("decimal(38,0)")).alias("total_value"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

SCAM_TRANSACTIONS_SQL = with_tables("scam_pairs") + "SELECT * FROM scam_pairs"

TOP_SCAMS_BY_VALUE_SQL = with_tables("scam_pairs") + (
    "SELECT scam_id, CAST(sum(value) AS DECIMAL(38,0)) AS total_value FROM scam_pairs GROUP BY scam_id "
    "ORDER BY total_value DESC, scam_id ASC NULLS FIRST LIMIT 10"
)

TOP_SCAM_CATEGORIES_SQL = with_tables("scam_pairs") + (
    "SELECT category, CAST(sum(value) AS DECIMAL(38,0)) AS total_value FROM scam_pairs GROUP BY category "
    "ORDER BY total_value DESC, category ASC NULLS FIRST LIMIT 10"
)


def _monthly_category_sql(category: str) -> str:
    return (
        f"SELECT {utc_month_sql('ts', '%m %y')} AS month, CAST(sum(value) AS DECIMAL(38,0)) AS total_value "
        f"FROM scam_pairs WHERE category = '{category}' GROUP BY 1"
    )


MONTHLY_SCAMMING_VALUE_SQL = with_tables("scam_pairs") + _monthly_category_sql("Scamming")
MONTHLY_PHISHING_VALUE_SQL = with_tables("scam_pairs") + _monthly_category_sql("Phishing")
MONTHLY_FAKE_ICO_VALUE_SQL = with_tables("scam_pairs") + _monthly_category_sql("Fake ICO")

SCAM_REPORT_SQL = with_tables("scam_pairs") + (
    "SELECT * FROM (SELECT 'top_scams' AS report, CAST(scam_id AS VARCHAR) AS label, "
    "CAST(sum(value) AS DECIMAL(38,0)) AS total_value FROM scam_pairs GROUP BY scam_id "
    "ORDER BY total_value DESC, scam_id ASC LIMIT 10) "
    + " ".join(
        f"UNION ALL SELECT '{report}', month, total_value FROM ({_monthly_category_sql(category)})"
        for report, category in REPORTED_CATEGORIES.items()
    )
)

MONTHLY_VALUE_BY_CATEGORY_SQL = with_tables("scam_pairs") + (
    "SELECT category, month, count(*) AS n_pairs, CAST(sum(value) AS DECIMAL(38,0)) AS total_value "
    "FROM scam_pairs GROUP BY category, month"
)

SCAM_VALUE_BY_ID_AND_MONTH_SQL = with_tables("scam_pairs") + (
    "SELECT scam_id, month, count(*) AS n_pairs, CAST(sum(value) AS DECIMAL(38,0)) AS total_value "
    "FROM scam_pairs GROUP BY scam_id, month"
)

SCAM_CATEGORY_TRANSACTION_COUNTS_SQL = with_tables("scam_pairs") + (
    "SELECT category, count(*) AS n_pairs, count(DISTINCT scam_id) AS n_scams, "
    "CAST(sum(value) AS DECIMAL(38,0)) AS total_value FROM scam_pairs GROUP BY category"
)

SCAM_ACTIVITY_SPAN_SQL = with_tables("scam_pairs") + (
    "SELECT scam_id, make_timestamp(min(ts) * 1000000) AS first_payment, "
    "make_timestamp(max(ts) * 1000000) AS last_payment, count(*) AS n_pairs, "
    "count(DISTINCT month) AS n_months FROM scam_pairs GROUP BY scam_id"
)

SCAMS_WITHOUT_PAYMENTS_SQL = with_tables("scam_pairs") + (
    "SELECT scam_id, count(DISTINCT address) AS n_addresses, list_sort(list_distinct(list(category))) AS categories "
    "FROM scams WHERE scam_id NOT IN (SELECT scam_id FROM scam_pairs) GROUP BY scam_id"
)

SHARED_SCAM_ADDRESSES_SQL = with_tables("scams") + (
    "SELECT address, count(DISTINCT scam_id) AS n_scams, count(*) AS n_lines, "
    "list_sort(list_distinct(list(category))) AS categories FROM scams GROUP BY address "
    "HAVING count(DISTINCT scam_id) >= 2"
)

TOP_SCAM_ADDRESSES_BY_VALUE_SQL = with_tables("scam_transactions", "scams") + (
    "SELECT t.to_address AS address, CAST(sum(t.value) AS DECIMAL(38,0)) AS total_value, "
    "count(*) AS n_transactions, any_value(s.n_scams) AS n_scams FROM scam_transactions t "
    "JOIN (SELECT address, count(DISTINCT scam_id) AS n_scams FROM scams GROUP BY address) s "
    "ON t.to_address = s.address GROUP BY t.to_address ORDER BY total_value DESC, address ASC LIMIT 10"
)

SCAM_SHARE_OF_MONTHLY_VALUE_SQL = with_tables("scam_transactions", "scams") + (
    "SELECT month, CAST(sum(value) AS DECIMAL(38,0)) AS total_value, "
    "CAST(coalesce(sum(value) FILTER (WHERE to_address IN (SELECT address FROM scams)), 0) AS DECIMAL(38,0)) "
    "AS scam_value, CASE WHEN sum(value) <> 0 THEN "
    "CAST(coalesce(sum(value) FILTER (WHERE to_address IN (SELECT address FROM scams)), 0) AS DOUBLE) "
    "/ CAST(sum(value) AS DOUBLE) END AS scam_share FROM scam_transactions GROUP BY month"
)

SCAM_ADDRESS_CASE_MISMATCH_SQL = with_tables("scam_transactions", "scams") + (
    "SELECT m.address, m.lower_address, "
    "(SELECT count(*) FROM scam_transactions t WHERE t.to_address = m.address) AS n_exact, "
    "(SELECT count(*) FROM scam_transactions t WHERE t.to_address = m.lower_address) AS n_lower, "
    "CAST(coalesce((SELECT sum(value) FROM scam_transactions t WHERE t.to_address = m.lower_address), 0) "
    "AS DECIMAL(38,0)) AS value_lower "
    "FROM (SELECT DISTINCT address, lower(address) AS lower_address FROM scams WHERE address <> lower(address)) m"
)


def scam_first_payment_lag(payments: DataFrame, parsed_scams: DataFrame) -> DataFrame:
    """Per paid scam id: first payment, first landing of its report lines, and the lag in seconds.

    ``parsed_scams`` is ``parse_scams`` output (it keeps ``ingested_at``); only
    valid scam lines count. A positive lag means the scam was paid before it
    was reported.
    """
    first_paid = payments.groupBy("scam_id").agg(F.min("min_ts").alias("_first_ts"))
    reported = (
        parsed_scams.where(F.col("reason").isNull()).groupBy("scam_id").agg(F.min("ingested_at").alias("first_reported"))
    )
    joined = first_paid.join(reported, "scam_id")
    return joined.select(
        "scam_id",
        F.timestamp_seconds(F.col("_first_ts")).alias("first_payment"),
        "first_reported",
        (F.unix_seconds(F.col("first_reported")) - F.col("_first_ts")).alias("lag_seconds"),
    )


SCAM_FIRST_PAYMENT_LAG_SQL = with_tables("scam_pairs", "scam_fields") + (
    "SELECT p.scam_id, make_timestamp(p.first_ts * 1000000) AS first_payment, "
    "CAST(r.first_reported AS TIMESTAMP) AS first_reported, "
    "CAST(floor(epoch(r.first_reported)) AS BIGINT) - p.first_ts AS lag_seconds "
    "FROM (SELECT scam_id, min(ts) AS first_ts FROM scam_pairs GROUP BY scam_id) p "
    "JOIN (SELECT scam_id, min(ingested_at) AS first_reported FROM scam_fields "
    "WHERE n_fields = 8 AND scam_id IS NOT NULL GROUP BY scam_id) r ON p.scam_id = r.scam_id"
)

SCAM_VICTIM_LOSSES_SQL = with_tables("scam_transactions", "scams") + (
    "SELECT from_address AS sender, count(*) AS n_payments, (SELECT count(DISTINCT scam_id) FROM scams s "
    "WHERE s.address IN (SELECT p.to_address FROM scam_transactions p WHERE p.from_address = t.from_address AND p.to_address <> '')) AS n_scams, "
    "CAST(sum(value) AS DECIMAL(38,0)) AS total_value, min(ts) AS first_ts, max(ts) AS last_ts FROM scam_transactions t "
    "WHERE to_address <> '' AND to_address IN (SELECT address FROM scams) GROUP BY from_address"
)

SCAM_VALUE_LOWER_CASE_SQL = with_tables("scam_transactions", "scams") + (
    "SELECT category, month, count(*), CAST(sum(value) AS DECIMAL(38,0)), count(*) FILTER (WHERE to_address = address), "
    "CAST(coalesce(sum(value) FILTER (WHERE to_address = address), 0) AS DECIMAL(38,0)), "
    "CAST(coalesce(sum(value) FILTER (WHERE to_address <> address), 0) AS DECIMAL(38,0)) "
    "FROM scam_transactions JOIN scams ON lower(to_address) = lower(address) GROUP BY category, month"
)

SCAM_OPERATOR_GROUPS_SQL = with_tables("scam_transactions", "scam_fields").replace("WITH", "WITH RECURSIVE", 1) + """, listed AS (
  SELECT scam_id, address, lower(address) AS low, lower(regexp_extract(string_split(line, ',')[3], '^.*?://([^/?#:]*)', 1, 's')) AS site
  FROM scam_fields WHERE n_fields = 8 AND scam_id IS NOT NULL
), traits AS (
  SELECT DISTINCT scam_id, 'a' AS kind, low AS trait FROM listed WHERE low <> ''
  UNION SELECT scam_id, 'w', site FROM listed WHERE site <> ''
), linked AS (SELECT DISTINCT x.scam_id AS a, y.scam_id AS b FROM traits x JOIN traits y USING (kind, trait)),
reached AS (SELECT DISTINCT scam_id AS a, scam_id AS b FROM listed UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a),
grouped AS (SELECT a AS scam_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT group_id, count(DISTINCT scam_id), count(DISTINCT nullif(low, '')), count(DISTINCT nullif(site, '')),
       (SELECT count(*) FROM scam_transactions WHERE to_address <> '' AND to_address IN
         (SELECT address FROM listed JOIN grouped h USING (scam_id) WHERE h.group_id = g.group_id)),
       (SELECT CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) FROM scam_transactions WHERE to_address <> '' AND to_address IN
         (SELECT address FROM listed JOIN grouped h USING (scam_id) WHERE h.group_id = g.group_id))
FROM listed JOIN grouped g USING (scam_id) GROUP BY group_id"""

SCAM_ALERTS_SQL = with_tables("scam_transactions", "scam_fields") + (
    "SELECT hash, from_address, address, value, ts, scam_id, CAST(min(greatest(t.ingested_at, s.ingested_at)) AS TIMESTAMP) "
    "FROM scam_transactions t JOIN scam_fields s ON t.to_address = s.address "
    "WHERE s.n_fields = 8 AND scam_id IS NOT NULL AND address <> '' GROUP BY hash, from_address, address, value, ts, scam_id"
)

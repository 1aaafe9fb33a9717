"""Models over recipient behaviour: a scam-address classifier and behaviour clusters.

Each recipient address is described by one row of behaviour features built
with a single grouped aggregate over valid transactions (per address, with a
per-month pre-aggregate for monthly activity). Training and scoring use Spark
MLlib, so both stay distributed; nothing is collected but the fitted model's
coefficients or centres.

Addresses are hex and case is only a checksum, so the classifier matches scam
reports to recipients in lower case; the reports elsewhere keep exact text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import month_key

#: Behaviour features of a recipient address.
FEATURES = (
    "log_n_received",
    "log_n_senders",
    "n_active_months",
    "log_total_value",
    "log_mean_value",
    "share_zero_value",
    "share_small_value",
    "share_large_value",
    "log_max_month_count",
    "log_span_days",
    "log_n_sent",
)

_SMALL = 10**15  # below 0.001 ether
_LARGE = 10**18  # one ether and above


def _log1p(c):
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def recipient_features(transactions: DataFrame) -> DataFrame:
    """One row per non-empty recipient address with its behaviour features.

    ``transactions`` is ``valid_transactions`` output (needs ``from_address``).
    """
    tx = transactions.where(F.col("to_address") != "")
    per_month = tx.groupBy("to_address", month_key(F.col("ts")).alias("_m")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("total"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
        F.count_if((F.col("value") > 0) & (F.col("value") < _SMALL)).alias("n_small"),
        F.count_if(F.col("value") >= _LARGE).alias("n_large"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    per_address = per_month.groupBy(F.col("to_address").alias("address")).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum("n_zero").alias("n_zero"),
        F.sum("n_small").alias("n_small"),
        F.sum("n_large").alias("n_large"),
        F.count(F.lit(1)).alias("n_active_months"),
        F.max("n").alias("max_month_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    senders = tx.groupBy(F.col("to_address").alias("address")).agg(F.count_distinct("from_address").alias("n_senders"))
    sent = transactions.where(F.col("from_address") != "").groupBy(F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("n_sent")
    )
    joined = per_address.join(senders, "address").join(sent, "address", "left")
    n = F.col("n").cast("double")
    return joined.select(
        "address",
        _log1p(F.col("n")).alias("log_n_received"),
        _log1p(F.col("n_senders")).alias("log_n_senders"),
        F.col("n_active_months").cast("double").alias("n_active_months"),
        _log1p(F.col("total")).alias("log_total_value"),
        _log1p(F.col("total").cast("double") / n).alias("log_mean_value"),
        (F.col("n_zero") / n).alias("share_zero_value"),
        (F.col("n_small") / n).alias("share_small_value"),
        (F.col("n_large") / n).alias("share_large_value"),
        _log1p(F.col("max_month_count")).alias("log_max_month_count"),
        _log1p((F.col("last_ts") - F.col("first_ts")) / 86400).alias("log_span_days"),
        _log1p(F.coalesce(F.col("n_sent"), F.lit(0))).alias("log_n_sent"),
    )


def labelled_features(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Recipient features with ``label`` 1.0 for addresses on a valid scam line (lower-case match)."""
    reported = scams.where(F.col("address") != "").select(F.lower("address").alias("_lower")).distinct()
    reported = reported.withColumn("label", F.lit(1.0))
    feats = recipient_features(transactions).withColumn("_lower", F.lower("address"))
    return feats.join(reported, "_lower", "left").select(
        "address", *FEATURES, F.coalesce("label", F.lit(0.0)).alias("label")
    )


def _classifier() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01),
        ]
    )


def _weighted(labelled: DataFrame) -> DataFrame:
    """Balance the classes: each class carries half the total weight."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_class"))
    total = labelled.select(F.count(F.lit(1))).scalar()
    return labelled.join(F.broadcast(counts), "label").withColumn(
        "weight", (total / (F.lit(2.0) * F.col("n_class"))).cast("double")
    )


def fit_scam_classifier(labelled: DataFrame):
    """Fit the scam-address classifier on labelled recipient features."""
    return _classifier().fit(_weighted(labelled))


def score(model, labelled: DataFrame) -> DataFrame:
    """(address, label, score): the model's probability that each address is a scam address."""
    scored = model.transform(labelled)
    return scored.select("address", "label", vector_to_array("probability")[1].alias("score"))


def scam_address_classifier(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Scores for unreported recipient addresses, most scam-like first.

    Trains on every recipient (reported ones as positives), then scores the
    recipients that are not reported. Columns: address, score (0 to 1).
    """
    labelled = labelled_features(transactions, scams).checkpoint()
    model = fit_scam_classifier(labelled)
    unreported = labelled.where(F.col("label") == 0.0)
    return score(model, unreported).select("address", "score").orderBy(F.desc("score"), "address")


def address_behaviour_clusters(transactions: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Recipient addresses grouped by receiving behaviour with k-means on standardised features.

    Columns: address, cluster, then the behaviour features.
    """
    feats = recipient_features(transactions).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select("address", "cluster", *FEATURES)

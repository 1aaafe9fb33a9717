"""Recipient-behaviour models: held-out accuracy of the scam classifier, and cluster separation."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerscope import jobs
from ledgerscope.plans import models as MD
from ledgerscope.sources import ledger as L


def _made_up_transfers(n_scam=40, n_plain=160, seed=11):
    """Made-up transfers: scam addresses get many small payments from many senders in a short burst."""
    rng = random.Random(seed)
    lines, scams = [], []
    for i in range(n_scam):
        addr = f"0xscam{i:04d}"
        scams.append(f"{i},,,,Scamming,,{addr.upper() if i % 4 == 0 else addr},")
        start = 1500000000 + rng.randrange(10**7)
        for j in range(rng.randrange(15, 40)):
            lines.append(f"h,,,,,0xvictim{rng.randrange(5000)},{addr},{rng.randrange(1, 10**14)},1,,,{start + j * 600},,,")
    for i in range(n_plain):
        addr = f"0xplain{i:04d}"
        for j in range(rng.randrange(1, 6)):
            value = rng.randrange(10**18, 10**20)
            ts = 1450000000 + rng.randrange(10**8)
            lines.append(f"h,,,,,0xpayer{rng.randrange(30)},{addr},{value},1,,,{ts},,,")
        lines.append(f"h,,,,,{addr},0xpayer{rng.randrange(30)},{rng.randrange(10**18)},1,,,{1450000000 + rng.randrange(10**8)},,,")
    return lines, scams


def test_classifier_ranks_held_out_scam_addresses_first(spark, make_lines):
    lines, scam_lines = _made_up_transfers()
    tx = L.valid_scam_transactions(make_lines(lines))
    scams = L.clean_scams(make_lines(scam_lines))
    labelled = MD.labelled_features(tx, scams)
    assert labelled.where("label = 1").count() == 40
    bucket = F.abs(F.xxhash64("address")) % 10
    train, held_out = labelled.where(bucket < 7), labelled.where(bucket >= 7)
    model = MD.fit_scam_classifier(train)
    scored = MD.score(model, held_out)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc > 0.95


def test_classifier_scores_only_unreported_recipients(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = jobs.scam_address_classifier(spark, folder)
    reported = {r.address.lower() for r in jobs.clean_scams(spark, folder).collect()}
    rows = out.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert not {r.address.lower() for r in rows} & reported
    assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)


def test_clusters_separate_distinct_behaviours(spark, make_lines):
    lines, _ = _made_up_transfers()
    tx = L.valid_transactions(make_lines(lines))
    clusters = MD.address_behaviour_clusters(tx, k=2).collect()
    scam = {r.cluster for r in clusters if r.address.startswith("0xscam")}
    plain = {r.cluster for r in clusters if r.address.startswith("0xplain")}
    assert len(scam) == 1 and len(plain) == 1 and scam != plain


def test_cluster_every_recipient_of_landing_data(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = jobs.address_behaviour_clusters(spark, folder)
    recipients = jobs.clean_transactions(spark, folder).where("to_address != ''").select("to_address").distinct()
    assert out.count() == recipients.count()
    assert out.select(F.max("cluster")).first()[0] < 8

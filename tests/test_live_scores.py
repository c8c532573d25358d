"""Live scoring against plain Python, across restarts and copies that arrive late."""

import pytest

from fedledger.schema import FEATURES
from fedledger.streaming import scoring

HOUR = scoring.HOUR_MS
ROUNDS = [  # round, hours after the first at which it closed, intercept
    (1, 0.5, -10.0), (2, 5.0, -20.0), (4, 6.2, -40.0), (3, 6.4, -30.0), (5, 6.9, -50.0),
]
SCHEMA = "txn_id long, step int, transactionType string, amount double, oldBalInitiator double, newBalInitiator double, oldBalRecipient double, newBalRecipient double, memo string"


def transfer(txn_id, step, kind="PAYMENT", amount=30.0, balance=1.0):
    return txn_id, step, kind, amount, balance, 0.0, 0.0, 0.0, None


TRANSFERS = [
    transfer(1, 1), transfer(2, 2), transfer(3, 6, amount=3.0), transfer(4, 7), transfer(5, 8), transfer(6, 700, "TRANSFER", 60.0),
    transfer(7, 3, "payment"), transfer(8, 3, None), transfer(9, 3, amount=float("nan")), transfer(10, 3, balance=None), transfer(2, 2),
    transfer(11, 2), transfer(4, 7), transfer(7, 3, "payment"),
]


def expected():
    scores, unscored = {}, {}
    for txn_id, step, kind, amount, balance, *_ in TRANSFERS:
        known = [(r, b) for r, hours, b in ROUNDS if hours <= step - 1]
        if kind is None or balance is None or amount != amount:
            unscored[txn_id] = "missing_feature"
        elif kind == "payment":
            unscored[txn_id] = "unknown_type"
        elif not known:
            unscored[txn_id] = "no_model"
        else:
            number, intercept = max(known)
            margin = intercept + 2 * (kind == "TRANSFER") + amount + 4 * balance
            scores[txn_id] = (step, number, margin, margin > 0)
    return scores, unscored


def test_scores_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    rounds = [(r, scoring.FIRST_HOUR_MS + int(h * HOUR), [2.0, 1.0, 4.0, 0.0, 0.0, 0.0], b) for r, h, b in ROUNDS]
    models = scoring.models_by_step(spark.createDataFrame(rounds, "round long, timestamp long, weights array<double>, intercept double"))
    codes = spark.createDataFrame([("PAYMENT", 0), ("TRANSFER", 1)], "transaction_type string, code int")
    assert set(FEATURES) < {c.split()[0] for c in SCHEMA.split(", ")}
    for cuts in ((14,), (3, 10, 14)):
        source, out, checkpoint = (str(tmp_path / f"{d}{len(cuts)}") for d in ("in", "out", "checkpoint"))
        for start, end in zip((0, *cuts), cuts):  # every part is a run of its own
            spark.createDataFrame(TRANSFERS[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(source)
            stream = spark.readStream.schema(SCHEMA).parquet(source)
            scoring.start_fraud_scoring(stream, models, codes, out, checkpoint, {"availableNow": True}).awaitTermination()
        scores, unscored = expected()
        got = scoring.read_scores(spark, out).collect()
        assert len(got) == len(scores)
        assert {r.txn_id: (r.step, r["round"], pytest.approx(r.margin), r.alert) for r in got} == scores
        assert sorted((r.txn_id, r.reason) for r in scoring.read_unscored(spark, out).collect()) == sorted(unscored.items())
        alerts = [r.txn_id for r in spark.read.parquet(f"{out}/alerts").collect()]
        assert sorted(alerts) == sorted(t for t, s in scores.items() if s[3])


def test_every_transfer_of_a_table_is_scored_or_set_aside(spark, sf_small):
    scores = scoring.run_live_fraud_scores(spark, sf_small)
    transfers = spark.read.parquet(f"{sf_small}/transfers.parquet").select("txn_id").distinct()
    assert scores.select("txn_id").distinct().count() == scores.count() > 0.5 * transfers.count()


def test_nothing_is_scored_without_models(spark):
    models = scoring.models_by_step(spark.createDataFrame([], "round long, timestamp long, weights array<double>, intercept double"))
    codes = spark.createDataFrame([("PAYMENT", 0)], "transaction_type string, code int")
    got = scoring.score_transfers(spark.createDataFrame(TRANSFERS[:2], SCHEMA), models, codes).collect()
    assert [r.reason for r in got] == ["no_model"] * 2

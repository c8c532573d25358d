"""Rounds from a random log against a plain Python run of the merge rules."""

import json
import random

import pytest

from fedledger.plans import federation
from tests.test_functions import _reason_by_python


def _random_log(seed, n=360):
    """A log made up for the test: three topics, gaps in offsets, older
    stamps, invalid and repeated messages, node names in odd spellings."""
    rnd = random.Random(seed)
    rows, offsets = [], {"a": 0, "b": 1000, "c": 5}
    sent = []
    for i in range(n):
        topic = rnd.choice("aabcc")
        offsets[topic] += rnd.randint(1, 50)
        ts = 1_772_000_000_000 + i * 1000 - (rnd.randint(0, 900_000) if rnd.random() < 0.1 else 0)
        node = rnd.choice(["Agency_1", "Agency_2", "agency_2", " Agency_3", "Agency_10"])
        body = {
            "node_id": node,
            "weights": [rnd.uniform(-1, 1) for _ in range(6)],
            "intercept": rnd.uniform(-3, 0),
            "num_samples": rnd.randint(1, 500_000),
            "accuracy": rnd.random(),
        }
        kind = rnd.random()
        if kind < 0.04:
            value = None
        elif kind < 0.08:
            value = json.dumps(body).encode()[:25]
        elif kind < 0.11:
            body["weights"] = body["weights"][:5]
            value = json.dumps(body).encode()
        elif kind < 0.14:
            body["num_samples"] = 0
            value = json.dumps(body).encode()
        elif kind < 0.17:
            value = json.dumps(body).encode().replace(b'"intercept": ', b'"intercept": NaN, "x": ')
        elif kind < 0.20 and sent:
            value = rnd.choice(sent)
        else:
            value = json.dumps(body).encode()
            sent.append(value)
        rows.append((topic, offsets[topic], ts, value))
    rnd.shuffle(rows)
    return rows


def _merge_by_hand(rows):
    """Per topic, in offset order: keep valid messages, close a round at every
    second one, average by sample count."""
    out = {}
    for topic in sorted({r[0] for r in rows}):
        buffer, number = [], 1
        for _, offset, ts, value in sorted(r for r in rows if r[0] == topic):
            if _reason_by_python(value) is not None:
                continue
            buffer.append((json.loads(value), ts))
            if len(buffer) == 2:
                total = sum(m["num_samples"] for m, _ in buffer)
                weights = [
                    sum(float(m["num_samples"]) * m["weights"][j] for m, _ in buffer) / total for j in range(6)
                ]
                out[(topic, number)] = {
                    "weights": weights,
                    "intercept": sum(float(m["num_samples"]) * m["intercept"] for m, _ in buffer) / total,
                    "accuracy": sum(float(m["num_samples"]) * m["accuracy"] for m, _ in buffer) / total,
                    "total_samples": total,
                    "participating_nodes": [m["node_id"] for m, _ in buffer],
                    "timestamp": buffer[-1][1],
                }
                buffer, number = [], number + 1
    return out


@pytest.mark.parametrize("seed", [3, 11])
def test_rounds_match_hand_merge(spark, seed):
    rows = _random_log(seed)
    log = spark.createDataFrame(rows, "topic string, msg_offset bigint, msg_ts_ms bigint, value binary").repartition(5)
    want = _merge_by_hand(rows)
    got = {(r.topic, r.round): r for r in federation.rounds_of(log).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g.participating_nodes == w["participating_nodes"]
        assert g.timestamp == w["timestamp"] and g.total_samples == w["total_samples"]
        assert g.weights == w["weights"]
        assert g.intercept == w["intercept"] and g.accuracy == w["accuracy"]

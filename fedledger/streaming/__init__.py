"""Structured Streaming jobs over the update topic, CSV drops and transfers."""
from fedledger.streaming.scoring import run_live_fraud_scores

__all__ = [
    "run_live_fraud_scores",
]

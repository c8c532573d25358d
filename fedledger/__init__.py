"""Federated fraud analytics on Spark.

Transfers are cleaned, encoded and cut into agency shards; every agency trains
an L2-regularised logistic regression; model-update messages are merged into
rounds by sample-weighted federated averaging; saved round histories are
reported.  Every step is a DataFrame transformation, so the same code runs on
a laptop and on a cluster.
"""

# Output folders are keyed by this version: bump it when the layout or the
# meaning of durable outputs (history tables, stream state) changes, so a new
# version never resumes from state an older one wrote.
__version__ = "0.2.0"

__all__ = ["schema", "session"]

"""Column names and schemas shared by the whole library."""

from pyspark.sql import types as T

# Model features, in the order local models store their weights.
FEATURES = (
    "transactionType",
    "amount",
    "oldBalInitiator",
    "newBalInitiator",
    "oldBalRecipient",
    "newBalRecipient",
)
LABEL = "isFraud"
MODEL_COLUMNS = FEATURES + (LABEL,)
INTERCEPT = "intercept"

# Fields of a model-update message, in message order.
UPDATE_FIELDS = ("node_id", "weights", "intercept", "num_samples", "accuracy")

# Fields of a saved round-history record.
HISTORY_FIELDS = ("round", "accuracy", "participating_nodes", "timestamp")

HISTORY_RECORD = T.StructType(
    [
        T.StructField("round", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("participating_nodes", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.LongType()),
    ]
)

UPDATE_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts_ms", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns a raw agency CSV file may declare, with the type each parses to.
CSV_COLUMNS = (
    ("step", "int"),
    ("transactionType", "string"),
    ("amount", "double"),
    ("initiator", "string"),
    ("oldBalInitiator", "double"),
    ("newBalInitiator", "double"),
    ("recipient", "string"),
    ("oldBalRecipient", "double"),
    ("newBalRecipient", "double"),
    ("isFraud", "int"),
    ("channel", "string"),
)

# Every column of a raw transfer, with its type.
TRANSFER_COLUMNS = (("txn_id", "long"), *CSV_COLUMNS, ("memo", "string"))

DEFAULT_TOPIC = "fraud-model-updates"
DEFAULT_SEED = 42
DEFAULT_SHARDS = 3
ROUND_SIZE = 2


def node_name(n) -> str:
    """Agency label for a 1-based node number."""
    return f"Agency_{n}"

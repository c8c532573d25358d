"""Column expressions: missing values, percentages, row hashes, update messages."""
from fedledger.functions.hashing import seeded_row_hash
from fedledger.functions.missing import complete_row, is_missing, valid_label

__all__ = [
    "complete_row",
    "is_missing",
    "seeded_row_hash",
    "valid_label",
]

"""Model-update messages: strict validation, decoding and encoding.

A message value is UTF-8 JSON ``{"node_id", "weights", "intercept",
"num_samples", "accuracy"}``.  Parsing goes through Spark's VARIANT type, which
keeps the JSON type of every field, so an integer literal, a decimal, a string
and a null stay distinguishable without a Python round trip.  JSON itself has
no NaN or Infinity, yet senders that serialise floats with Python's ``json``
emit those tokens; they are read as an overflowing number, so the value counts
as a number that is not finite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedledger.schema import UPDATE_FIELDS

N_WEIGHTS = 6

# Rejection reasons, in the order they are tested.
REASONS = (
    "null_value",
    "bad_json",
    "missing_field",
    "bad_type",
    "bad_length",
    "not_finite",
    "bad_samples",
)

# A NaN, Infinity or -Infinity token and what stands between it and the one
# before, strings as wholes, so that text inside strings is never touched.  The
# bound keeps the matcher's stack small; a message has far fewer parts.
_NON_FINITE_TOKEN = (
    r'\G(?<lead>(?:[^"NI-]++|"[^"\\]*+(?:\\.[^"\\]*+){0,1000}+"|-(?!Infinity)){0,1000}+)'
    r"(?:NaN|-?Infinity)"
)


def parse_message(value: Column) -> Column:
    """VARIANT of a UTF-8 JSON message, or null when it is not JSON."""
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    strict = F.try_parse_json(text)
    lenient = F.try_parse_json(
        F.regexp_replace(text, F.lit(_NON_FINITE_TOKEN), F.lit("${lead}1e999"))
    )
    return F.coalesce(strict, lenient)


def _is_number_type(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def _not_finite(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def with_update_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed fields and the first rejection reason of a message value.

    Adds ``reason`` (null for a valid message), ``node_id``, ``weights``
    (array<double>), ``intercept``, ``num_samples`` (bigint) and ``accuracy``;
    typed fields are only meaningful where ``reason`` is null.  The message is
    parsed once: each step maps the one-element result of the step before, and
    the last result is unnested into columns, through which no filter is pushed.
    """
    raw = F.col(value)
    is_object = F.when(F.is_valid_utf8(raw), raw.cast("string")).rlike(r"^\s*\{")

    def fields(v: Column) -> Column:
        parts = [F.variant_get(v, f"$.{n}", "variant").alias(n) for n in UPDATE_FIELDS]
        return F.struct((v.isNotNull() & is_object).alias("is_object"), *parts)

    def typed(f: Column) -> Column:
        present = [f[n].isNotNull() & ~F.is_variant_null(f[n]) for n in UPDATE_FIELDS]
        kinds = {n: F.schema_of_variant(f[n]) for n in UPDATE_FIELDS}
        types = {"weights": "array<double>", "intercept": "double", "accuracy": "double", "num_samples": "bigint", "node_id": "string"}
        return F.struct(
            f["is_object"].alias("is_object"),
            reduce(Column.__and__, present).alias("all_present"),
            # The merged element type is numeric only when every element is a number.
            kinds["weights"].rlike(r"^ARRAY<(BIGINT|DOUBLE|FLOAT|VOID|DECIMAL\(\d+,\d+\))>$").alias("numeric_weights"),
            (
                (kinds["node_id"] == "STRING") & _is_number_type(kinds["intercept"])
                & _is_number_type(kinds["accuracy"]) & (kinds["num_samples"] == "BIGINT")
            ).alias("well_typed"),
            F.size(F.try_variant_get(f["weights"], "$", "array<variant>")).alias("n_weights"),
            *[F.try_variant_get(f[n], "$", t).alias(n) for n, t in types.items()],
        )

    def checked(t: Column) -> Column:
        # A JSON null merges away in the element type, so nulls are counted separately.
        numeric = t["numeric_weights"] & (F.size(F.array_compact(t["weights"])) == t["n_weights"])
        # Spark orders NaN above +Infinity, so the array maximum catches both.
        not_finite = (
            (F.array_max(t["weights"]) >= F.lit(float("inf")))
            | (F.array_min(t["weights"]) == F.lit(float("-inf")))
            | _not_finite(t["intercept"])
            | _not_finite(t["accuracy"])
        )
        reason = (
            F.when(raw.isNull(), F.lit("null_value"))
            .when(~F.coalesce(t["is_object"], F.lit(False)), F.lit("bad_json"))
            .when(~t["all_present"], F.lit("missing_field"))
            .when(~(t["well_typed"] & numeric), F.lit("bad_type"))
            .when(t["n_weights"] != N_WEIGHTS, F.lit("bad_length"))
            .when(not_finite, F.lit("not_finite"))
            .when(t["num_samples"] <= 0, F.lit("bad_samples"))
        )
        return F.struct(reason.alias("reason"), *[t[n].alias(n) for n in ("node_id", "weights", "intercept", "num_samples", "accuracy")])

    message = F.array(parse_message(raw))
    for step in (fields, typed, checked):
        message = F.transform(message, step)
    return df.select(*df.columns, F.inline(message))


def encode_update(
    node_id="node_id",
    weights="weights",
    intercept="intercept",
    num_samples="num_samples",
    accuracy="accuracy",
) -> Column:
    """UTF-8 JSON bytes of an update; doubles are written so they read back
    bit for bit."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (node_id, weights, intercept, num_samples, accuracy)]
    body = F.struct(*[c.alias(n) for c, n in zip(cols, UPDATE_FIELDS)])
    return F.encode(F.to_json(body), "UTF-8")

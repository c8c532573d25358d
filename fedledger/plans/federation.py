"""The aggregation side: update messages into rounds and round histories.

Messages are validated once (``fedledger.sources.update_log``); invalid ones go
to a rejects table and never take a slot.  Per topic, valid messages in rising
offset order fill rounds of two, and each closed round is the sample-weighted
average of its two updates (FedAvg).  Durable outputs are a rejects table, an
append-only history table and one JSON history document per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedledger.functions.format import format_percent
from fedledger.functions.updates import encode_update
from fedledger.operators.positions import ordered_positions, prior_max
from fedledger.operators.rounds import HISTORY_COLUMNS, ROUND_COLUMNS, assign_rounds, merge_rounds
from fedledger.schema import FEATURES, ROUND_SIZE
from fedledger.session import broadcast_if_small, materialize, output_dir, path_exists, read_table
from fedledger.sources.update_log import DECODED, checked_updates, decode_updates, rejected_updates


def _log(spark, data_dir):
    return read_table(spark, data_dir, "update_log")


def _checked(spark, data_dir):
    """Every message of the folder's log validated once and materialised, so
    the ranking passes and the rejects read typed rows instead of parsing
    JSON again."""
    return materialize(checked_updates(_log(spark, data_dir)))


def valid_of(checked: DataFrame) -> DataFrame:
    """Valid typed updates of a validated log."""
    return checked.where(F.col("reason").isNull()).select(*DECODED)


def rejects_of(checked: DataFrame) -> DataFrame:
    """Invalid messages of a validated log with their first reason."""
    return checked.where(F.col("reason").isNotNull()).select("topic", "msg_offset", "msg_ts_ms", "reason")


def rounds_of(log: DataFrame, size: int = ROUND_SIZE) -> DataFrame:
    """All closed rounds of a log, with offsets and first message time."""
    return merge_rounds(assign_rounds(decode_updates(log), size=size))


def rounds_of_checked(checked: DataFrame, size: int = ROUND_SIZE) -> DataFrame:
    """All closed rounds of an already validated log."""
    return merge_rounds(assign_rounds(valid_of(checked), size=size))


def _rounds(spark, data_dir):
    return rounds_of_checked(_checked(spark, data_dir))


def history_shape(rounds: DataFrame) -> DataFrame:
    """The four history fields per topic and round."""
    return rounds.select(*HISTORY_COLUMNS)


def append_new_rounds(rounds: DataFrame, path: str) -> DataFrame:
    """Append rounds whose (topic, round) the history table at ``path`` lacks.

    Written rows are never rewritten; running twice on the same log adds
    nothing, and a longer log adds only the rounds its new messages closed.
    """
    spark = rounds.sparkSession
    fresh = rounds
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select("topic", "round")
        fresh = rounds.join(existing, ["topic", "round"], "left_anti")
    fresh.select(*ROUND_COLUMNS).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*ROUND_COLUMNS)


def run_decode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages as typed updates."""
    return decode_updates(_log(spark, data_dir))


def run_rejected_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages with their first reason, written to the rejects table."""
    path = output_dir(spark, data_dir, "rejected_updates")
    rejected_updates(_log(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def update_receipts(log: DataFrame) -> DataFrame:
    """Node and accuracy label of every valid message."""
    return receipts_of(decode_updates(log))


def receipts_of(valid: DataFrame) -> DataFrame:
    """Node and accuracy label of every valid typed update."""
    return valid.select(
        "topic", "msg_offset", "node_id", "accuracy", format_percent(F.col("accuracy")).alias("accuracy_pct")
    )


def run_update_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledge every valid update with its accuracy as a percentage."""
    return update_receipts(_log(spark, data_dir))


def run_encode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-serialise valid updates and write them to an offline topic folder."""
    encoded = decode_updates(_log(spark, data_dir)).select(
        "topic", "msg_offset", "msg_ts_ms", encode_update().alias("value")
    )
    path = output_dir(spark, data_dir, "encoded_topic")
    encoded.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("topic", "msg_offset", "value")


def scaled_updates(valid: DataFrame, n_weights: int = 6) -> DataFrame:
    """Each valid update's parameters multiplied by its sample count."""
    n = F.col("num_samples").cast("double")
    return valid.select(
        "topic",
        "msg_offset",
        F.array(*[F.col("weights")[j] * n for j in range(n_weights)]).alias("scaled_weights"),
        (F.col("intercept") * n).alias("scaled_intercept"),
        (F.col("accuracy") * n).alias("scaled_accuracy"),
        "num_samples",
    )


def run_scaled_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-message products of parameters and sample count."""
    return scaled_updates(decode_updates(_log(spark, data_dir)))


def run_count_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round and slot of every valid message; null round while pending."""
    assigned = assign_rounds(valid_of(_checked(spark, data_dir)))
    return assigned.select("topic", "msg_offset", "node_id", "slot", "round")


def run_pending_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid message still waiting for a partner, per topic."""
    assigned = assign_rounds(valid_of(_checked(spark, data_dir)))
    return assigned.where(F.col("round").isNull()).select("topic", "msg_offset", "msg_ts_ms", "node_id")


def run_federated_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rounds, quarantine invalid messages and append to the history."""
    checked = _checked(spark, data_dir)
    rejects_of(checked).write.mode("overwrite").parquet(output_dir(spark, data_dir, "rejected_updates"))
    rounds = materialize(rounds_of_checked(checked).select(*ROUND_COLUMNS))
    append_new_rounds(rounds, output_dir(spark, data_dir, "history"))
    return rounds


def run_append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The durable history table after appending the log's closed rounds."""
    rounds = _rounds(spark, data_dir).select(*ROUND_COLUMNS)
    return append_new_rounds(rounds, output_dir(spark, data_dir, "history"))


def run_replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the first offset, replacing any earlier one."""
    path = output_dir(spark, data_dir, "history")
    _rounds(spark, data_dir).select(*ROUND_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def run_round_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants of every round in arrival order, with their counts."""
    rounds = _rounds(spark, data_dir)
    return rounds.select(
        "topic",
        "round",
        "participating_nodes",
        F.size("participating_nodes").alias("participant_count"),
        F.size(F.array_distinct("participating_nodes")).alias("distinct_nodes"),
    )


def run_round_close_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing message time of every round; flags rounds closed by an older one."""
    rounds = _rounds(spark, data_dir)
    return rounds.select(
        "topic",
        "round",
        "open_offset",
        "close_offset",
        "timestamp",
        "first_ts",
        (F.col("timestamp") < F.col("first_ts")).alias("closed_by_older"),
    )


def round_intervals(rounds: DataFrame) -> DataFrame:
    """Time from the previous round's close, from round 2 on.

    An equi-join of each round with its predecessor, so a busy topic is spread
    over many tasks instead of one window partition.
    """
    prev = rounds.select("topic", (F.col("round") + 1).alias("round"), F.col("timestamp").alias("_prev_ts"))
    return rounds.join(prev, ["topic", "round"]).select(
        "topic", "round", (F.col("timestamp") - F.col("_prev_ts")).alias("interval_ms")
    )


def run_round_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds between consecutive round closes per topic."""
    return round_intervals(_rounds(spark, data_dir))


def federation_summary(checked: DataFrame) -> DataFrame:
    """One status line per topic of a validated log."""
    per_topic = checked.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("reason").isNull().cast("long")).alias("valid"),
        F.min("msg_ts_ms").alias("first_ts"),
        F.max("msg_ts_ms").alias("last_ts"),
    )
    # Only each topic's last closed round is merged: its number is the valid
    # count divided by the round size, so the other rounds never shuffle.
    assigned = assign_rounds(valid_of(checked))
    last = assigned.where(F.col("round") == F.floor(F.col("valid_in_group") / ROUND_SIZE))
    latest = merge_rounds(last).select(
        "topic", F.col("round").alias("latest_round"), F.col("accuracy").alias("latest_accuracy")
    )
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    return per_topic.join(latest, "topic", "left").select(
        "topic",
        F.col("messages").cast("long"),
        valid.alias("valid"),
        (F.col("messages") - valid).cast("long").alias("rejected"),
        F.floor(valid / ROUND_SIZE).cast("long").alias("rounds"),
        F.pmod(valid, F.lit(ROUND_SIZE)).cast("int").alias("pending"),
        F.col("latest_round").cast("long"),
        "latest_accuracy",
        F.col("first_ts").cast("long"),
        F.col("last_ts").cast("long"),
    )


def run_federation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, validity, rounds and latest accuracy per topic."""
    return federation_summary(_checked(spark, data_dir))


def run_round_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each round's averaged model, one row per parameter."""
    rounds = _rounds(spark, data_dir)
    names = F.array(*[F.lit(f) for f in FEATURES + ("intercept",)])
    return rounds.select(
        "topic", "round", F.posexplode(F.concat("weights", F.array("intercept"))).alias("position", "value")
    ).select(
        "topic",
        "round",
        F.col("position").cast("int"),
        F.element_at(names, F.col("position") + 1).alias("feature"),
        "value",
    )


def history_documents(rounds: DataFrame) -> DataFrame:
    """topic, rounds and content: each topic's history as one JSON array."""
    record = F.struct(
        F.col("round").alias("round"),
        F.col("accuracy"),
        F.col("participating_nodes"),
        F.col("timestamp"),
    )
    docs = rounds.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sort_array(F.collect_list(F.struct(F.col("round").alias("_k"), record.alias("_r")))).alias("_all"),
    )
    return docs.select("topic", F.col("rounds").cast("long"), F.to_json(F.col("_all._r")).alias("content"))


def run_history_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON history document per topic, each replaced as a whole.

    Documents are written with dynamic partition overwrite: each topic's
    folder is swapped in at commit, so a reader never sees half a document.
    """
    docs = history_documents(_rounds(spark, data_dir))
    path = output_dir(spark, data_dir, "history_json")
    (
        docs.select("topic", "content")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic")
        .text(path)
    )
    return docs


def rounds_by_day(rounds: DataFrame) -> DataFrame:
    """Rounds, samples and sample-weighted accuracy per topic and UTC day."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86_400_000)).cast("int"))
    agg = rounds.groupBy("topic", day.alias("day")).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("exact_samples").alias("samples"),
        F.sum(F.col("exact_samples").cast("double") * F.col("accuracy")).alias("_wa"),
    )
    return agg.select(
        "topic",
        "day",
        F.col("rounds").cast("long"),
        F.col("samples").try_cast("long").alias("samples"),  # null beyond 64 bits
        (F.col("_wa") / F.col("samples").cast("double")).alias("accuracy"),
    )


def run_rounds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rounds and accuracy per topic."""
    return rounds_by_day(_rounds(spark, data_dir))


def run_self_paired_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds whose two slots hold the same node_id."""
    rounds = _rounds(spark, data_dir)
    nodes = F.col("participating_nodes")
    return rounds.where(nodes[0] == nodes[1]).select("topic", "round", nodes[0].alias("node_id"))


def repeated_messages(log: DataFrame) -> DataFrame:
    """Values delivered at two or more offsets of one topic, compared byte
    for byte.

    Only a 96-bit fingerprint of every message is shuffled to find candidates.
    Few candidates are broadcast, so that full message bytes travel only for
    them; many are joined by a shuffle.  Messages are then grouped by their
    exact value: a fingerprint collision can never merge different ones.
    """
    present = log.where(F.col("value").isNotNull()).select(
        "topic",
        "msg_offset",
        "value",
        F.xxhash64("value").alias("_h1"),
        F.hash("value").alias("_h2"),
    )
    keys = ["topic", "_h1", "_h2"]
    candidates = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(*keys)
    repeated = present.join(broadcast_if_small(candidates), keys, "left_semi")
    groups = repeated.groupBy("topic", "value").agg(
        F.min("msg_offset").alias("first_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("msg_offset")).alias("offsets"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic", F.col("first_offset").cast("long"), F.col("copies").cast("long"), "offsets"
    )


def run_repeated_update_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-identical messages delivered more than once per topic."""
    return repeated_messages(_log(spark, data_dir))


def out_of_order(log: DataFrame) -> DataFrame:
    """Messages older than some earlier-offset message of their topic."""
    marked = prior_max(log.select("topic", "msg_offset", "msg_ts_ms"), "msg_offset", "msg_ts_ms", ["topic"])
    return marked.where(F.col("msg_ts_ms") < F.col("prior_max")).select(
        "topic", "msg_offset", "msg_ts_ms", (F.col("prior_max") - F.col("msg_ts_ms")).alias("behind_ms")
    )


def run_out_of_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose time runs behind an earlier offset."""
    return out_of_order(_log(spark, data_dir))


def node_participation(checked: DataFrame) -> DataFrame:
    """Updates, slots, pending, samples and weighted accuracy per topic and
    node of a validated log."""
    assigned = assign_rounds(valid_of(checked))
    n = F.col("num_samples")
    agg = assigned.groupBy("topic", "node_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.sum(F.col("round").isNotNull().cast("long")).alias("slots"),
        F.max(F.col("round").isNull().cast("int")).alias("pending"),
        F.sum(n.cast("decimal(20,0)")).alias("samples"),
        F.sum(n.cast("double") * F.col("accuracy")).alias("_wa"),
    )
    return agg.select(
        "topic",
        "node_id",
        F.col("updates").cast("long"),
        F.col("slots").cast("long"),
        F.col("pending").cast("int"),
        F.col("samples").try_cast("long").alias("samples"),  # null beyond 64 bits
        (F.col("_wa") / F.col("samples").cast("double")).alias("mean_accuracy"),
    )


def run_node_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participation of every node per topic."""
    return node_participation(_checked(spark, data_dir))


def accuracy_quantiles(rounds: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact round count and approximate median and 90th percentile per topic.

    ``percentile_approx`` keeps a bounded quantile summary per topic instead
    of sorting every round; its rank error is at most rounds / ``accuracy``.
    """
    agg = rounds.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.percentile_approx("accuracy", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("topic", F.col("rounds").cast("long"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def run_approx_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 of round accuracy per topic."""
    return accuracy_quantiles(_rounds(spark, data_dir))


def model_drift(rounds: DataFrame, n_weights: int = 6) -> DataFrame:
    """How far each round's averaged model moved from the previous round's.

    One row per topic and round from 2 on: weight_shift, the Euclidean
    distance between the two weight vectors; intercept_shift and
    accuracy_change, the differences of intercept and accuracy.  A
    federation whose shifts stop shrinking is not converging.  Rounds meet
    their predecessor by an equi-join on (topic, round - 1), so no topic is
    funnelled through one window partition.
    """
    prev = rounds.select(
        "topic",
        (F.col("round") + 1).alias("round"),
        F.col("weights").alias("_pw"),
        F.col("intercept").alias("_pb"),
        F.col("accuracy").alias("_pa"),
    )
    joined = rounds.join(prev, ["topic", "round"])
    squares = [(F.col("weights")[j] - F.col("_pw")[j]) * (F.col("weights")[j] - F.col("_pw")[j]) for j in range(n_weights)]
    total = squares[0]
    for sq in squares[1:]:
        total = total + sq
    return joined.select(
        "topic",
        "round",
        F.sqrt(total).alias("weight_shift"),
        (F.col("intercept") - F.col("_pb")).alias("intercept_shift"),
        (F.col("accuracy") - F.col("_pa")).alias("accuracy_change"),
    )


def run_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of the averaged model between consecutive rounds per topic."""
    return model_drift(_rounds(spark, data_dir))


def node_accuracy_trend(valid: DataFrame) -> DataFrame:
    """Each agency's reported accuracy against its own previous update.

    One row per valid message: topic, node_id, msg_offset, update_no (1 for
    the node's first update in the topic), accuracy, previous_accuracy (null
    for the first) and change.  Updates are numbered per (topic, node) by the
    bucketed ranking and meet their predecessor by an equi-join, so a node
    that sends a large share of the traffic is still spread over many tasks.
    """
    ranked = ordered_positions(valid, "msg_offset", group_cols=["topic", "node_id"], position_col="_k")
    prev = ranked.select(
        "topic", "node_id", (F.col("_k") + 1).alias("_k"), F.col("accuracy").alias("previous_accuracy")
    )
    return ranked.join(prev, ["topic", "node_id", "_k"], "left").select(
        "topic",
        "node_id",
        "msg_offset",
        (F.col("_k") + 1).alias("update_no"),
        "accuracy",
        "previous_accuracy",
        (F.col("accuracy") - F.col("previous_accuracy")).alias("change"),
    )


def run_node_accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported accuracy of every agency update next to its previous one."""
    return node_accuracy_trend(valid_of(_checked(spark, data_dir)))


# Reference SQL (DuckDB).  Validation is restated with DuckDB's JSON
# functions; DuckDB reads NaN and Infinity tokens as numbers, like Python.
VALID_UPDATES_CTE = """
WITH raw AS (
  SELECT topic, msg_offset, msg_ts_ms, value, try(decode(value)) AS txt FROM update_log),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN CAST(txt AS JSON) END AS j
  FROM raw),
typed AS (
  SELECT *,
    json_type(j, '$.node_id') AS t_node, json_type(j, '$.weights') AS t_w,
    json_type(j, '$.intercept') AS t_b, json_type(j, '$.num_samples') AS t_n,
    json_type(j, '$.accuracy') AS t_a, json_extract(j, '$.weights[*]') AS w_items
  FROM parsed),
checked AS (
  SELECT topic, msg_offset, msg_ts_ms, j, w_items,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN j IS NULL THEN 'bad_json'
      WHEN coalesce(t_node, 'NULL') = 'NULL' OR coalesce(t_w, 'NULL') = 'NULL'
        OR coalesce(t_b, 'NULL') = 'NULL' OR coalesce(t_n, 'NULL') = 'NULL'
        OR coalesce(t_a, 'NULL') = 'NULL' THEN 'missing_field'
      WHEN t_node <> 'VARCHAR' OR t_w <> 'ARRAY'
        OR NOT coalesce(list_bool_and(list_transform(w_items,
               lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))), true)
        OR t_b NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR t_a NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_n NOT IN ('BIGINT', 'UBIGINT')
        OR (t_n = 'UBIGINT' AND CAST(json_extract_string(j, '$.num_samples') AS HUGEINT) > 9223372036854775807)
        THEN 'bad_type'
      WHEN len(w_items) <> 6 THEN 'bad_length'
      WHEN NOT (isfinite(CAST(json_extract(j, '$.intercept') AS DOUBLE))
                AND isfinite(CAST(json_extract(j, '$.accuracy') AS DOUBLE))
                AND coalesce(list_bool_and(list_transform(w_items, lambda x: isfinite(CAST(x AS DOUBLE)))), true))
        THEN 'not_finite'
      WHEN CAST(json_extract(j, '$.num_samples') AS BIGINT) <= 0 THEN 'bad_samples'
    END AS reason
  FROM typed),
valid AS (
  SELECT topic, msg_offset, msg_ts_ms,
         json_extract_string(j, '$.node_id') AS node_id,
         list_transform(w_items, lambda x: CAST(x AS DOUBLE)) AS weights,
         CAST(json_extract(j, '$.intercept') AS DOUBLE) AS intercept,
         CAST(json_extract(j, '$.num_samples') AS BIGINT) AS num_samples,
         CAST(json_extract(j, '$.accuracy') AS DOUBLE) AS accuracy
  FROM checked WHERE reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY msg_offset) - 1 AS rk,
         count(*) OVER (PARTITION BY topic) AS nv
  FROM valid),
slotted AS (
  SELECT *, CAST(rk % 2 + 1 AS INTEGER) AS slot,
         CAST(CASE WHEN rk < (nv // 2) * 2 THEN rk // 2 + 1 END AS BIGINT) AS round
  FROM ranked),
rounds AS (
  SELECT topic, round,
    sum(CAST(num_samples AS DOUBLE) * accuracy) / CAST(sum(num_samples) AS DOUBLE) AS accuracy,
    list(node_id ORDER BY msg_offset) AS participating_nodes,
    arg_max(msg_ts_ms, msg_offset) AS timestamp,
    arg_min(msg_ts_ms, msg_offset) AS first_ts,
    min(msg_offset) AS open_offset, max(msg_offset) AS close_offset,
    CAST(sum(num_samples) AS BIGINT) AS total_samples,
    [sum(CAST(num_samples AS DOUBLE) * weights[1]) / CAST(sum(num_samples) AS DOUBLE),
     sum(CAST(num_samples AS DOUBLE) * weights[2]) / CAST(sum(num_samples) AS DOUBLE),
     sum(CAST(num_samples AS DOUBLE) * weights[3]) / CAST(sum(num_samples) AS DOUBLE),
     sum(CAST(num_samples AS DOUBLE) * weights[4]) / CAST(sum(num_samples) AS DOUBLE),
     sum(CAST(num_samples AS DOUBLE) * weights[5]) / CAST(sum(num_samples) AS DOUBLE),
     sum(CAST(num_samples AS DOUBLE) * weights[6]) / CAST(sum(num_samples) AS DOUBLE)] AS weights,
    sum(CAST(num_samples AS DOUBLE) * intercept) / CAST(sum(num_samples) AS DOUBLE) AS intercept
  FROM slotted WHERE round IS NOT NULL GROUP BY topic, round)
"""

DECODE_UPDATES_SQL = VALID_UPDATES_CTE + """
SELECT topic, msg_offset, msg_ts_ms, node_id, weights, intercept, num_samples, accuracy FROM valid
"""

REJECTED_UPDATES_SQL = VALID_UPDATES_CTE + """
SELECT topic, msg_offset, msg_ts_ms, reason FROM checked WHERE reason IS NOT NULL
"""

UPDATE_RECEIPTS_SQL = VALID_UPDATES_CTE + """
SELECT topic, msg_offset, node_id, accuracy, printf('%.2f', accuracy * 100) || '%' AS accuracy_pct FROM valid
"""

SCALED_UPDATES_SQL = VALID_UPDATES_CTE + """
SELECT topic, msg_offset,
       list_transform(weights, lambda w: w * CAST(num_samples AS DOUBLE)) AS scaled_weights,
       intercept * CAST(num_samples AS DOUBLE) AS scaled_intercept,
       accuracy * CAST(num_samples AS DOUBLE) AS scaled_accuracy, num_samples
FROM valid
"""

COUNT_ROUNDS_SQL = VALID_UPDATES_CTE + """
SELECT topic, msg_offset, node_id, slot, round FROM slotted
"""

PENDING_UPDATES_SQL = VALID_UPDATES_CTE + """
SELECT topic, msg_offset, msg_ts_ms, node_id FROM slotted WHERE round IS NULL
"""

FEDERATED_ROUNDS_SQL = VALID_UPDATES_CTE + """
SELECT topic, round, accuracy, participating_nodes, timestamp, total_samples, weights, intercept FROM rounds
"""

APPEND_HISTORY_SQL = FEDERATED_ROUNDS_SQL

REPLAY_HISTORY_SQL = VALID_UPDATES_CTE + """
SELECT topic, round, accuracy, participating_nodes, timestamp FROM rounds
"""

ROUND_PARTICIPANTS_SQL = VALID_UPDATES_CTE + """
SELECT topic, round, participating_nodes, CAST(len(participating_nodes) AS INTEGER) AS participant_count,
       CAST(len(list_distinct(participating_nodes)) AS INTEGER) AS distinct_nodes
FROM rounds
"""

ROUND_CLOSE_TIME_SQL = VALID_UPDATES_CTE + """
SELECT topic, round, open_offset, close_offset, timestamp, first_ts, timestamp < first_ts AS closed_by_older
FROM rounds
"""

ROUND_INTERVALS_SQL = VALID_UPDATES_CTE + """
SELECT a.topic, a.round, a.timestamp - b.timestamp AS interval_ms
FROM rounds a JOIN rounds b ON a.topic = b.topic AND a.round = b.round + 1
"""

FEDERATION_SUMMARY_SQL = VALID_UPDATES_CTE + """
, per_topic AS (
  SELECT topic, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid,
         min(msg_ts_ms) AS first_ts, max(msg_ts_ms) AS last_ts
  FROM checked GROUP BY topic),
latest AS (SELECT topic, max(round) AS latest_round, arg_max(accuracy, round) AS latest_accuracy
           FROM rounds GROUP BY topic)
SELECT p.topic, CAST(messages AS BIGINT) AS messages, CAST(valid AS BIGINT) AS valid,
       CAST(messages - valid AS BIGINT) AS rejected, CAST(valid // 2 AS BIGINT) AS rounds,
       CAST(valid % 2 AS INTEGER) AS pending, CAST(latest_round AS BIGINT) AS latest_round,
       latest_accuracy, first_ts, last_ts
FROM per_topic p LEFT JOIN latest l USING (topic)
"""

ROUND_MODEL_FEATURES_SQL = VALID_UPDATES_CTE + """
, params AS (
  SELECT topic, round, unnest(list_concat(weights, [intercept])) AS value,
         unnest(range(0, 7)) AS position
  FROM rounds)
SELECT topic, round, CAST(position AS INTEGER) AS position,
       ['transactionType', 'amount', 'oldBalInitiator', 'newBalInitiator', 'oldBalRecipient',
        'newBalRecipient', 'intercept'][position + 1] AS feature,
       value
FROM params
"""

ROUNDS_BY_DAY_SQL = VALID_UPDATES_CTE + """
SELECT topic, DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS rounds, CAST(sum(total_samples) AS BIGINT) AS samples,
       sum(CAST(total_samples AS DOUBLE) * accuracy) / CAST(sum(total_samples) AS DOUBLE) AS accuracy
FROM rounds GROUP BY topic, day
"""

SELF_PAIRED_ROUNDS_SQL = VALID_UPDATES_CTE + """
SELECT topic, round, participating_nodes[1] AS node_id FROM rounds
WHERE participating_nodes[1] = participating_nodes[2]
"""

REPEATED_UPDATE_MESSAGES_SQL = """
SELECT topic, min(msg_offset) AS first_offset, CAST(count(*) AS BIGINT) AS copies,
       list(msg_offset ORDER BY msg_offset) AS offsets
FROM update_log WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""

OUT_OF_ORDER_UPDATES_SQL = """
WITH m AS (
  SELECT topic, msg_offset, msg_ts_ms,
         max(msg_ts_ms) OVER (PARTITION BY topic ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM update_log)
SELECT topic, msg_offset, msg_ts_ms, prior_max - msg_ts_ms AS behind_ms FROM m WHERE msg_ts_ms < prior_max
"""

NODE_PARTICIPATION_SQL = VALID_UPDATES_CTE + """
SELECT topic, node_id, CAST(count(*) AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE round IS NOT NULL) AS BIGINT) AS slots,
       CAST(max(CASE WHEN round IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS pending,
       CAST(sum(num_samples) AS BIGINT) AS samples,
       sum(CAST(num_samples AS DOUBLE) * accuracy) / CAST(sum(num_samples) AS DOUBLE) AS mean_accuracy
FROM slotted GROUP BY topic, node_id
"""

MODEL_DRIFT_SQL = VALID_UPDATES_CTE + """
SELECT a.topic, a.round,
       sqrt(list_sum(list_transform(range(1, 7), lambda j: (a.weights[j] - b.weights[j]) * (a.weights[j] - b.weights[j]))))
         AS weight_shift,
       a.intercept - b.intercept AS intercept_shift,
       a.accuracy - b.accuracy AS accuracy_change
FROM rounds a JOIN rounds b ON a.topic = b.topic AND a.round = b.round + 1
"""

NODE_ACCURACY_TREND_SQL = VALID_UPDATES_CTE + """
SELECT topic, node_id, msg_offset,
       row_number() OVER (PARTITION BY topic, node_id ORDER BY msg_offset) AS update_no,
       accuracy,
       lag(accuracy) OVER (PARTITION BY topic, node_id ORDER BY msg_offset) AS previous_accuracy,
       accuracy - lag(accuracy) OVER (PARTITION BY topic, node_id ORDER BY msg_offset) AS change
FROM valid
"""

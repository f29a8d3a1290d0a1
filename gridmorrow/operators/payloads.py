"""Validate JSON responses from the live weather service and flatten them into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.numbers import finite_or_null, holds
from gridmorrow.protocol import WEATHER_VARIABLES
from gridmorrow.session import estimate_num_partitions

SNAPSHOT_ROW_KEY = ["series_id", "issued_at", "point", "ts_utc"]
REQUEST_KEY = ["series_id", "issued_at", "points"]
# One megabyte of compressed responses holds about 400,000 hourly rows, enough for one task to sort.
RESPONSE_EXPANSION_FACTOR = 16

_VALUE_ARRAYS = ", ".join(f"{name}: array<double>" for name in WEATHER_VARIABLES)
# Parse times as variants, because a string type would accept any JSON value.
ITEM_SCHEMA = f"struct<hourly: struct<time: array<variant>, {_VALUE_ARRAYS}>>"
ENVELOPE_SCHEMA = f"one {ITEM_SCHEMA}, many array<{ITEM_SCHEMA}>, corrupt string"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The service's timestamp format for a whole UTC hour.
HOUR_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:00\z"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``items`` and add a rejection ``reason`` for invalid payloads.

    The body is wrapped in an envelope object before parsing. This handles both a single object
    and an array in one pass, and any type mismatch marks the whole envelope as corrupt, whereas
    ``from_json`` on the unwrapped body would silently return a partial result.
    """
    prefix = F.when(F.col("body").rlike(r"^\s*\{"), '{"one":').otherwise('{"many":')
    envelope_json = F.when(
        _is_single_json_value("body"), F.concat(prefix, "body", F.lit("}"))
    )
    envelope = F.col("envelope")
    items = F.when(envelope["one"].isNotNull(), F.array(envelope["one"])).otherwise(
        envelope["many"]
    )
    return (
        payloads.withColumn(
            "envelope", F.from_json(envelope_json, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)
        )
        .withColumn("items", F.when(envelope["corrupt"].isNull(), items))
        .select(
            "payload_id", *REQUEST_KEY, "items", _rejection_reason().alias("reason")
        )
    )


def _is_single_json_value(body_col: str) -> Column:
    """Check for a single JSON value with no trailing content, which Spark's parsers do not validate.

    The second element of ``[body, sentinel]`` equals the sentinel only in that case. The sentinel
    is the body's hash, so the body itself cannot contain it.
    """
    sentinel = F.sha2(body_col, 256)
    return (
        F.get_json_object(F.format_string('[%s,"%s"]', body_col, sentinel), "$[1]")
        == sentinel
    )


def _rejection_reason() -> Column:
    def is_non_string(time: Column) -> Column:
        return ~F.schema_of_variant(time).isin("STRING", "VOID")

    def is_well_typed(item: Column) -> Column:
        return item.isNotNull() & ~holds(
            F.exists(item["hourly"]["time"], is_non_string)
        )

    def is_valid_time(time: Column) -> Column:
        text = time.cast("string")
        return text.rlike(HOUR_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()

    def has_invalid_time(item: Column) -> Column:
        return ~holds(F.forall(item["hourly"]["time"], is_valid_time))

    def has_length_mismatch(item: Column) -> Column:
        lengths = [
            F.array_size(item["hourly"][name]) for name in ("time", *WEATHER_VARIABLES)
        ]
        return F.least(*lengths) != F.greatest(*lengths)

    return (
        F.when(F.col("body").isNull(), "no_body")
        .when(~holds(F.forall("items", is_well_typed)), "unreadable")
        .when(F.array_size("items") != F.array_size("points"), "count_mismatch")
        .when(F.exists("items", has_invalid_time), "bad_time")
        .when(F.exists("items", has_length_mismatch), "ragged")
    )


def extract_snapshot_rows(parsed: DataFrame) -> DataFrame:
    """Flatten accepted payloads into one row per snapshot, point and hour.

    Hours are deduplicated by keeping the latest attempt, then the last occurrence within it. Rows are
    repartitioned by point before the hours are exploded, and the partition count scales with input size.
    """
    accepted = F.when(F.col("reason").isNull(), F.col("items.hourly"))
    hourly = F.col("hourly")
    hour_index = F.col("hour_no")
    values = [
        finite_or_null(F.get(hourly[name], hour_index)).alias(name)
        for name in WEATHER_VARIABLES
    ]
    request_cols = ["payload_id", "series_id", "issued_at"]
    return (
        parsed.select(
            *request_cols, "points", F.posexplode(accepted).alias("item_no", "hourly")
        )
        .select(
            *request_cols,
            "item_no",
            F.get("points", "item_no").alias("point"),
            "hourly",
        )
        .repartition(
            estimate_num_partitions(parsed, RESPONSE_EXPANSION_FACTOR),
            "series_id",
            "issued_at",
            "point",
        )
        .select("*", F.posexplode(hourly["time"]).alias("hour_no", "time"))
        .withColumns(
            {
                "ts_utc": clock.parse_utc_timestamp(F.col("time").cast("string")),
                "row": F.struct("payload_id", "item_no", "hour_no", *values),
            }
        )
        .groupBy(*SNAPSHOT_ROW_KEY)
        .agg(F.max("row").alias("row"))
        .select(
            *SNAPSHOT_ROW_KEY,
            *(f"row.{name}" for name in WEATHER_VARIABLES),
            "row.payload_id",
        )
    )


def rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return rejected payloads, flagged as ``recovered`` if another attempt at the request was accepted."""
    payload_status = parsed.groupBy("payload_id", *REQUEST_KEY).agg(
        F.max("reason").alias("reason")
    )
    request_status = payload_status.groupBy(*REQUEST_KEY).agg(
        F.bool_or(F.col("reason").isNull()).alias("recovered")
    )
    return (
        payload_status.filter(F.col("reason").isNotNull())
        .join(request_status, REQUEST_KEY)
        .select(
            "payload_id",
            "series_id",
            "issued_at",
            F.array_size("points").alias("n_points"),
            "reason",
            "recovered",
        )
    )

"""API responses: validation, reasons for rejection and records parsed from bodies.

A response can be landed when its HTTP status is 200 and its body is a JSON
array of one or more objects.  Bodies are parsed once, on the executors, with
``from_json`` into an array of string maps, so every text value stays as it was
sent; numbers sent without quotes are written in Spark's own way (1.50 as 1.5).
Repeated deliveries of one fetch are landed once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.operators.grouping import distinct_rows, stage

# Record keys the values API sends, in the order it sends them.
EXPECTED_KEYS = ["NC", "NN", "MC", "MN", "V", "D1C", "D1N", "D2C", "D2N", "D3C", "D3N", "D4C", "D4N"]

# Reasons a response cannot be landed, in the order they are tested.
REJECTION_REASONS = ["timeout", "http_error", "empty_body", "malformed_json", "not_array",
                     "empty_array", "not_objects"]

RECORDS_SCHEMA = "array<map<string,string>>"


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per fetch_id; repeated deliveries of a fetch are identical copies.

    Bodies can be megabytes each, so the full table is never shuffled: a pass
    over the fetch_id column alone finds the fetches delivered more than
    once, responses of all other fetches pass through untouched, and only
    the repeated ones are deduplicated by a shuffle (see ``distinct_rows``).
    """
    return distinct_rows(responses, ["fetch_id"])


def _closed(body: Column, fields: str) -> Column:
    """A body parsed as the first field of an object that ends after it.

    The parser stops at the end of the first value, so text after an array
    would go unnoticed.  Here it keeps the field ``end`` from being read.
    """
    return F.from_json(F.concat(F.lit('{"r":'), body, F.lit(',"end":"1"}')), f"{fields}end string")


def _one_value(body: Column) -> Column:
    """Whether a body holds a single JSON value: with one more element after it, it makes a list of two."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2, F.lit(False))


def _rejection_reason(parsed: Column) -> Column:
    status = F.col("http_status")
    body = F.col("body")
    valid_records = parsed.isNotNull() & (F.size(parsed) > 0) & ~F.exists(parsed, lambda m: m.isNull())
    length = F.json_array_length(body)
    return (
        F.when(status.isNull(), F.lit("timeout"))
        .when(status != 200, F.lit("http_error"))
        .when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty_body"))
        .when(valid_records, F.lit(None).cast("string"))
        .when(_closed(body, "")["end"].isNull() | ~_one_value(body), F.lit("malformed_json"))
        .when(F.try_parse_json(body).isNull() & (F.trim(body) != "null"), F.lit("malformed_json"))
        .when(length.isNull(), F.lit("not_array"))
        .when(length == 0, F.lit("empty_array"))
        .otherwise(F.lit("not_objects"))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Each distinct fetch with its parsed records and the reason it cannot be landed.

    Columns: the response columns, ``records`` (array of string maps, NULL
    unless the body parsed) and ``reason`` (NULL for a response that can be
    landed, else the first failing rule of REJECTION_REASONS).
    """
    parsed = F.when(F.col("http_status") == 200, _closed(F.col("body"), f"r {RECORDS_SCHEMA}, "))
    return (
        unique_responses(responses)
        .withColumn("__parsed", parsed)
        .withColumn("records", F.when(F.col("__parsed.end").isNotNull() & _one_value(F.col("body")), F.col("__parsed.r")))
        .drop("__parsed")
        .withColumn("reason", _rejection_reason(F.col("records")))
    )


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Classified responses without their bodies, kept (memory and disk) so every body is parsed once.

    Release with ``unpersist()`` after the outputs built from it are written.
    """
    return classify_responses(responses).drop("body").persist(StorageLevel.MEMORY_AND_DISK)


def rejected_of(classified: DataFrame) -> DataFrame:
    """Classified responses that cannot be landed, with the first reason."""
    return classified.filter(F.col("reason").isNotNull()).select("fetch_id", "table_code", "http_status", "reason")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be landed, one per fetch_id, with the first reason."""
    return rejected_of(classify_responses(responses))


def records_of(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per object of every valid classified response: fetch_id, table_code, row_no, record map."""
    keep = ["fetch_id", "table_code"] + (extra or [])
    return (
        classified.filter(F.col("reason").isNull())
        .select(*keep, F.posexplode("records").alias("row_no", "record"))
    )


def record_maps(responses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per object of every valid response: fetch_id, table_code, row_no, record map."""
    return records_of(classify_responses(responses), extra)


def discover_keys(records: DataFrame) -> list[str]:
    """Every key found in any record: the API's keys in their usual order, then others by name.

    The result is the small set of distinct key names, which is all that
    reaches the Spark driver.
    """
    found = {r[0] for r in records.select(F.explode(F.map_keys("record")).alias("k")).distinct().collect()}
    return [k for k in EXPECTED_KEYS if k in found] + sorted(found - set(EXPECTED_KEYS))


def flatten_records(records: DataFrame, keys: list[str], leading: list[str]) -> DataFrame:
    """Turn record maps into one string column per key, NULL where a record lacks it."""
    return records.select(*leading, *[F.col("record").getItem(k).alias(k) for k in keys])


def parse_payload_records(responses: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Flat all-string rows of every valid response body, header objects included.

    Columns: fetch_id, row_no, then one column per key.  When ``keys`` is not
    given they are discovered from the bodies (see ``bronze_records``).
    """
    rows, _ = bronze_records(responses, keys, stage(classify_responses(responses).drop("body")))
    return rows.drop("table_code")


def bronze_records(responses: DataFrame, keys: list[str] | None = None,
                   classified: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Bronze rows: fetch_id, table_code, row_no and every record key, values as sent.

    Pass ``classified`` (from ``parsed_responses``, already kept) to reuse a
    classification made once for several outputs.  Otherwise returns the rows
    and, when keys had to be discovered, the parsed records kept (memory and
    disk) between the discovery pass and the rows; callers release it with
    ``unpersist()`` once the rows are written.
    """
    records = records_of(classified if classified is not None else classify_responses(responses))
    kept = None
    if keys is None and classified is not None:
        keys = discover_keys(records)
    elif keys is None:
        kept = records = records.persist(StorageLevel.MEMORY_AND_DISK)
        keys = discover_keys(records)
    rows = flatten_records(records, keys, ["fetch_id", "table_code", F.col("row_no").cast("int").alias("row_no")])
    return rows, kept

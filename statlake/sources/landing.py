"""Landing API responses as Bronze, with a quarantine of the responses that cannot be landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.grouping import stage
from statlake.session import new_run_dir
from statlake.sources.http import ATTEMPTS, DEFAULT_TIMEOUT, PAUSE_SECONDS, Answer, fetch_urls, http_answer
from statlake.sources.payloads import (
    bronze_records,
    parse_payload_records,
    parsed_responses,
    rejected_of,
    rejected_responses,
)
from statlake.sources.tables import read_input, read_table, write_table


def land_responses(responses: DataFrame, bronze_path: str, rejected_path: str) -> DataFrame:
    """Replace Bronze with every valid response's records and quarantine the rest; returns Bronze."""
    classified = parsed_responses(responses)
    write_table(rejected_of(classified), rejected_path, "replace")
    rows, _ = bronze_records(responses, classified=classified)
    write_table(rows, bronze_path, "replace")
    classified.unpersist()
    return read_table(responses.sparkSession, bronze_path)


def land_from_api(urls: DataFrame, bronze_path: str, rejected_path: str, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Fetch every (table_code, url) row once and land the responses; returns Bronze."""
    return land_responses(stage(fetch_urls(urls, timeout)), bronze_path, rejected_path)


def fetch_to_bronze(requests: DataFrame, bronze_path: str, rejected_path: str, answer: Answer = http_answer,
                    timeout: float = DEFAULT_TIMEOUT, attempts: int = ATTEMPTS, pause: float = PAUSE_SECONDS) -> DataFrame:
    """Request every (fetch_id, table_code, url) row and land the answers in Bronze, in one run.

    Answers that cannot be landed go to the quarantine with their reason.
    Returns one row per request: fetch_id, table_code, url, attempts, outcome
    ('landed' or that reason) and bronze_rows.  ``answer`` can replace the API (see
    ``http.fetch_urls``).
    """
    responses = stage(fetch_urls(requests, timeout, answer=answer, attempts=attempts, pause=pause))
    landed = land_responses(responses, bronze_path, rejected_path).groupBy("fetch_id").agg(F.count("*").alias("bronze_rows"))
    rejected = read_table(requests.sparkSession, rejected_path).select("fetch_id", "reason")
    return (responses.select("fetch_id", "table_code", "url", "attempts")
            .join(rejected, "fetch_id", "left").join(landed, "fetch_id", "left")
            .select("fetch_id", "table_code", "url", "attempts", F.coalesce("reason", F.lit("landed")).alias("outcome"),
                    F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows")))


def archived_responses(spark: SparkSession, archive: str) -> DataFrame:
    """Responses stored as one text file each, in folders ``table_code=<code>/fetch_id=<id>`` below ``archive``.

    Every stored body counts as answered with status 200.
    """
    return (spark.read.schema("body string, table_code string, fetch_id long").option("wholetext", True).format("text")
            .load(archive).withColumn("http_status", F.lit(200)))


def land_archive(spark: SparkSession, archive: str, bronze_path: str, rejected_path: str) -> DataFrame:
    """Rebuild Bronze from an archive of response files alone; returns Bronze.

    The record fields are those found in the files.  Files that do not hold a
    complete array of objects go to the quarantine with the reason.
    """
    return land_responses(archived_responses(spark, archive), bronze_path, rejected_path)


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze landed from the stored API responses into a fresh folder."""
    root = new_run_dir(spark, "bronze_ingest")
    return land_responses(read_input(spark, data_dir, "api_responses"), f"{root}/bronze", f"{root}/rejected")


def payload_records_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat string rows of every valid response body."""
    return parse_payload_records(read_input(spark, data_dir, "api_responses"))


def payload_validation_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that cannot be landed, written to a quarantine table and read back."""
    path = new_run_dir(spark, "payload_quarantine") + "/rejected"
    write_table(rejected_responses(read_input(spark, data_dir, "api_responses")), path, "replace")
    return read_table(spark, path)

"""Service-desk queries over ``incidents``, ``callbacks`` and ``replies``.

Each query is ``f(spark, tables_dir) -> DataFrame``.  The two intake jobs
also publish their tables (quarantine, payloads, outcomes, placeholders)
below the shared work area, overwriting the previous run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import service_desk as sd
from pagewright.sources.tables import load_saved, read_table, save_table, work_location


def _out(spark: SparkSession, job: str, tables_dir: str) -> str:
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    return work_location(spark, job, key)


def _incidents(spark, tables_dir):
    return read_table(spark, tables_dir, "incidents")


def _callbacks(spark, tables_dir):
    return read_table(spark, tables_dir, "callbacks")


def _replies(spark, tables_dir):
    return read_table(spark, tables_dir, "replies")


def dedupe_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First received copy of each incident request."""
    return sd.first_received(_incidents(spark, tables_dir)).select(*sd.INCIDENT_COLUMNS)


def validate_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of every incident row, repeats included."""
    return sd.validate_incidents(_incidents(spark, tables_dir)).select(
        "request_id", "received_at", "errors", "valid")


def prepare_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting payload of every valid incident row."""
    return sd.prepare_incidents(sd.validate_incidents(_incidents(spark, tables_dir)))


def prepare_callbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned number, skill and payload of every callback row."""
    return sd.prepare_callbacks(_callbacks(spark, tables_dir))


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success or error record of every logged reply."""
    return sd.classify_replies(_replies(spark, tables_dir)).drop("status_code", "received_at")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sd.known_requests(_incidents(spark, tables_dir).select("request_id"),
                             _callbacks(spark, tables_dir).select("request_id"))


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each request from its last reply attempt."""
    return sd.request_outcomes(_requests(spark, tables_dir),
                               sd.classify_replies(_replies(spark, tables_dir)))


def unmatched_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies of no known request of their kind."""
    return sd.unmatched_replies(_replies(spark, tables_dir), _requests(spark, tables_dir))


def run_incident_intake(spark: SparkSession, incidents: DataFrame, replies: DataFrame,
                        out_dir: str) -> DataFrame:
    """Whole incident intake: each request once, validated; invalid ones to
    ``incident_quarantine``, payloads of valid ones to ``incident_payloads``,
    replies to posted requests classified into ``incident_outcomes``.
    The intake table is written first and the others read it."""
    save_table(sd.intake_incidents(incidents), out_dir, "incident_intake")
    intake = load_saved(spark, out_dir, "incident_intake")
    save_table(intake.where(~F.col("valid")).select("request_id", "received_at", "errors"),
               out_dir, "incident_quarantine")
    posted = intake.where("valid").select("request_id", "received_at", "payload")
    save_table(posted, out_dir, "incident_payloads")
    incident_replies = replies.where(F.col("kind") == "incident")
    save_table(sd.request_outcomes(posted.select("request_id", F.lit("incident").alias("kind")),
                                   sd.classify_replies(incident_replies)),
               out_dir, "incident_outcomes")
    return intake


def incident_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident intake over the ``incidents`` table."""
    return run_incident_intake(spark, _incidents(spark, tables_dir), _replies(spark, tables_dir),
                               _out(spark, "incident_intake_job", tables_dir))


def run_callback_intake(spark: SparkSession, callbacks: DataFrame, out_dir: str) -> DataFrame:
    """Whole callback intake: each request once, cleaned and defaulted, to
    ``callback_payloads``; those posted with the placeholder number to
    ``callback_placeholders``."""
    save_table(sd.prepare_callbacks(sd.one_per_request(callbacks)), out_dir, "callback_payloads")
    payloads = load_saved(spark, out_dir, "callback_payloads")
    save_table(payloads.where(~F.col("phone_valid")).select("request_id", "phone_number"),
               out_dir, "callback_placeholders")
    return payloads


def callback_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callback intake over the ``callbacks`` table."""
    return run_callback_intake(spark, _callbacks(spark, tables_dir),
                               _out(spark, "callback_intake_job", tables_dir))


def intake_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident deliveries per delay band, for sizing late-arrival handling."""
    return sd.intake_delays(_incidents(spark, tables_dir))


def requests_to_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests that have no success yet, for the next posting run."""
    return sd.requests_to_post(
        sd.intake_incidents(_incidents(spark, tables_dir)),
        sd.prepare_callbacks(sd.one_per_request(_callbacks(spark, tables_dir))),
        sd.classify_replies(_replies(spark, tables_dir)))


def posting_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests arrived, posted and waiting per day, to see outages."""
    incidents = sd.intake_incidents(_incidents(spark, tables_dir)).where("valid")
    callbacks = sd.one_per_request(_callbacks(spark, tables_dir))
    return sd.posting_backlog(incidents.withColumnRenamed("received_at", "arrived"),
                              callbacks.withColumnRenamed("requested_at", "arrived"),
                              sd.classify_replies(_replies(spark, tables_dir)))

"""Service-desk requests: deduplicate, validate, build payloads, classify replies.

Incident and callback requests arrive from chat and phone front ends, are
posted to the service desk, and every reply is logged.  These operators turn
those three tables into clean requests, posting payloads and per-request
outcomes with native expressions: enumerations are ``isin`` sets, payloads
are ``to_json`` of a struct (which leaves null members out), and replies are
parsed once into a variant.

Every "one row per request" result is an aggregate (``min_by`` / ``max_by``)
rather than a window, so repeated deliveries of one hot request are combined
map-side and never gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.phone import clean_phone, phone_valid

INCIDENT_COLUMNS = [
    "request_id", "submitted_at", "received_at", "email", "incident_type", "subject", "symptom",
    "urgency", "impact", "category", "service", "source",
]

# Fields an incident must carry.
REQUIRED_FIELDS = ["email", "incident_type", "symptom", "impact", "category", "service"]

# Allowed values of the enumerated incident fields; the dashes are U+2013.
ALLOWED_VALUES = {
    "urgency": ["Low", "Medium", "High"],
    "impact": ["Low", "Medium", "High", "Critical"],
    "category": ["Writer Pro", "Sheet Studio", "Mail Desk", "Slide Maker"],
    "service": ["Software", "Hardware", "Network", "Support"],
    "source": ["Chat", "Phone", "Self Service", "Email"],
    "incident_type": [
        "Laptop Issues", "Desktop Issues", "Printer – Paper Jam", "Printer – Offline",
        "Password Reset", "Account Locked", "VPN Access", "Email Delivery", "Software Install",
        "Monitor – No Signal", "Network Slow", "Phone Setup", "Access Request",
    ],
}

# Order in which problems are reported.
FIELD_ORDER = ["email", "incident_type", "symptom", "urgency", "impact", "category", "service",
               "source"]

# Defaults applied when building an incident payload.
DEFAULT_URGENCY = "Medium"
DEFAULT_SOURCE = "Chat"

# Routing skill of a callback that names none.
DEFAULT_SKILL = 4354630


def first_received(incidents: DataFrame, key: str = "request_id",
                   order: str = "received_at") -> DataFrame:
    """One copy per request: the one received first (copies with the same
    key and time are identical, so any of them will do)."""
    others = [c for c in incidents.columns if c != key]
    picked = incidents.groupBy(key).agg(
        F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return picked.select(key, *[F.col("_first")[c].alias(c) for c in others])


def incident_errors(rules: dict[str, list[str]] | None = None,
                    required: list[str] | None = None) -> Column:
    """Array of ``missing:FIELD`` / ``invalid:FIELD`` in field order; values
    must match exactly (case and spaces count); empty strings are present."""
    rules = ALLOWED_VALUES if rules is None else rules
    required = REQUIRED_FIELDS if required is None else required
    checks = []
    for field in FIELD_ORDER:
        c = F.col(field)
        problem = None
        if field in required:
            problem = F.when(c.isNull(), F.lit(f"missing:{field}"))
        if field in rules:
            bad = c.isNotNull() & ~c.isin(*rules[field])
            problem = (problem.when(bad, F.lit(f"invalid:{field}")) if problem is not None
                       else F.when(bad, F.lit(f"invalid:{field}")))
        if problem is not None:
            checks.append(problem)
    return F.array_compact(F.array(*checks))


def validate_incidents(incidents: DataFrame) -> DataFrame:
    """Adds ``errors`` and ``valid`` to each row."""
    errors = incident_errors()
    return incidents.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def incident_payload() -> Column:
    """JSON payload of a valid incident: defaults applied; the subject only
    when it is neither null nor empty.  ``to_json`` drops null members."""
    return F.to_json(F.struct(
        F.col("email"), F.col("incident_type"), F.col("symptom"),
        F.coalesce(F.col("urgency"), F.lit(DEFAULT_URGENCY)).alias("urgency"),
        F.col("impact"), F.col("category"), F.col("service"),
        F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)).alias("source"),
        F.when(F.col("subject") != "", F.col("subject")).alias("subject"),
    ))


def prepare_incidents(validated: DataFrame) -> DataFrame:
    return validated.where("valid").select("request_id", "received_at",
                                           incident_payload().alias("payload"))


def intake_incidents(incidents: DataFrame) -> DataFrame:
    """First copy of each request, validated, with a payload when valid."""
    checked = validate_incidents(first_received(incidents))
    return checked.select("request_id", "received_at", "valid", "errors",
                          F.when(F.col("valid"), incident_payload()).alias("payload"))


def prepare_callbacks(callbacks: DataFrame, default_skill: int = DEFAULT_SKILL) -> DataFrame:
    """Cleaned phone number, validity flag, defaulted skill and payload."""
    skill = F.coalesce(F.col("skill"), F.lit(default_skill)).cast("int")
    out = callbacks.select(
        "request_id", clean_phone("phone_number").alias("phone_number"),
        phone_valid("phone_number").alias("phone_valid"), skill.alias("skill"))
    return out.withColumn("payload", F.to_json(F.struct(
        F.col("phone_number").alias("phoneNumber"), F.col("skill"))))


def one_per_request(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Drop repeated rows of a request (they are identical)."""
    return df.dropDuplicates([key])


def classify_replies(replies: DataFrame) -> DataFrame:
    """Success or error record of each logged reply.

    A 2xx reply whose body is a JSON object succeeds and exposes its
    members; any other reply gets the message the posting tools report.
    """
    body = F.try_parse_json("body")
    # The parser stops after the first value.  Between brackets, a body with
    # anything behind its object is no array of one element.
    alone = F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))),
                                     "$", "array<variant>")) == 1
    is_object = F.coalesce(F.startswith(F.schema_of_variant(body), F.lit("OBJECT")) & alone, F.lit(False))
    status = F.col("status_code")
    ok_status = status.between(200, 299)
    success = F.coalesce(ok_status, F.lit(False)) & is_object
    incident = F.col("kind") == "incident"
    callback = F.col("kind") == "callback"

    def member(name: str) -> Column:
        return F.to_json(F.try_variant_get(body, f"$.{name}", "variant"))

    error = (
        F.when(success, F.lit(None))
        .when(status.isNull(), F.concat(F.lit("Request error: "),
                                        F.coalesce(F.col("transport_error"), F.lit(""))))
        .when(~ok_status, F.format_string("HTTP error %d: %s", status,
                                          F.coalesce(F.col("body"), F.lit(""))))
        .otherwise(F.concat(F.lit("Unexpected error: reply body is not a JSON object: "),
                            F.coalesce(F.col("body"), F.lit(""))))
    )
    return replies.select(
        "request_id", "kind", F.col("attempt").cast("int").alias("attempt"),
        success.alias("success"),
        F.when(success, F.get_json_object("body", "$.message")).alias("message"),
        F.when(success & incident, F.coalesce(member("incident_data"), F.lit("{}"))).alias("incident_data"),
        F.when(success & callback, F.get_json_object("body", "$.contactId")).alias("contact_id"),
        F.when(success & callback, member("data")).alias("data"),
        error.alias("error"),
        "status_code", "received_at",
    )


def known_requests(incidents: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Distinct ``(request_id, kind)`` of both request tables."""
    return (incidents.select("request_id", F.lit("incident").alias("kind"))
            .unionByName(callbacks.select("request_id", F.lit("callback").alias("kind")))
            .distinct())


def request_outcomes(requests: DataFrame, classified: DataFrame) -> DataFrame:
    """Final outcome of each request from its highest reply attempt.

    Replies are reduced per request with ``max_by`` (partial aggregation),
    then attached to the request list; requests without replies get 0
    attempts and nulls.
    """
    final = classified.groupBy("request_id", "kind").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max_by(F.struct(F.col("status_code").cast("int").alias("status_code"), "success", "error"),
                 F.col("attempt")).alias("_final"))
    return requests.join(final, ["request_id", "kind"], "left").select(
        "request_id", "kind", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.col("_final.status_code").alias("final_status_code"),
        F.col("_final.success").alias("final_success"),
        F.col("_final.error").alias("final_error"))


def unmatched_replies(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct ``(request_id, kind, attempt)`` of replies that belong to no
    known request of their kind."""
    return (replies.select("request_id", "kind", F.col("attempt").cast("int").alias("attempt"))
            .join(requests, ["request_id", "kind"], "left_anti").distinct())


def requests_to_post(incidents: DataFrame, callbacks: DataFrame, classified: DataFrame) -> DataFrame:
    """Requests without any successful reply, with their payload and the
    number of the next attempt.

    ``incidents`` and ``callbacks`` hold one prepared row per request; replies
    are reduced to one row per request before they are joined.
    """
    log = classified.groupBy("request_id", "kind").agg(
        F.bool_or("success").alias("done"), F.max("attempt").alias("last"))
    payloads = (incidents.where("valid").select("request_id", F.lit("incident").alias("kind"), "payload")
                .unionByName(callbacks.select("request_id", F.lit("callback").alias("kind"), "payload")))
    return payloads.join(log, ["request_id", "kind"], "left").where(~F.coalesce("done", F.lit(False))).select(
        "request_id", "kind", "payload", (F.coalesce("last", F.lit(0)) + 1).cast("int").alias("next_attempt"))


# Delivery-delay bands (upper bounds in seconds) of the intake report.
DELAY_BANDS = [("under 1 minute", 60), ("under 1 hour", 3600), ("under 1 day", 86400)]
LAST_BAND = "1 day or more"


def intake_delays(incidents: DataFrame) -> DataFrame:
    """Copies per delivery-delay band (``received_at - submitted_at``) with
    the share of all copies and the longest delay in the band, in seconds;
    the basis for choosing how late a streaming intake must still accept a
    request.  Redelivered copies count, since each is a delivery."""
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 1e6
    band = None
    for name, upper in DELAY_BANDS:
        band = (F.when(delay < upper, F.lit(name)) if band is None
                else band.when(delay < upper, F.lit(name)))
    band = band.otherwise(F.lit(LAST_BAND))
    per_band = incidents.select(band.alias("band"), delay.alias("delay")).groupBy("band").agg(
        F.count(F.lit(1)).alias("copies"), F.max("delay").alias("max_delay_seconds"))
    total = incidents.select(F.count(F.lit(1)).cast("double")).scalar()
    return per_band.select("band", "copies", (F.col("copies") / total).alias("share"),
                           "max_delay_seconds")


def posting_backlog(incidents: DataFrame, callbacks: DataFrame, classified: DataFrame) -> DataFrame:
    """Requests that arrived, were posted and were still waiting, per kind and UTC day.

    ``incidents`` and ``callbacks`` hold one ``(request_id, arrived)`` per
    request.  A request is posted with its first successful reply, but not before
    it arrived.  Days on which nothing happened are listed too.
    """
    requests = (incidents.select("request_id", F.lit("incident").alias("kind"), "arrived")
                .unionByName(callbacks.select("request_id", F.lit("callback").alias("kind"), "arrived")))
    done = classified.where("success").groupBy("request_id", "kind").agg(F.min("received_at").alias("done"))
    # Seconds since 1970 give the UTC day in any session time zone.
    day = lambda time: F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    posted = F.when(F.col("done").isNotNull(), F.greatest("done", "arrived"))
    moves = requests.join(done, ["request_id", "kind"], "left").select("kind", F.explode(F.array(
        F.struct(day(F.col("arrived")).alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("posted")),
        F.struct(day(posted).alias("day"), F.lit(0).alias("arrived"), F.lit(1).alias("posted")))).alias("move"))
    per_day = moves.select("kind", "move.*").where("day IS NOT NULL").groupBy("kind", "day").agg(
        F.sum("arrived").alias("arrived"), F.sum("posted").alias("posted"))
    days = per_day.groupBy("kind").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.partitionBy("kind").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = days.join(per_day, ["kind", "day"], "left").na.fill(0, ["arrived", "posted"])
    return counts.withColumn("waiting", F.sum(F.col("arrived") - F.col("posted")).over(so_far))

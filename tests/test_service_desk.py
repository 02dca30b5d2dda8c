import json

import pytest

from pagewright.operators import service_desk as sd
from pagewright.plans import load_sql, sql_names
from pagewright.plans import service_desk as plans

from tests.oracle import assert_same

PKG = "pagewright.plans.service_desk"
JSON_COLS = ("payload", "incident_data", "data")


@pytest.mark.parametrize("name", sql_names(PKG))
def test_matches_sql(spark, sf001, name):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, sf001, load_sql(PKG, name), json_cols=JSON_COLS)


@pytest.mark.parametrize("name", sql_names(PKG))
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(plans, name)(spark, odd)
    assert_same(df, odd, load_sql(PKG, name), json_cols=JSON_COLS)


def test_phone_examples(spark):
    # Made-up phone numbers for the test.
    rows = [(1, "202-555-0143", None), (2, "+1 (202) 555-0143", 7), (3, "555-0143", None),
            (4, None, None), (5, "２０２５５５０１４３", 1), (6, "call me", None)]
    df = spark.createDataFrame(rows, "request_id long, phone_number string, skill int")
    got = {r.request_id: r for r in sd.prepare_callbacks(df).collect()}
    assert got[1].phone_number == "2025550143" and got[1].phone_valid and got[1].skill == 4354630
    assert got[2].phone_number == "12025550143" and got[2].skill == 7
    assert got[3].phone_number == "9999999999" and not got[3].phone_valid
    assert got[4].phone_number == "9999999999" and not got[4].phone_valid
    assert got[5].phone_number == "２０２５５５０１４３" and got[5].phone_valid
    assert json.loads(got[1].payload) == {"phoneNumber": "2025550143", "skill": 4354630}


def test_incident_errors_and_payload(spark):
    cols = ("request_id long, submitted_at timestamp, received_at timestamp, email string, "
            "incident_type string, subject string, symptom string, urgency string, impact string, "
            "category string, service string, source string")
    # Made-up requests for the test.
    rows = [
        (1, None, None, "a@example.com", "VPN Access", "", "no tunnel", None, "Low", "Mail Desk",
         "Network", None),
        (2, None, None, None, "vpn access", "x", None, "urgent", "Low ", "Mail Desk", "Network", "Chat"),
    ]
    df = sd.validate_incidents(spark.createDataFrame(rows, cols))
    got = {r.request_id: r for r in df.collect()}
    assert got[1].errors == [] and got[1].valid
    assert got[2].errors == ["missing:email", "invalid:incident_type", "missing:symptom",
                             "invalid:urgency", "invalid:impact"]
    payload = json.loads(sd.prepare_incidents(df).collect()[0].payload)
    assert payload == {"email": "a@example.com", "incident_type": "VPN Access", "symptom": "no tunnel",
                       "urgency": "Medium", "impact": "Low", "category": "Mail Desk",
                       "service": "Network", "source": "Chat"}


def test_reply_messages(spark):
    rows = [(1, "incident", 1, 201, '{"message": "ok", "incident_data": {"n": 5}}', None),
            (2, "callback", 1, 200, '{"contactId": 9, "data": [1]}', None),
            (3, "incident", 1, 500, "oops", None),
            (4, "incident", 1, None, None, "timed out"),
            (5, "callback", 1, 200, "[1, 2]", None),
            (6, "incident", 1, 200, '{"message": "no data"}', None)]
    df = spark.createDataFrame(rows, "request_id long, kind string, attempt int, status_code int, "
                                     "body string, transport_error string")
    got = {r.request_id: r for r in sd.classify_replies(df.withColumn("received_at", df.attempt)).collect()}
    assert got[1].success and got[1].message == "ok" and json.loads(got[1].incident_data) == {"n": 5}
    assert got[2].contact_id == "9" and json.loads(got[2].data) == [1] and got[2].incident_data is None
    assert got[3].error == "HTTP error 500: oops"
    assert got[4].error == "Request error: timed out"
    assert not got[5].success and got[5].error.startswith("Unexpected error: ")
    assert got[6].incident_data == "{}"


def test_first_copy_of_a_hot_request(spark):
    # Made-up redeliveries for the test: one request delivered 20,000 times.
    import datetime

    base = datetime.datetime(2026, 3, 1)
    rows = [(7, base, base + datetime.timedelta(seconds=(i * 7919) % 20000 + 1), f"x{i}")
            for i in range(20000)] + [(8, base, base, "other")]
    df = spark.createDataFrame(rows, "request_id long, submitted_at timestamp, "
                                     "received_at timestamp, subject string").repartition(8)
    got = {r.request_id: r for r in sd.first_received(df).collect()}
    assert len(got) == 2
    assert got[7].received_at == base + datetime.timedelta(seconds=1)
    assert got[7].subject == "x0"


def test_a_body_with_more_than_one_object_is_no_success(spark):
    # Made-up bodies for the test.
    bodies = ['{"message":"x"}', ' {"message":"x"} ', '{"message":"x"} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '[{"a":1}]', "", None]
    df = spark.createDataFrame([(k, "incident", 1, 200, b, None, None) for k, b in enumerate(bodies)],
                               "request_id long, kind string, attempt int, status_code int, body string, "
                               "transport_error string, received_at timestamp")
    got = {r.request_id for r in sd.classify_replies(df).where("success").collect()}
    assert got == {0, 1}


def test_posting_queue(spark, sf001):
    log = {}
    for r in plans.classify_responses(spark, sf001).collect():
        log.setdefault((r["request_id"], r["kind"]), []).append(r)
    want = set()
    for kind, rows in (("incident", plans.incident_intake_job(spark, sf001).where("valid").collect()),
                       ("callback", plans.callback_intake_job(spark, sf001).collect())):
        for r in rows:
            own = log.get((r["request_id"], kind), [])
            if not any(x["success"] for x in own):
                want.add((r["request_id"], kind, r["payload"], 1 + max((x["attempt"] for x in own), default=0)))
    queue = plans.requests_to_post(spark, sf001)
    got = [tuple(r) for r in queue.collect()]
    assert set(got) == want and len(got) == len(want)

    # Once every listed request has a success, nothing is left to post.
    done = queue.selectExpr("request_id", "kind", "next_attempt AS attempt", "true AS success")
    classified = plans.classify_responses(spark, sf001).select(*done.columns).unionByName(done)
    again = sd.requests_to_post(plans.incident_intake_job(spark, sf001), plans.callback_intake_job(spark, sf001), classified)
    assert again.isEmpty()

from orderflow.operators.envelope import decode_payloads, parse_envelope

from helpers import records


def _one(spark, value):
    return parse_envelope(records(spark, [value])).first()


def test_fields_follow_the_envelope_rules(spark):
    # Irregular payloads made up for the test.
    cases = {
        '{"customer_id":100}': "100",
        '{"customer_id":{"z":1}}': '{"z":1}',
        '{"customer_id":null}': None,
        '{}': None,
        '{"CUSTOMER_ID":"x"}': None,
        'nope': None,
        '{"customer_id":"x","b":': None,
        '[{"customer_id":"x"}]': None,
        '': None,
        '{"customer_id":"x","customer_id":"y"}': "x",
        '{"customer_id":" cust-7\\t"}': " cust-7\t",
    }
    for value, expected in cases.items():
        assert _one(spark, value)["customer_id"] == expected, value
    assert _one(spark, None)["customer_id"] is None


def test_event_time_forms_and_bad_text(spark):
    micro = _one(spark, '{"event_time":"2026-09-01T10:03:12.553123+00:00"}')["event_time"]
    milli = _one(spark, '{"event_time":"2026-09-01T10:03:12.553Z"}')["event_time"]
    assert micro.microsecond == 553123 and milli.microsecond == 553000
    assert _one(spark, '{"event_time":"soon"}')["event_time"] is None


def test_record_columns_are_kept(spark):
    df = records(spark, ['{"event_type":"ORDER_CREATED"}', None])
    out = parse_envelope(df)
    assert out.columns[:7] == df.columns
    assert out.count() == 2


def test_amount_and_quantity_typing(spark):
    # Payloads made up for the test.
    values = ['{"amount": 12.5, "quantity": 3}', '{"amount": "7.25", "quantity": "x"}',
              '{"amount": "abc", "quantity": 2.5}', '{"amount": 99999999999.99}']
    rows = decode_payloads(records(spark, values)).orderBy("offset").collect()
    assert [str(r["amount"]) if r["amount"] is not None else None for r in rows] == ["12.50", "7.25", None, None]
    assert [r["quantity"] for r in rows] == [3, None, None, None]

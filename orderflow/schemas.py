"""Record and payload schemas, event types and topic names.

A topic record has the fixed schema a log source delivers: key and value bytes,
topic, partition, offset, append timestamp and timestamp type. The value is a
flat UTF-8 JSON object holding one business event. Schemas are declared, never
inferred, so a stream can start before any data exists.
"""

from __future__ import annotations

from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Event type names, matched exactly (case and white space count).
VIEW = "PRODUCT_VIEWED"
ORDER = "ORDER_CREATED"
PAYMENT = "PAYMENT_COMPLETED"
SHIPMENT = "ORDER_SHIPPED"
POISON = "POISON_RECORD_CREATED"
BUSINESS_TYPES = (VIEW, ORDER, PAYMENT, SHIPMENT)
KNOWN_TYPES = BUSINESS_TYPES + (POISON,)

# Topic names: the source log, the four routes and the dead-letter queue.
EVENTS_TOPIC = "events"
ROUTES = {VIEW: "views", ORDER: "orders", PAYMENT: "payments", SHIPMENT: "shipments"}
DLQ_TOPIC = "events-dlq"
CONVERSIONS_TOPIC = "conversions"

# The envelope: the four fields every route and join reads from a value.
ENVELOPE_FIELDS = ("event_type", "customer_id", "product_id", "event_time")
ENVELOPE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [
    T.StructField("event_type", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

AMOUNT_TYPE = T.DecimalType(12, 2)
TOTAL_TYPE = T.DecimalType(18, 2)

# Every payload field the event types carry, with its Spark type. Fields not
# listed here are typed as strings.
PAYLOAD_TYPES: dict[str, T.DataType] = {
    "event_id": T.StringType(),
    "event_type": T.StringType(),
    "event_time": T.TimestampType(),
    "customer_id": T.StringType(),
    "product_id": T.StringType(),
    "session_id": T.StringType(),
    "device": T.StringType(),
    "page": T.StringType(),
    "order_id": T.StringType(),
    "quantity": T.IntegerType(),
    "amount": AMOUNT_TYPE,
    "currency": T.StringType(),
    "store_id": T.StringType(),
    "payment_id": T.StringType(),
    "payment_method": T.StringType(),
    "status": T.StringType(),
    "shipment_id": T.StringType(),
    "carrier": T.StringType(),
    "warehouse_id": T.StringType(),
    "shipping_method": T.StringType(),
}
PAYLOAD_FIELDS = tuple(PAYLOAD_TYPES)

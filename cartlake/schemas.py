"""DDL schemas for messages and tables."""

ITEMS_TYPE = "array<struct<product_id: bigint, quantity: int>>"
_PAYLOAD_FIELDS_DDL = f"event_type string, user_id bigint, product_id bigint, quantity int, items {ITEMS_TYPE}"
MONEY_TYPE = "decimal(18,2)"

# A JSON message on the topic. The total is cast to decimal only after parsing, because Spark's parser would spend
# minutes expanding a number such as 1e300000000 into a decimal.
ENVELOPE_SCHEMA = (
    f"id string, timestamp string, data struct<{_PAYLOAD_FIELDS_DDL}, total variant>"
)

# A flattened message as stored in the lake.
EVENT_SCHEMA = f"id string, timestamp string, {_PAYLOAD_FIELDS_DDL}, total {MONEY_TYPE}"
PAYLOAD_COLUMNS = ("event_type", "user_id", "product_id", "quantity", "items", "total")
EVENT_COLUMNS = ("id", "timestamp", *PAYLOAD_COLUMNS)

# A message with its topic partition and offset. RECORD_ORDER defines the ordering across partitions.
RECORD_SCHEMA = (
    "partition_id bigint, record_offset bigint, record_time timestamp, value binary"
)
RECORD_KEY = ("partition_id", "record_offset")
RECORD_ORDER = ("record_time", *RECORD_KEY)

# A speed-layer point represents one event. Its two tags form the series key.
SPEED_POINT_SCHEMA = "event_type string, product_id string, point_time timestamp, quantity double, total double"
SPEED_SERIES_KEY = ("event_type", "product_id")
SPEED_POINT_KEY = (*SPEED_SERIES_KEY, "point_time")
SPEED_FIELDS = ("quantity", "total")

# A batch-layer point holds a single metric value from a view row.
BATCH_POINT_SCHEMA = "measurement string, tag_key string, tag_value string, field string, point_time timestamp, value double"
BATCH_POINT_KEY = ("measurement", "tag_key", "tag_value", "field", "point_time")
# The only measurement that grows with the catalogue. It dominates the batch store, and no dashboard panel uses it.
BULK_MEASUREMENT = "top_viewed_per_hour"

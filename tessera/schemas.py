"""Record layouts shared by several jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 tab-separated fields of one HTTP traffic record, in file order.
HTTP_FIELDS = [
    "BeginTime", "EndTime", "MSISDN", "SourceIP", "SourcePort", "APIP", "APMAC", "ACIP", "ACMAC",
    "RequestType", "DestinationIP", "DestinationPort", "Service", "ServiceType1", "ServiceType2",
    "URL", "Domain", "SiteName", "SiteType1", "SiteType2", "ICP", "UpPackNum", "DownPackNum",
    "UpPayLoad", "DownPayLoad", "HttpStatus", "UA", "ClientType", "ResponseTime",
]
# Fields held as epoch milliseconds; every other field is text.
HTTP_LONG_FIELDS = ("BeginTime", "EndTime", "ResponseTime")

HTTP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name in HTTP_LONG_FIELDS else T.StringType(), True)
        for name in HTTP_FIELDS
    ]
)

# Messages as they land from the topic.
TOPIC_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# One bus card swipe.
BUS_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType(), True),
        T.StructField("line_id", T.IntegerType(), True),
        T.StructField("begin_time", T.StringType(), True),
        T.StructField("end_time", T.StringType(), True),
        T.StructField("station_from", T.IntegerType(), True),
        T.StructField("station_to", T.IntegerType(), True),
        T.StructField("bus_id", T.StringType(), True),
        T.StructField("recv_time", T.TimestampType(), True),
    ]
)

# The long form of a versioned wide-column table: one row per cell version.
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType(), True),
        T.StructField("family", T.StringType(), True),
        T.StructField("qualifier", T.StringType(), True),
        T.StructField("ts", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)
CELL_COLUMNS = [f.name for f in CELL_SCHEMA.fields]

TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("arrived", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

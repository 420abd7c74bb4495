"""Declared schemas of every input table; readers never infer a schema."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CITIES_POPULATION = _struct(("id", LongType()), ("city", StringType()), ("population", IntegerType()))
CITIES_REGIONS = _struct(("city", StringType()), ("region", StringType()))
BOOKINGS = _struct(("timestamp", TimestampType()), ("value", LongType()))
KEYED_LOG = _struct(
    ("seq", LongType()),
    ("key", StringType()),
    ("value", IntegerType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("ts", TimestampType()),
)
READINGS = _struct(("seq", LongType()), ("sender", StringType()), ("reading", LongType()))
TELEMETRY = _struct(("seq", LongType()), ("topic", StringType()), ("payload", StringType()))
CHAT = _struct(("seq", LongType()), ("chat_id", LongType()), ("content", StringType()))
SUBSCRIPTIONS = _struct(
    ("seq", LongType()), ("key", IntegerType()), ("topic", StringType()), ("subscriber", StringType())
)
PUBLICATIONS = _struct(("seq", LongType()), ("topic", StringType()), ("value", StringType()))
CONTROLS = _struct(("seq", LongType()), ("is_on", BooleanType()))
MOVES = _struct(
    ("road_id", LongType()),
    ("round", LongType()),
    ("from_segment", IntegerType()),
    ("to_segment", IntegerType()),
    ("n", LongType()),
)

# Payload of a weather message: values arrive as JSON strings, numbers or null;
# declaring them as strings keeps a number's literal text.
SENSOR_ENTRY = _struct(("value_type", StringType()), ("value", StringType()))
WEATHER_PAYLOAD = StructType([StructField("sensordatavalues", ArrayType(SENSOR_ENTRY), True)])

TABLES = {
    "cities_population": CITIES_POPULATION,
    "cities_regions": CITIES_REGIONS,
    "bookings": BOOKINGS,
    "keyed_log": KEYED_LOG,
    "readings": READINGS,
    "telemetry": TELEMETRY,
    "chat": CHAT,
    "subscriptions": SUBSCRIPTIONS,
    "publications": PUBLICATIONS,
    "controls": CONTROLS,
    "moves": MOVES,
}

# The logs whose rows carry a unique arrival number.
SEQUENCED_LOGS = ("readings", "chat", "telemetry", "subscriptions", "publications", "controls")

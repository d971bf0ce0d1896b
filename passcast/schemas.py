"""Fixed schemas of every dataset.

Schemas are applied on read and never inferred: inferred JSON types drift
(an integer ``0`` in a decimal field reads as a long), so every feed has one
definition here and table DDL is derived from it.  Epoch fields are 64-bit so
instants after January 2038 are kept.
"""

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

PASS_INFO = T.StructType([
    T.StructField("satid", T.IntegerType()),
    T.StructField("satname", T.StringType()),
    T.StructField("transactionscount", T.IntegerType()),
    T.StructField("passescount", T.IntegerType()),
])

# The 15 pass fields as the provider names them, with their types.
PASS_FIELDS = [
    ("startAz", T.DoubleType()), ("startAzCompass", T.StringType()), ("startEl", T.DoubleType()),
    ("startUTC", T.LongType()),
    ("maxAz", T.DoubleType()), ("maxAzCompass", T.StringType()), ("maxEl", T.DoubleType()),
    ("maxUTC", T.LongType()),
    ("endAz", T.DoubleType()), ("endAzCompass", T.StringType()), ("endEl", T.DoubleType()),
    ("endUTC", T.LongType()),
    ("mag", T.DoubleType()), ("duration", T.IntegerType()), ("startVisibility", T.LongType()),
]

PASS_ELEMENT = T.StructType([T.StructField(n, t) for n, t in PASS_FIELDS])

PASS_BODY = T.StructType([
    T.StructField("info", PASS_INFO),
    T.StructField("passes", T.ArrayType(PASS_ELEMENT)),
    T.StructField(CORRUPT, T.StringType()),
])

ONE_HOUR = T.StructType([T.StructField("1h", T.DoubleType())])

CONDITION = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
])

# Measures of one forecast hour, in table order.
HOUR_MEASURES = [
    ("temp", T.DoubleType()), ("feels_like", T.DoubleType()), ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()), ("dew_point", T.DoubleType()), ("uvi", T.DoubleType()),
    ("clouds", T.IntegerType()), ("visibility", T.IntegerType()), ("wind_speed", T.DoubleType()),
    ("wind_deg", T.IntegerType()), ("wind_gust", T.DoubleType()), ("pop", T.DoubleType()),
]

WEATHER_HOUR = T.StructType(
    [T.StructField("dt", T.LongType())]
    + [T.StructField(n, t) for n, t in HOUR_MEASURES]
    + [
        T.StructField("weather", T.ArrayType(CONDITION)),
        T.StructField("rain", ONE_HOUR),
        T.StructField("snow", ONE_HOUR),
    ]
)

WEATHER_BODY = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_offset", T.IntegerType()),
    T.StructField("hourly", T.ArrayType(WEATHER_HOUR)),
    T.StructField(CORRUPT, T.StringType()),
])

# Minimal body schemas: enough to decide validity without building every field.
PASS_BODY_SHAPE = T.StructType([
    T.StructField("info", T.StructType([T.StructField("passescount", T.IntegerType())])),
    T.StructField(CORRUPT, T.StringType()),
])
WEATHER_BODY_SHAPE = T.StructType([
    T.StructField("hourly", T.ArrayType(T.StructType([T.StructField("dt", T.LongType())]))),
    T.StructField(CORRUPT, T.StringType()),
])

PARTITION_COLUMNS = ["year", "month", "day"]

# Compacted pass table: location, info, the 15 pass fields in lower case.
PASSES_TABLE = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
    + list(PASS_INFO.fields)
    + [T.StructField(n.lower(), t) for n, t in PASS_FIELDS]
    + [T.StructField(p, T.StringType()) for p in PARTITION_COLUMNS]
)

WEATHER_TABLE = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_offset", T.IntegerType()),
        T.StructField("dt", T.LongType()),
    ]
    + [T.StructField(n, t) for n, t in HOUR_MEASURES]
    + list(CONDITION.fields)
    + [T.StructField("rain", ONE_HOUR), T.StructField("snow", ONE_HOUR)]
    + [T.StructField(p, T.StringType()) for p in PARTITION_COLUMNS]
)

FINAL_TABLE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("startaz", T.DoubleType()),
    T.StructField("startazcompass", T.StringType()),
    T.StructField("startel", T.DoubleType()),
    T.StructField("maxaz", T.DoubleType()),
    T.StructField("maxazcompass", T.StringType()),
    T.StructField("maxel", T.DoubleType()),
    T.StructField("max_time", T.StringType()),
    T.StructField("max_date", T.StringType()),
    T.StructField("endaz", T.DoubleType()),
    T.StructField("endazcompass", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("mag", T.DoubleType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("dew_point", T.DoubleType()),
    T.StructField("clouds", T.IntegerType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_deg", T.IntegerType()),
    T.StructField("wind_gust", T.DoubleType()),
    T.StructField("pop", T.DoubleType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("rain", ONE_HOUR),
    T.StructField("snow", ONE_HOUR),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

# A landed pass record: location with text coordinates, info and the
# camelCase pass fields (absent on a placeholder record).
LANDED_PASS_RECORD = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
    + list(PASS_INFO.fields)
    + list(PASS_ELEMENT.fields)
)

# A landed weather record: the weather table's columns without partitions.
LANDED_WEATHER_RECORD = T.StructType(
    [f for f in WEATHER_TABLE.fields if f.name not in PARTITION_COLUMNS]
)

LOCATION_FIELDS = ["city", "region", "latitude", "longitude", "country", "country_code"]

LOCATION_MESSAGE = T.StructType([T.StructField(n, T.StringType()) for n in LOCATION_FIELDS])


def ddl(schema: T.StructType, skip=()) -> str:
    """Column list for CREATE TABLE, derived from a schema."""
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip
    )

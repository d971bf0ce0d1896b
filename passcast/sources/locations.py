"""The location list: reading, validation and coordinate parsing.

The list is text: one line per location with ``city, region, country,
country_code, latitude, longitude``.  CSV files are read as strings and bound
by header name (a schema would bind by position), a UTF-8 BOM is ignored and
empty cells read as "" as the list's producers intend.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.functions.text import decimal_or_null, trim_space

LOCATION_COLUMNS = ["city", "region", "country", "country_code", "latitude", "longitude"]


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a location CSV file or folder as strings, columns bound by header name."""
    if not path.endswith(".csv"):
        raise ValueError(f"location list must be a .csv file: {path}")
    raw = spark.read.csv(path, header=True, escape='"', encoding="UTF-8")
    renamed = raw.select([F.col(f"`{c}`").alias(c.lstrip("\ufeff").strip()) for c in raw.columns])
    return renamed.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LOCATION_COLUMNS])


def coordinate_cast(city_list: DataFrame) -> DataFrame:
    """Text coordinates read as doubles; NULL when empty or not a plain/exponent decimal."""
    return city_list.select(
        "city", "region", "latitude", "longitude",
        decimal_or_null("latitude").alias("lat"), decimal_or_null("longitude").alias("lon"),
    )


def validate(city_list: DataFrame) -> DataFrame:
    """Problem lines of the location list with how many lines carry them.

    Problems: ``empty_field``, ``padded_text``, ``bad_coordinate`` and
    ``duplicate_location`` (the trimmed (city, region) pair occurs on more than
    one line).  Identical lines are collapsed first, then the duplicate count
    is a grouped aggregate joined back, so a very common pair never lands in
    one window partition.
    """
    lines = city_list.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    lines = lines.withColumn("t_city", trim_space("city")).withColumn("t_region", trim_space("region"))
    pairs = lines.groupBy("t_city", "t_region").agg(F.sum("n_rows").alias("pair_rows"))
    joined = lines.join(
        pairs,
        (lines["t_city"].eqNullSafe(pairs["t_city"])) & (lines["t_region"].eqNullSafe(pairs["t_region"])),
    ).select(lines["*"], pairs["pair_rows"])
    empty = F.lit(False)
    for c in LOCATION_COLUMNS:
        empty = empty | F.coalesce(trim_space(c) == "", F.lit(True))
    padded = (F.col("city") != F.col("t_city")) | (F.col("region") != F.col("t_region"))
    lat, lon = decimal_or_null("latitude"), decimal_or_null("longitude")
    bad = ~F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))
    problems = F.filter(
        F.array(
            F.when(empty, F.lit("empty_field")),
            F.when(F.coalesce(padded, F.lit(False)), F.lit("padded_text")),
            F.when(bad, F.lit("bad_coordinate")),
            F.when(F.col("pair_rows") > 1, F.lit("duplicate_location")),
        ),
        lambda p: p.isNotNull(),
    )
    return joined.select(*LOCATION_COLUMNS, F.explode(problems).alias("problem"), "n_rows")

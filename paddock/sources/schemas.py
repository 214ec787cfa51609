"""Declared schemas of the timing-feed tables.

Every table is read with its schema, so no inference pass runs over the data
and a field absent from a file reads as null.
"""

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampType()
SEGMENTS = T.ArrayType(T.IntegerType(), containsNull=True)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MEETINGS = _schema(
    ("meeting_key", L), ("year", L), ("meeting_name", S), ("location", S),
    ("country_name", S), ("circuit_short_name", S), ("date_start", TS),
    ("gmt_offset", S))

SESSIONS = _schema(
    ("session_key", L), ("meeting_key", L), ("session_name", S),
    ("session_type", S), ("year", L), ("location", S), ("country_code", S),
    ("circuit_short_name", S), ("date_start", TS), ("date_end", TS),
    ("gmt_offset", S))

DRIVERS = _schema(
    ("meeting_key", L), ("session_key", L), ("driver_number", L),
    ("broadcast_name", S), ("full_name", S), ("first_name", S),
    ("last_name", S), ("name_acronym", S), ("team_name", S),
    ("team_colour", S), ("country_code", S))

LAPS = _schema(
    ("meeting_key", L), ("session_key", L), ("driver_number", L),
    ("lap_number", L), ("date_start", TS), ("duration_sector_1", D),
    ("duration_sector_2", D), ("duration_sector_3", D), ("i1_speed", D),
    ("i2_speed", D), ("is_pit_out_lap", B), ("lap_duration", D),
    ("segments_sector_1", SEGMENTS), ("segments_sector_2", SEGMENTS),
    ("segments_sector_3", SEGMENTS), ("st_speed", D))

POSITIONS = _schema(
    ("meeting_key", L), ("session_key", L), ("driver_number", L),
    ("date", S), ("position", L))

STINTS = _schema(
    ("meeting_key", L), ("session_key", L), ("driver_number", L),
    ("stint_number", L), ("lap_start", L), ("lap_end", L), ("compound", S),
    ("tyre_age_at_start", L))

PIT = _schema(
    ("meeting_key", L), ("session_key", L), ("driver_number", L),
    ("lap_number", L), ("date", S), ("pit_duration", D), ("lane_duration", D))

WEATHER = _schema(
    ("meeting_key", L), ("session_key", L), ("date", S),
    ("air_temperature", D), ("humidity", D), ("pressure", D), ("rainfall", D),
    ("track_temperature", D), ("wind_direction", D), ("wind_speed", D))

SESSION_RESULT = _schema(
    ("meeting_key", L), ("session_key", L), ("driver_number", L),
    ("position", L), ("number_of_laps", L), ("points", D), ("dnf", B),
    ("dns", B), ("dsq", B), ("duration", D), ("gap_to_leader", S))

CHAMPIONSHIP_DRIVERS = _schema(
    ("meeting_key", L), ("session_key", L), ("driver_number", L),
    ("points_start", D), ("points_current", D), ("position_start", L),
    ("position_current", L))

API_RESPONSES = _schema(
    ("response_id", L), ("endpoint", S), ("session_key", L),
    ("request_url", S), ("fetched_at", TS), ("http_status", L), ("body", S))

DRIVER_STANDINGS = _schema(
    ("season", L), ("position", L), ("driver_name", S), ("team_name", S),
    ("points", D), ("wins", L))

CONSTRUCTOR_STANDINGS = _schema(
    ("season", L), ("position", L), ("team_name", S), ("points", D),
    ("wins", L))

# One record of the session-result endpoint, as found inside a response body.
RESULT_RECORD = _schema(
    ("meeting_key", L), ("session_key", L), ("driver_number", L),
    ("position", L), ("number_of_laps", L), ("points", D), ("dnf", B),
    ("dns", B), ("dsq", B))

TABLES = {
    "meetings": MEETINGS,
    "sessions": SESSIONS,
    "drivers": DRIVERS,
    "laps": LAPS,
    "positions": POSITIONS,
    "stints": STINTS,
    "pit": PIT,
    "weather": WEATHER,
    "session_result": SESSION_RESULT,
    "championship_drivers": CHAMPIONSHIP_DRIVERS,
    "api_responses": API_RESPONSES,
    "driver_standings": DRIVER_STANDINGS,
    "constructor_standings": CONSTRUCTOR_STANDINGS,
}

# Columns that identify a row.  The feed lands exact copies of rows; rows that
# agree on these columns are such copies, so de-duplicating on the key is the
# same as de-duplicating on the whole row but hashes far fewer bytes.
# Tables without an entry are de-duplicated on all columns.
COPY_KEYS = {
    "drivers": ("session_key", "driver_number"),
    "laps": ("session_key", "driver_number", "lap_number"),
    "stints": ("session_key", "driver_number", "stint_number"),
    "weather": ("session_key", "date"),
    "session_result": ("session_key", "driver_number"),
    "championship_drivers": ("session_key", "driver_number"),
}

MEASURES_WEATHER = ("air_temperature", "humidity", "pressure", "rainfall",
                    "track_temperature", "wind_direction", "wind_speed")

LAP_COLUMNS = tuple(f.name for f in LAPS.fields)

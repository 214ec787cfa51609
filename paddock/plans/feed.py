"""Preparation shared by the analyses: copies removed, NaN as null, text
instants parsed, and the usual session selections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import parse_instant, strip_text
from paddock.operators import distinct_rows, normalize_nan
from paddock.sources.schemas import COPY_KEYS

YEARS = (2023, 2024, 2025)
QUALI_AND_RACE = ("Qualifying", "Race")
RACE = "Race"


def unique(df: DataFrame, table: str) -> DataFrame:
    """The table without exact repeated rows."""
    return distinct_rows(df, COPY_KEYS.get(table))


def sessions_where(sessions: DataFrame, names=None, years=None,
                   year_max: int | None = None) -> DataFrame:
    """Sessions whose name is in ``names`` (exact), whose year is in
    ``years`` and at most ``year_max``; a null year never qualifies.  One name
    or year may stand for a list of one."""
    cond = F.lit(True)
    if names is not None:
        cond = cond & F.col("session_name").isin(_listed(names))
    if years is not None:
        cond = cond & F.col("year").isin(_listed(years))
    if year_max is not None:
        cond = cond & (F.col("year") <= year_max)
    return sessions.filter(cond)


def _listed(values) -> list:
    return [values] if isinstance(values, (str, int)) else list(values)


def race_sessions(sessions: DataFrame, years=YEARS) -> DataFrame:
    return sessions_where(sessions, names=(RACE,), years=years)


def kept_sessions(sessions: DataFrame) -> DataFrame:
    """Qualifying and race sessions up to 2025, as exported for dashboards."""
    return sessions_where(sessions, names=QUALI_AND_RACE, year_max=2025)


def in_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows of the given sessions.  Done before copies are removed, so only
    the chosen sessions' rows are exchanged.  Of a table that is stored by
    year, only the sessions' years are read."""
    key = ["session_key", *{"year"}.intersection(df.columns, sessions.columns)]
    return df.join(sessions.select(*key), key, "left_semi")


def by_year(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Adds the session's ``year``, by which a feed table can be stored; rows
    of unknown sessions have none."""
    return df.join(sessions.select("session_key", "year"), "session_key",
                   "left")


def readings(weather: DataFrame, sessions: DataFrame | None = None
             ) -> DataFrame:
    """Weather readings, of the given sessions if any: copies removed, NaN as
    null, ``date`` an instant."""
    if sessions is not None:
        weather = in_sessions(weather, sessions)
    w = normalize_nan(unique(weather, "weather"))
    return w.withColumn("date", parse_instant("date"))


def driver_attrs(drivers: DataFrame, attrs=("name_acronym", "full_name",
                                            "team_name")) -> DataFrame:
    """One drivers row per session and car with the requested attributes;
    team names lose surrounding white space."""
    d = unique(drivers, "drivers").select("session_key", "driver_number",
                                          *attrs)
    if "team_name" in attrs:
        d = d.withColumn("team_name", strip_text("team_name"))
    return d

"""Declared schemas of the raw tables and of the tables the library builds.

Money is held as ``decimal(18,9)``: dividing two such values keeps enough scale
to round a deal score to nine places exactly, while ``decimal(38,9)`` would lose
all but six places in a division.

Schemas are DDL strings, accepted by ``DataFrameReader.schema`` and
``createDataFrame`` alike.
"""

MONEY = "decimal(18,9)"
SCORE = "decimal(29,9)"


def _schema(ddl: str) -> str:
    return ddl


FARES_HISTORICAL = _schema(
    "year bigint, quarter bigint, origin string, dest string, airline_id bigint, "
    "carrier string, mkt_fare_usd double, passengers bigint, distance_miles bigint, "
    "loaded_at timestamp"
)

PRICE_SNAPSHOTS = _schema(
    "snapshot_id string, polled_at timestamp, origin string, dest string, carrier string, "
    "cabin_class string, price_usd double, seats_remaining bigint, departure_date date, "
    "days_to_departure bigint"
)

OBSERVED_QUOTES = _schema(
    "observation_id bigint, polled_at timestamp, origin string, dest string, carrier string, "
    "cabin_class string, price_usd double, seats_remaining bigint, departure_date date, "
    "snapshot_id string"
)

BASELINE_VERSIONS = _schema(
    "version_id bigint, captured_at timestamp, baseline_id string, route_origin string, "
    "route_dest string, quarter_bucket bigint, p25_fare_usd double, median_fare_usd double, "
    "p75_fare_usd double, sample_size bigint, total_passengers bigint, earliest_year bigint, "
    "latest_year bigint"
)

DEAL_EVENTS = _schema(
    "event_id bigint, snapshot_id string, polled_at timestamp, route_origin string, "
    "route_dest string, carrier string, price_usd double, baseline_median_usd double, "
    "deal_score double, published_at timestamp"
)

ARCHIVE_LINES = _schema(
    "archive string, member string, member_no bigint, line_no bigint, line string"
)

RAW_TABLES = {
    "fares_historical": FARES_HISTORICAL,
    "price_snapshots": PRICE_SNAPSHOTS,
    "observed_quotes": OBSERVED_QUOTES,
    "baseline_versions": BASELINE_VERSIONS,
    "deal_events": DEAL_EVENTS,
    "archive_lines": ARCHIVE_LINES,
}

STAGED_FARES = _schema(
    "fare_id string, year bigint, quarter bigint, route_origin string, route_dest string, "
    "airline_id bigint, carrier string, fare_usd decimal(18,9), passengers bigint, "
    "distance_miles bigint, loaded_at timestamp"
)

STAGED_SNAPSHOTS = _schema(
    "snapshot_id string, polled_at timestamp, route_origin string, route_dest string, "
    "carrier string, cabin_class string, price_usd decimal(18,9), seats_remaining bigint, "
    "departure_date date, days_to_departure bigint"
)

ROUTE_BASELINES = _schema(
    "baseline_id string, route_origin string, route_dest string, quarter_bucket bigint, "
    "p25_fare_usd decimal(18,9), median_fare_usd decimal(18,9), p75_fare_usd decimal(18,9), "
    "sample_size bigint, total_passengers bigint, earliest_year bigint, latest_year bigint"
)

DEAL_SCORES = _schema(
    "snapshot_id string, polled_at timestamp, route_origin string, route_dest string, "
    "carrier string, cabin_class string, price_usd decimal(18,9), seats_remaining bigint, "
    "departure_date date, days_to_departure bigint, departure_quarter bigint, "
    "baseline_median_usd decimal(18,9), baseline_p25_usd decimal(18,9), "
    "baseline_p75_usd decimal(18,9), baseline_sample_size bigint, deal_score decimal(29,9), "
    "is_deal boolean"
)

"""Explicit schemas for the study's tables. Schema inference is avoided because it would read the code 06 as 6."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]


def to_ddl(schema: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


RACE_COLUMNS = (
    "population_white",
    "population_black",
    "population_american_indian_ak_native",
    "population_asian",
    "population_native_hawaiian_pacific_islander",
    "population_other_race",
    "population_two_or_more_races",
)
GROUP_COLUMNS = (*RACE_COLUMNS, "population_hispanic_latino")
POPULATION_COLUMNS = ("population", *GROUP_COLUMNS)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
FEED_KEYS = ["metro_key", "feed_id"]
STOP_KEYS = [*FEED_KEYS, "stop_id"]
TRIP_KEYS = [*FEED_KEYS, "trip_id"]
ROUTE_KEYS = [*FEED_KEYS, "route_id"]
SERVICE_KEYS = [*FEED_KEYS, "service_id"]
SHAPE_TYPE = "array<array<array<array<double>>>>"

METROS_SCHEMA = {
    **columns_of_type("string", "metro_key", "cbsa_title"),
    "cbsa_mhi": "bigint",
    "metro_ord": "int",
    **columns_of_type("string", "name_override", "name_prefix"),
}
# The columns of the census delineation file, in file order.
COUNTY_METRO_SCHEMA = columns_of_type(
    "string",
    "cbsa_code",
    "msa_division_code",
    "csa_code",
    "cbsa_title",
    "cbsa_type",
    "metropolitan_division_title",
    "csa_title",
    "county_name",
    "state_name",
    "statefp",
    "countyfp",
    "central_outlying_county",
)
TRACT_SHAPES_SCHEMA = {
    **columns_of_type(
        "string", "geoidfq", "geoid", "statefp", "countyfp", "state_name"
    ),
    **columns_of_type("bigint", "aland", "awater"),
    "geometry": SHAPE_TYPE,
}
TRACT_DEMOGRAPHICS_SCHEMA = {
    **columns_of_type("string", "geoidfq", "tract_name"),
    **columns_of_type("bigint", *POPULATION_COLUMNS, "median_household_income"),
}
FACILITIES_SCHEMA = {
    "facility_id": "bigint",
    **columns_of_type("string", "metro_name", "club_name", "pool_name", "geometry"),
}
CATCHMENTS_SCHEMA = {
    "catchment_id": "bigint",
    **columns_of_type("string", "metro_key", "club_name", "pool_name"),
    **columns_of_type("double", "lat", "lon"),
    "geometry": "string",
    "written_at": "timestamp",
}
GTFS_SCHEMAS = {
    "routes": {
        **columns_of_type(
            "string", *FEED_KEYS, "route_id", "route_short_name", "route_long_name"
        ),
        "route_type": "int",
    },
    "stops": {
        **columns_of_type("string", *FEED_KEYS, "stop_id", "stop_name"),
        **columns_of_type("double", "stop_lat", "stop_lon"),
    },
    "trips": {
        **columns_of_type("string", *FEED_KEYS, "route_id", "service_id", "trip_id"),
        "direction_id": "int",
    },
    "stop_times": {
        **columns_of_type(
            "string", *FEED_KEYS, "trip_id", "arrival_time", "departure_time", "stop_id"
        ),
        "stop_sequence": "int",
    },
    "calendar": {
        **columns_of_type("string", *FEED_KEYS, "service_id"),
        **columns_of_type("int", *WEEKDAYS),
        **columns_of_type("string", "start_date", "end_date"),
    },
    "calendar_dates": {
        **columns_of_type("string", *FEED_KEYS, "service_id", "exception_date"),
        "exception_type": "int",
    },
}
STREETS_SCHEMA = {
    "segment_id": "bigint",
    **columns_of_type("double", "from_lon", "from_lat", "to_lon", "to_lat"),
}
INPUT_SCHEMAS = {
    "metros": METROS_SCHEMA,
    "county_metro": COUNTY_METRO_SCHEMA,
    "tract_shapes": TRACT_SHAPES_SCHEMA,
    "tract_demographics": TRACT_DEMOGRAPHICS_SCHEMA,
    "facilities": FACILITIES_SCHEMA,
    "catchments": CATCHMENTS_SCHEMA,
    **{f"gtfs_{name}": schema for name, schema in GTFS_SCHEMAS.items()},
    "street_segments": STREETS_SCHEMA,
}

TRACT_PROPERTIES_SCHEMA = {
    **columns_of_type("string", "statefp", "countyfp", "geoid", "tract_name"),
    **columns_of_type(
        "bigint", *POPULATION_COLUMNS, "median_household_income", "aland", "awater"
    ),
    "cbsa_title": "string",
}
# The attributes of the published report, in output column order.
REPORT_ATTRIBUTES_SCHEMA = {
    **columns_of_type("string", "cbsa_name", "layer_name", "pool_name", "club_name"),
    "cbsa_mhi": "bigint",
    "population_est": "bigint",
    "population_pct": "double",
    "population_white_est": "bigint",
    "population_white_pct": "double",
    "population_black_est": "bigint",
    "population_black_pct": "double",
    "population_latino_est": "bigint",
    "population_latino_pct": "double",
    "pct_over_cbsa_mhi": "double",
}
# The fields that the map page embeds.
WEB_SUMMARY_SCHEMA = {
    **columns_of_type("string", "layer_name", "club_name", "pool_name", "cbsa_name"),
    "population_pct": "double",
}


def omit_columns(schema: Columns, *names: str) -> dict[str, str]:
    return {name: data_type for name, data_type in schema.items() if name not in names}

"""Declared schemas of feed pages, records, the raw table, staging tables and marts.

Page bodies are parsed with these schemas instead of inferring one per page, so a
column keeps one type across the whole data set. Keys are camel case because
JSON field matching is case-sensitive; the raw layout lower-cases field names
inside arrays.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType


def _ddl(text: str) -> str:
    return " ".join(text.split())


@lru_cache(maxsize=None)
def struct_type(ddl: str) -> StructType:
    """The StructType of a column-list DDL string (needs an active session)."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a column-list DDL string, without a session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0].strip("`"))
            start = i + 1
    return names


NAMED = "struct<name:string>"
CLASS_CAMEL = (
    f"struct<primary:boolean, family:boolean, segment:{NAMED}, genre:{NAMED}, "
    f"subGenre:{NAMED}, type:{NAMED}, subType:{NAMED}>"
)
CLASS_LOWER = (
    f"struct<primary:boolean, family:boolean, segment:{NAMED}, genre:{NAMED}, "
    f"subgenre:{NAMED}, type:{NAMED}, subtype:{NAMED}>"
)
PRICE = "struct<type:string, currency:string, min:double, max:double>"
PRESALE_CAMEL = "struct<name:string, startDateTime:string, endDateTime:string>"
PRESALE_LOWER = "struct<name:string, startdatetime:string, enddatetime:string>"
POINT = "struct<latitude:string, longitude:string>"
VENUE_CAMEL = (
    "struct<id:string, name:string, type:string, locale:string, timezone:string, "
    f"postalCode:string, city:{NAMED}, state:struct<name:string, stateCode:string>, "
    f"country:struct<name:string, countryCode:string>, location:{POINT}, url:string, "
    "address:struct<line1:string>>"
)
VENUE_LOWER = (
    "struct<id:string, name:string, type:string, locale:string, timezone:string, "
    f"postalcode:string, city:{NAMED}, state:struct<name:string, statecode:string>, "
    f"country:struct<name:string, countrycode:string>, location:{POINT}, url:string, "
    "address:struct<line1:string>>"
)
ATTRACTION_CAMEL = (
    "struct<id:string, name:string, type:string, locale:string, url:string, "
    f"classifications:array<{CLASS_CAMEL}>>"
)
ATTRACTION_LOWER = (
    "struct<id:string, name:string, type:string, locale:string, url:string, "
    f"classifications:array<{CLASS_LOWER}>>"
)

# One listing as the feed sends it. Only the allow-listed top-level keys are
# declared; promoters and products keep their JSON text.
RECORD = (
    "struct<id:string, name:string, type:string, locale:string, info:string, description:string, "
    "dates:struct<start:struct<dateTime:string, localDate:string>, "
    "end:struct<dateTime:string, localDate:string>, timezone:string, "
    "status:struct<code:string>, spanMultipleDays:boolean>, "
    f"sales:struct<public:struct<startDateTime:string, endDateTime:string>, presales:array<{PRESALE_CAMEL}>>, "
    "ageRestrictions:struct<legalAgeEnforced:boolean>, "
    "ticketing:struct<id:string, safeTix:struct<enabled:boolean>>, "
    "promoter:struct<id:string, name:string>, "
    f"place:struct<city:{NAMED}, state:{NAMED}, country:{NAMED}, postalCode:string, location:{POINT}>, "
    f"classifications:array<{CLASS_CAMEL}>, priceRanges:array<{PRICE}>, "
    f"_embedded:struct<venues:array<{VENUE_CAMEL}>, attractions:array<{ATTRACTION_CAMEL}>>, "
    "promoters:string, products:string>"
)

LINKS = "struct<self:struct<href:string>, next:struct<href:string>>"

# A page of any of the three feeds: the records sit under _embedded.<feed>.
PAGE = _ddl(
    f"`_embedded` struct<events:array<{RECORD}>, venues:array<{VENUE_CAMEL}>, "
    f"attractions:array<{ATTRACTION_CAMEL}>>, `_links` {LINKS}"
)

FEED_PAGES = _ddl(
    "page_id bigint, crawl_id bigint, feed string, request_start string, request_page int, "
    "fetched_at timestamp, http_status int, body string"
)

# The landed raw table: records flattened by `_`, array field names lower-cased,
# place postal code dropped, place coordinates as doubles, plus landing columns.
RAW_EVENT_COLUMNS = _ddl(
    "id string, name string, type string, locale string, info string, description string, "
    "dates_start_dateTime string, dates_start_localDate string, dates_end_dateTime string, "
    "dates_end_localDate string, dates_timezone string, dates_status_code string, "
    "dates_spanMultipleDays boolean, sales_public_startDateTime string, sales_public_endDateTime string, "
    f"sales_presales array<{PRESALE_LOWER}>, ageRestrictions_legalAgeEnforced boolean, "
    "ticketing_id string, ticketing_safeTix_enabled boolean, promoter_id string, promoter_name string, "
    "place_city_name string, place_state_name string, place_country_name string, "
    "place_location_latitude double, place_location_longitude double, "
    f"classifications array<{CLASS_LOWER}>, priceRanges array<{PRICE}>, "
    f"`_embedded_venues` array<{VENUE_LOWER}>, `_embedded_attractions` array<{ATTRACTION_LOWER}>, "
    "promoters string, products string"
)
LANDING_COLUMNS = ["landed_file", "year", "month", "day", "hour"]
RAW_EVENTS = RAW_EVENT_COLUMNS + ", landed_file string, year int, month int, day int, hour int"

FEED_STATE = _ddl("feed string, cursor timestamp, updated_at timestamp")
STATE_REGIONS = _ddl("state_name string, region string")

STG_EVENT = _ddl(
    "event_id string, event_name string, event_type string, event_locale string, "
    "event_ticketing_id string, event_info string, event_description string, "
    "event_start_datetime timestamp, event_end_local_date date, event_end_datetime timestamp, "
    "event_timezone string, event_status_code string, event_span_multiple_days boolean, "
    "event_legal_age_enforced boolean, event_safeTix_enabled boolean, "
    "event_sales_start_datetime timestamp, event_sales_end_datetime timestamp, "
    "event_start_local_date date, event_promoter string, event_place_city_name string, "
    "event_place_country_name string, event_place_state_name string, "
    "event_place_location_longitude double, event_place_location_latitude double, "
    "event_place_region string"
)
STG_EVENT_PRICES = _ddl(
    "event_id string, event_price_min double, event_price_max double, event_price_type string"
)
STG_EVENT_CLASSIFICATIONS = _ddl(
    "event_id string, event_classification_family boolean, event_classification_genre string, "
    "event_classification_primary boolean"
)
STG_EVENT_PRESALES = _ddl(
    "event_id string, event_presale_startdatetime timestamp, event_presale_enddatetime timestamp, "
    "event_presale_name string"
)
STG_EVENT_VENUES = _ddl(
    "event_id string, venue_id string, venue_name string, venue_postal_code string, venue_city string, "
    "venue_state string, venue_state_code string, venue_country string, venue_country_code string, "
    "venue_latitude double, venue_longitude double, venue_locale string, venue_timezone string, "
    "venue_type string"
)
STG_EVENT_ATTRACTIONS = _ddl(
    "event_id string, attraction_id string, attraction_locale string, attraction_test string, "
    "attraction_type string, attraction_url string, attraction_segment string, attraction_genre string, "
    "attraction_sub_genre string, attraction_type_name string, attraction_subtype string"
)
PROD_EVENT_DETAILS = _ddl(
    STG_EVENT.replace(", event_place_region string", "")
    + ", event_year bigint, event_season string, event_part_of_day string, "
    "event_place_country_region string, event_classification_family boolean, "
    "event_classification_genre string, event_classification_primary boolean, "
    "event_price_min double, event_price_max double, event_price_type string, "
    "event_price_avg_midpoint_price double, presale_total_presales bigint, "
    "presale_first_presale_start timestamp, presale_last_presale_end timestamp, "
    "presale_total_presale_window_days bigint, "
    + STG_EVENT_VENUES[len("event_id string, "):]
)
PROD_EVENT_ATTRACTIONS = _ddl(
    "event_id string, attraction_id string, attraction_artist string, attraction_segments string, "
    "attraction_sub_genre string, attraction_genre string, attraction_subtype string, "
    "attraction_type string, attraction_type_name string"
)

# Staging and mart tables in build order, with their fixed schemas.
TABLE_SCHEMAS = {
    "stg_event": STG_EVENT,
    "stg_event_prices": STG_EVENT_PRICES,
    "stg_event_classifications": STG_EVENT_CLASSIFICATIONS,
    "stg_event_presales": STG_EVENT_PRESALES,
    "stg_event_venues": STG_EVENT_VENUES,
    "stg_event_attractions": STG_EVENT_ATTRACTIONS,
    "prod_event_details": PROD_EVENT_DETAILS,
    "prod_event_attractions": PROD_EVENT_ATTRACTIONS,
}

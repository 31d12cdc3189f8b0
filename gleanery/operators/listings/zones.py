"""Parse zones from lookup responses, validate them and geocode them.

A zone has the format ``0-EU-IT-<province>-<district>-<town>-<block>``. A failed lookup yields a status code instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once, with_columns_no_pushdown
from gleanery.functions.json_objects import parse_json_map, member
from gleanery.operators.keyed import first_per_key

ZONE_KEY = "geoLocationId"

# Sentinel values stored when a lookup has not returned a zone, in addition to ERROR_<HTTP status>.
LOOKUP_STATUSES = (
    "PENDING",
    "TIMEOUT",
    "N/A",
    "TIMEOUT_OR_PARSE_FAIL",
    "CHALLENGE_BLOCKED",
    "CRITICAL_WORKER_ERROR",
)

# Latitude and longitude of the capital of each province on the map.
PROVINCE_CENTRES = {
    "AR": (43.4631, 11.8778),
    "FI": (43.7696, 11.2558),
    "GR": (42.7605, 11.1101),
    "LI": (43.5485, 10.3106),
    "LU": (43.8429, 10.5027),
    "MS": (44.0367, 10.1417),
    "PI": (43.7085, 10.4036),
    "PO": (43.8777, 11.1022),
    "PT": (43.9330, 10.9121),
    "SI": (43.3188, 11.3308),
}


def parse_response_zone() -> Column:
    """Parse a ``zone_responses`` row into a zone, or a status code if the lookup failed."""

    def extract_zone(body: Column) -> Column:
        return (
            F.when(body.isNull(), "TIMEOUT_OR_PARSE_FAIL")
            .when(F.map_contains_key(body, ZONE_KEY), member(body, ZONE_KEY))
            .otherwise("N/A")
        )

    return (
        F.when(F.expr("error = 'worker_crash'"), "CRITICAL_WORKER_ERROR")
        .when(F.expr("error is not null or status is null"), "TIMEOUT_OR_PARSE_FAIL")
        .when(F.expr("status != 200"), F.format_string("ERROR_%d", "status"))
        .when(
            F.col("content_type").contains("application/json"),
            bind_once(parse_json_map("body"), extract_zone),
        )
        .otherwise("CHALLENGE_BLOCKED")
    )


def resolve_zones(responses: DataFrame) -> DataFrame:
    """Return each advert's ``zone`` from its first response, with a count of its distinct ``responses``."""
    parsed = responses.select(
        "id", "seq", parse_response_zone().alias("zone")
    ).distinct()
    return first_per_key(parsed, ["id"], "seq", F.count("*").alias("responses")).drop(
        "seq"
    )


def find_failed_lookups(responses: DataFrame) -> DataFrame:
    """Find adverts whose first lookup failed, with the first valid zone from a later response, if any."""
    parsed = with_columns_no_pushdown(responses, zone=parse_response_zone())
    valid_response = F.when(
        invalid_zone_reason(F.col("zone")).isNull(), F.struct("seq", "zone")
    )
    adverts = parsed.groupBy("id").agg(
        F.min(F.struct("seq", "zone")).alias("first"),
        F.min(valid_response).alias("real"),
    )
    return adverts.filter("not first.seq <=> real.seq").selectExpr(
        "id",
        "first.zone as stored_zone",
        "real.zone as recovered_zone",
        "real is null as needs_retry",
    )


def attach_zones(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each advert's ``zone`` from its first response, or ``PENDING`` if it has no response."""
    first_responses = responses.groupBy("id").agg(
        F.min_by(F.array(parse_response_zone()), "seq").alias("_answer")
    )
    zone = F.expr("if(_answer is null, 'PENDING', _answer[0])")
    return (
        listings.join(first_responses, "id", "left")
        .withColumn("zone", zone)
        .drop("_answer")
    )


def invalid_zone_reason(zone: Column) -> Column:
    """Return the reason a zone is invalid, or null if it is valid."""
    return (
        F.when(zone.isNull(), "no_zone")
        .when(zone.startswith("ERROR"), "zone_error")
        .when(zone.isin(*LOOKUP_STATUSES), "zone_status")
    )


def province(zone: Column | str) -> Column:
    return _zone_token(zone, 3)


def district(zone: Column | str) -> Column:
    return _zone_token(zone, 4)


def _zone_token(zone: Column | str, index: int) -> Column:
    return F.coalesce(F.get(F.split(zone, "-"), index), F.lit("Unknown"))


def geocode_provinces(
    df: DataFrame, centres: Mapping[str, tuple[float, float]] = PROVINCE_CENTRES
) -> DataFrame:
    """Add ``lat`` and ``lon`` for each row's ``province``, dropping rows whose province is not in ``centres``."""
    centre_map = F.create_map(
        *(
            F.lit(item)
            for code, centre in centres.items()
            for item in (code, list(centre))
        )
    )
    centre = F.try_element_at(centre_map, F.col("province"))
    return df.filter(F.col("province").isin(*centres)).withColumns(
        {"lat": centre[0], "lon": centre[1]}
    )

"""Row filters for segments, flights and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail import DEFAULT_CARRIER, DEFAULT_HUBS
from contrail.functions.text import clean_code


def carrier_hub_filter(df: DataFrame, carrier_col="UNIQUE_CARRIER", origin_col="ORIGIN", dest_col="DEST",
                       carrier=DEFAULT_CARRIER, hubs=DEFAULT_HUBS) -> DataFrame:
    """Rows of one carrier with both ends at hubs, compared cleaned, emitted raw; ``None`` skips a condition."""
    if carrier is not None:
        df = df.where(clean_code(carrier_col) == carrier.upper())
    return df if hubs is None else hub_pair_filter(df, origin_col, dest_col, hubs, trim=True)


def hub_pair_filter(df: DataFrame, origin_col="ORIGIN", dest_col="DEST", hubs=DEFAULT_HUBS, trim: bool = False) -> DataFrame:
    """Rows with both ends at hubs, upper-cased; blanks are stripped only with ``trim``."""
    hubs = [h.upper() for h in hubs]

    def norm(c):
        return clean_code(c) if trim else F.upper(F.col(c))

    return df.where(norm(origin_col).isin(hubs) & norm(dest_col).isin(hubs))


def bbox_filter(df: DataFrame, north=50.0, south=24.5, west=-125.0, east=-66.0, lat="lat", lon="lon") -> DataFrame:
    """Positions inside a latitude/longitude box, edges included; null fails."""
    return df.where(F.col(lat).between(south, north) & F.col(lon).between(west, east))


def attribute_filter(df: DataFrame, routes=None, operating_as=None, painted_as=None, flight=None,
                     callsign=None, reg=None) -> DataFrame:
    """Keep records passing every given list (exact, case-sensitive; null never passes).

    ``routes`` is a list of ``ORIG-DEST`` texts or a DataFrame with a
    ``route`` column; a DataFrame is applied as a semi join, so a long route
    list is never pulled to the driver.
    """
    route_key = F.concat_ws("-", F.col("orig_iata"), F.col("dest_iata"))
    route_ok = F.col("orig_iata").isNotNull() & F.col("dest_iata").isNotNull()
    out = df
    for col, values in (("operating_as", operating_as), ("painted_as", painted_as), ("flight", flight),
                        ("callsign", callsign), ("reg", reg)):
        if values is not None:
            out = out.where(F.col(col).isin(list(values)))
    if routes is not None:
        if isinstance(routes, DataFrame):
            keys = routes.select(F.col("route").alias("_route")).distinct()
            out = out.withColumn("_route", F.when(route_ok, route_key)).join(keys, "_route", "left_semi").drop("_route")
        else:
            out = out.where(route_ok & route_key.isin(list(routes)))
    return out


def limit_per_group(df: DataFrame, n: int, pos_col: str = "pos") -> DataFrame:
    """Keep the first ``n`` records of each request by array position."""
    return df.where(F.col(pos_col) < n)

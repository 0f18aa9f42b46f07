"""Geospatial helpers for ``[longitude, latitude]`` positions and bounding boxes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Region:
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        if self.west > self.east or self.south > self.north:
            raise ValueError(
                f"a region runs from west to east and from south to north: {self}"
            )


# Default bounding box for the feed, covering part of North America.
FEED_REGION = Region(west=-126.5625, south=30.448674, east=-61.171875, north=44.087585)
WORLD = Region(west=-180.0, south=-90.0, east=180.0, north=90.0)


def longitude(position: Column | str) -> Column:
    return F.get(position, 0)


def latitude(position: Column | str) -> Column:
    return F.get(position, 1)


def is_position(position: Column | str) -> Column:
    """Return whether both coordinates are non-null."""
    return longitude(position).isNotNull() & latitude(position).isNotNull()


def contains(region: Region, position: Column | str) -> Column:
    """Return whether a position is within the region."""
    longitude_in_range = longitude(position).between(region.west, region.east)
    return longitude_in_range & latitude(position).between(region.south, region.north)


def in_region(region: Region, point: Column | str, place_rings: Column | str) -> Column:
    """Return whether a status is in the region, or null if it has no location.

    Exact coordinates take precedence. If they are missing, fall back to checking whether the bounding
    box of the status's place polygon intersects the region.
    """
    vertices = F.filter(F.flatten(F.array_compact(place_rings)), is_position)
    longitudes = F.transform(vertices, longitude)
    latitudes = F.transform(vertices, latitude)
    place_intersects = (
        (F.array_min(longitudes) <= region.east)
        & (F.array_max(longitudes) >= region.west)
        & (F.array_min(latitudes) <= region.north)
        & (F.array_max(latitudes) >= region.south)
    )
    return F.when(is_position(point), contains(region, point)).otherwise(
        place_intersects
    )

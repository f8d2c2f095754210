"""Distances on a spherical Earth."""

EARTH_RADIUS_KM = 6371


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    distance = f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))"
    return f"IF({lat_a} + {lng_a} + {lat_b} + {lng_b} IS NULL, NULL, {distance})"


def unit_vector(lat: str, lng: str) -> dict[str, str]:
    """Convert a point to x, y and z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": f"cos(radians({lat})) * cos(radians({lng}))",
        "y": f"cos(radians({lat})) * sin(radians({lng}))",
        "z": f"sin(radians({lat}))",
    }

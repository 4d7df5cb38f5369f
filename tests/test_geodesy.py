"""Published distances on the WGS84 ellipsoid, near antipodes too."""

import numpy as np

from wayfarer.functions.geodesy import vincenty_direct, vincenty_inverse

KNOWN = [
    (0, -30, 179.8, 29.9, 19989832.827610),
    (0, 0, 179.5, 0.5, 19936288.578965),
    (0, 0, 179.7, 0.5, 19944127.421),
    (0, 0, 180, 0, 20003931.458625),
    (0, 90, 77, -90, 20003931.458625),
    (0, 0, 179, 0, 6378137 * np.radians(179)),
]


def test_known_distances():
    for lon1, lat1, lon2, lat2, metres in KNOWN:
        assert abs(float(vincenty_inverse(lon1, lat1, lon2, lat2)) - metres) < 1e-3
        assert abs(float(vincenty_inverse(lon2, -lat2, lon1, -lat1)) - metres) < 1e-3


def test_both_methods_agree_where_they_meet():
    rng = np.random.default_rng(1)
    lon, lat, bearing = rng.uniform(-180, 180, 500), rng.uniform(-80, 80, 500), rng.uniform(0, 360, 500)
    # up to 19,900 km a geodesic is the shortest way; the methods change at about 19,100 km
    metres = rng.uniform(18_000_000, 19_900_000, 500)
    assert np.abs(vincenty_inverse(lon, lat, *vincenty_direct(lon, lat, bearing, metres)) - metres).max() < 1e-3


def test_missing_and_equal_positions():
    found = vincenty_inverse([np.nan, 5, 5], [1, 6, 6], [2, 5, 5], [3, 6, np.nan])
    assert np.isnan(found[0]) and found[1] == 0 and np.isnan(found[2])

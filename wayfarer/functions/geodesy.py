"""Distances and offsets on the WGS84 ellipsoid, vectorised with NumPy.

Inverse and direct geodesic problems follow Vincenty (1975), iterated until
the change falls below 1e-12 radians. That iteration fails for nearly antipodal
pairs. Their distance comes from the geodesic's azimuth at the first point: the
longitude it reaches grows with the azimuth, so halving intervals always finds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)


# Pairs further apart than this, in radians on the auxiliary sphere, count as nearly antipodal.
ANTIPODAL = 3.0
# Up to this many metres a distance follows from the straight line between the points.
NEAR = 3000.0


def _antipodal_distance(beta1: np.ndarray, beta2: np.ndarray, lon12: np.ndarray) -> np.ndarray:
    """Metres between nearly antipodal points, from their reduced latitudes and longitude difference (0 to pi).

    Along a geodesic both the distance and the longitude are integrals over the
    arc on the auxiliary sphere (Bessel's equations), here by Gauss's rule.
    """
    f = WGS84_F
    # the first point lies furthest from the equator, to the south
    swap = np.abs(beta1) < np.abs(beta2)
    beta1, beta2 = np.where(swap, beta2, beta1), np.where(swap, beta1, beta2)
    south = np.where(beta1 > 0, -1.0, 1.0)
    beta1, beta2 = np.minimum(beta1 * south, -1e-150), beta2 * south
    nodes, weights = np.polynomial.legendre.leggauss(24)

    def reached(azimuth):
        sin0 = np.sin(azimuth) * np.cos(beta1)
        k2 = (1 - sin0**2) * (1 / (1 - f) ** 2 - 1)
        east = np.sqrt(np.maximum((np.cos(azimuth) * np.cos(beta1)) ** 2 + np.cos(beta2) ** 2 - np.cos(beta1) ** 2, 0))
        north = np.cos(azimuth) * np.cos(beta1)
        sigma1, sigma2 = np.arctan2(np.sin(beta1), north), np.arctan2(np.sin(beta2), east)
        omega = np.arctan2(sin0 * np.sin(beta2), east) - np.arctan2(sin0 * np.sin(beta1), north)
        half = (sigma2 - sigma1) / 2
        root = np.sqrt(1 + k2[:, None] * np.sin((sigma1 + sigma2)[:, None] / 2 + half[:, None] * nodes) ** 2)
        lag = half * (((2 - f) / (1 + (1 - f) * root)) @ weights)
        return omega - f * sin0 * lag, WGS84_B * half * (root @ weights)

    low, high = np.zeros_like(lon12), np.full_like(lon12, np.pi)
    for _ in range(64):
        middle = (low + high) / 2
        short = reached(middle)[0] < lon12
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    along_equator = (beta1 > -1e-15) & (lon12 <= (1 - f) * np.pi)
    return np.where(along_equator, WGS84_A * lon12, reached(high)[1])


def _through_earth(lon1, lat1, lon2, lat2) -> np.ndarray:
    """Metres on the straight line between points given in degrees."""
    e2, ends = WGS84_F * (2 - WGS84_F), []
    for lon, lat in ((lon1, lat1), (lon2, lat2)):
        lon, lat = np.radians(lon), np.radians(lat)
        sin, cos = np.sin(lat), np.cos(lat)
        normal = WGS84_A / np.sqrt(1 - e2 * sin**2)
        ends.append((normal * cos * np.cos(lon), normal * cos * np.sin(lon), normal * (1 - e2) * sin))
    return np.sqrt(sum((a - b) ** 2 for a, b in zip(*ends, strict=True)))


def vincenty_inverse(lon1, lat1, lon2, lat2, max_iter: int = 200) -> np.ndarray:
    """Metres between points given in degrees; NaN where an input is NaN.

    Up to ``NEAR`` metres the ground curves like a sphere, to less than a micrometre,
    and the straight line gives the distance without iterating.
    """
    lon1, lat1, lon2, lat2 = np.broadcast_arrays(*(np.asarray(v, dtype=np.float64) for v in (lon1, lat1, lon2, lat2)))
    with np.errstate(invalid="ignore"):
        straight = _through_earth(lon1, lat1, lon2, lat2)
        near = straight <= NEAR
    metres = np.asarray(straight * (1 + straight**2 / (24 * WGS84_A * WGS84_B)))
    if not near.all():
        metres[~near] = _iterated(*(v[~near] for v in (lon1, lat1, lon2, lat2)), max_iter)
    return metres


def _iterated(lon1, lat1, lon2, lat2, max_iter: int) -> np.ndarray:
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    L = np.radians(lon2 - lon1)
    L = (L + np.pi) % (2 * np.pi) - np.pi
    U1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    U2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    far = np.asarray(sinU1 * sinU2 + cosU1 * cosU2 * np.cos(L) < np.cos(ANTIPODAL))
    active = ~far & np.isfinite(L + U1 + U2)
    sin_sigma = np.zeros_like(L)
    cos_sigma = np.ones_like(L)
    sigma = np.zeros_like(L)
    cos2_alpha = np.ones_like(L)
    cos_2sm = np.zeros_like(L)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sin_lam, cos_lam = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cosU2 * sin_lam) ** 2 + (cosU1 * sinU2 - sinU1 * cosU2 * cos_lam) ** 2)
            cs = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
            sg = np.arctan2(ss, cs)
            sin_alpha = np.where(ss == 0, 0.0, cosU1 * cosU2 * sin_lam / ss)
            c2a = 1 - sin_alpha**2
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * sinU1 * sinU2 / c2a)
            C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            lam_new = L + (1 - C) * f * sin_alpha * (sg + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm**2)))
            sin_sigma = np.where(active, ss, sin_sigma)
            cos_sigma = np.where(active, cs, cos_sigma)
            sigma = np.where(active, sg, sigma)
            cos2_alpha = np.where(active, c2a, cos2_alpha)
            cos_2sm = np.where(active, c2sm, cos_2sm)
            done = np.abs(lam_new - lam) <= 1e-12
            lam = np.where(active, lam_new, lam)
            active &= ~done
            if not active.any():
                break
        u2 = cos2_alpha * (a * a - b * b) / (b * b)
        A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
        B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        dsig = (
            B
            * sin_sigma
            * (
                cos_2sm
                + B
                / 4
                * (cos_sigma * (-1 + 2 * cos_2sm**2) - B / 6 * cos_2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sm**2))
            )
        )
        dist = b * A * (sigma - dsig)
    dist = np.where(np.isnan(L + U1 + U2), np.nan, dist)
    if far.any():
        dist[far] = _antipodal_distance(U1[far], U2[far], np.abs(L[far]))
    return dist


def vincenty_direct(lon, lat, bearing_deg, dist_m):
    """Destination (lon, lat) in degrees from a start point, bearing and distance."""
    lon, lat, bearing_deg, dist_m = np.broadcast_arrays(
        *(np.asarray(v, dtype=np.float64) for v in (lon, lat, bearing_deg, dist_m))
    )
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    alpha1 = np.radians(bearing_deg)
    sin_a1, cos_a1 = np.sin(alpha1), np.cos(alpha1)
    tanU1 = (1 - f) * np.tan(np.radians(lat))
    cosU1 = 1 / np.sqrt(1 + tanU1**2)
    sinU1 = tanU1 * cosU1
    sigma1 = np.arctan2(tanU1, cos_a1)
    sin_alpha = cosU1 * sin_a1
    cos2_alpha = 1 - sin_alpha**2
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    sigma = dist_m / (b * A)
    for _ in range(200):
        cos_2sm = np.cos(2 * sigma1 + sigma)
        sin_s, cos_s = np.sin(sigma), np.cos(sigma)
        dsig = (
            B
            * sin_s
            * (cos_2sm + B / 4 * (cos_s * (-1 + 2 * cos_2sm**2) - B / 6 * cos_2sm * (-3 + 4 * sin_s**2) * (-3 + 4 * cos_2sm**2)))
        )
        new = dist_m / (b * A) + dsig
        if np.all(np.abs(new - sigma) <= 1e-12):
            sigma = new
            break
        sigma = new
    sin_s, cos_s = np.sin(sigma), np.cos(sigma)
    cos_2sm = np.cos(2 * sigma1 + sigma)
    tmp = sinU1 * sin_s - cosU1 * cos_s * cos_a1
    lat2 = np.arctan2(sinU1 * cos_s + cosU1 * sin_s * cos_a1, (1 - f) * np.sqrt(sin_alpha**2 + tmp**2))
    lam = np.arctan2(sin_s * sin_a1, cosU1 * cos_s - sinU1 * sin_s * cos_a1)
    C = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
    L = lam - (1 - C) * f * sin_alpha * (sigma + C * sin_s * (cos_2sm + C * cos_s * (-1 + 2 * cos_2sm**2)))
    lon2 = lon + np.degrees(L)
    lon2 = (lon2 + 180.0) % 360.0 - 180.0
    return lon2, np.degrees(lat2)


@F.arrow_udf(T.DoubleType())
def _distance_udf(lon1: pa.Array, lat1: pa.Array, lon2: pa.Array, lat2: pa.Array) -> pa.Array:
    cols = [c.to_numpy(zero_copy_only=False).astype(np.float64) for c in (lon1, lat1, lon2, lat2)]
    d = vincenty_inverse(*cols)
    return pa.array(d, mask=np.isnan(d))


def geodesic_distance(lon1, lat1, lon2, lat2) -> Column:
    """Metres between two positions on the WGS84 ellipsoid; null if any input is."""
    cols = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in (lon1, lat1, lon2, lat2)]
    return _distance_udf(*cols)

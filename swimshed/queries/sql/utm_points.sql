-- Easting and northing of each row of a table `points` (srid, x, y), with WGS84's numeric Krüger factors.
WITH conformal AS (
    SELECT *, radians(x - (srid % 100 * 6 - 183)) AS turn,
           sinh(asinh(tan(radians(y))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(y)))) AS t
    FROM (SELECT DISTINCT srid, x, y FROM points)
), sphere AS (
    SELECT *, atan2(t, cos(turn)) AS xi, asinh(sin(turn) / sqrt(t * t + cos(turn) ** 2)) AS eta,
           [8.377318206244698e-4, 7.608527773572307e-7, 1.197645503329453e-9,
            2.429170607201359e-12, 5.711757677865804e-15] AS factors
    FROM conformal
)
SELECT srid, x, y,
       500000 + 0.9996e0 * 6367449.145823415e0
           * (eta + list_sum(list_transform(factors, lambda f, j: f * cos(2 * j * xi) * sinh(2 * j * eta)))) AS east,
       CASE WHEN srid > 32700 THEN 1e7 ELSE 0 END + 0.9996e0 * 6367449.145823415e0
           * (xi + list_sum(list_transform(factors, lambda f, j: f * sin(2 * j * xi) * cosh(2 * j * eta)))) AS north
FROM sphere

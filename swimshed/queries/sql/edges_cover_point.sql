-- An aggregate over a shape's edges: whether lon, lat lies on one, or below an odd number of them.
bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
        AND lon BETWEEN least(x1, x2) AND greatest(x1, x2) AND lat BETWEEN least(y1, y2) AND greatest(y1, y2))
OR count_if((x1 <= lon) != (x2 <= lon) AND y1 + (lon - x1) * (y2 - y1) / (x2 - x1) > lat) % 2 = 1

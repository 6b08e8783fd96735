-- An aggregate: the zone at the centre of a group's boxes.
(floor(((min(xmin) + max(xmax)) / 2 + 180) / 6) + 1
    + CASE WHEN min(ymin) + max(ymax) < 0 THEN 32700 ELSE 32600 END)::INT

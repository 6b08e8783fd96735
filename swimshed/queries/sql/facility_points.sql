SELECT * EXCLUDE (geometry),
       (geometry -> 'coordinates' ->> 0)::DOUBLE AS lon, (geometry -> 'coordinates' ->> 1)::DOUBLE AS lat
FROM facilities

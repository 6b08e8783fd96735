WITH shapes AS (
    SELECT catchment_id AS id,
           (CASE WHEN (geometry ->> 'type') = 'Polygon' THEN '[' || (geometry ->> 'coordinates') || ']'
                 ELSE geometry ->> 'coordinates' END)::JSON::DOUBLE[][][][] AS shape
    FROM catchments
)
SELECT * FROM $ring_edges

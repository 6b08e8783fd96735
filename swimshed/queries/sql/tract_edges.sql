WITH shapes AS (SELECT geoid AS id, geometry AS shape FROM tract_shapes) SELECT * FROM $ring_edges

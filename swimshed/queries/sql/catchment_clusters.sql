WITH left_edges AS MATERIALIZED $catchment_edges, right_edges AS (FROM left_edges), listed AS $listed_catchments,
links AS MATERIALIZED (
    SELECT left_id AS a, right_id AS b
    FROM $contacts JOIN listed l ON l.catchment_id = left_id JOIN listed r ON r.catchment_id = right_id
    WHERE l.metro_key = r.metro_key
)
SELECT catchment_id, metro_key, component AS cluster_id, count(*) OVER cluster AS cluster_size,
       count(DISTINCT club_name) OVER cluster AS club_count
FROM listed JOIN $least_connected ON node = catchment_id WINDOW cluster AS (PARTITION BY component)

"""DuckDB SQL reference queries over a `documents` view, used to validate the Spark implementations."""

REPEATED_PASSAGES = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents),
blocks AS (
    SELECT doc_id, first, substring(digits, 2 * first + 1, 2 * 455) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 199, 256)) AS first FROM texts)),
windows AS (
    SELECT doc_id, first + shift AS place, md5_number(substring(digits, 2 * shift + 1, 400)) AS content
    FROM (SELECT *, unnest(range(length(digits) // 2 - 199)) AS shift FROM blocks)),
copies AS (
    SELECT doc_id, place, row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_later
    FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
steps AS (
    SELECT *, lag(place) OVER (PARTITION BY doc_id ORDER BY place) AS previous,
              lag(place) OVER (PARTITION BY doc_id, is_later ORDER BY place) AS previous_alike
    FROM copies),
removed AS (
    SELECT doc_id, max(place) + 200 AS last_end,
           sum(least(place - previous, 200)) AS n_removed,
           sum(least(place - previous_alike, 200)) FILTER (is_later) AS n_removed_later,
           list([coalesce(previous + 200, 0), place] ORDER BY place)
               FILTER (previous IS NULL OR place > previous + 200) AS gaps
    FROM steps GROUP BY doc_id)
SELECT doc_id, n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed, coalesce(len(gaps), 0) AS n_spans,
       sha256(unhex(array_to_string(
           [digits[2 * gap[1] + 1:2 * gap[2]] FOR gap IN list_append(gaps, [coalesce(last_end, 0), n_bytes])], ''
       ))) AS kept_sha256,
       coalesce(n_removed_later, 0)::BIGINT AS n_removed_later
FROM texts LEFT JOIN removed USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM words WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON member = links.doc_id)
SELECT doc_id, min(member) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

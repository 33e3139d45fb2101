-- Every landed file row classified: read as a document, and current version of its path (DuckDB).
WITH landed AS (
  SELECT 'member' AS source, file_id, path, landed_at FROM member_files
  UNION ALL SELECT 'body', file_id, path, landed_at FROM body_files
  UNION ALL SELECT 'vote', file_id, path, landed_at FROM vote_files
), ranked AS (
  SELECT *,
    first_value(file_id) OVER (PARTITION BY source, path ORDER BY landed_at DESC, file_id DESC) AS current_id
  FROM landed
)
SELECT source, file_id, path,
  regexp_extract(path, '[^/]*$', 0) AS base_name,
  ends_with(path, '.json') AND NOT contains(path, 'Zone.Identifier') AS is_document,
  file_id = current_id AS is_current,
  CASE WHEN file_id <> current_id THEN current_id END AS superseded_by
FROM ranked

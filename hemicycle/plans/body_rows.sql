-- Current GP and PARPOL body documents as typed rows with their landing time (DuckDB);
-- an unreadable document raises an error.
WITH latest AS (
  SELECT file_id, path, landed_at, content FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM body_files WHERE ends_with(path, '.json') AND NOT contains(path, 'Zone.Identifier'))
  WHERE rn = 1
), docs AS (
  SELECT file_id, path, landed_at, CASE WHEN json_valid(content) THEN content::JSON END AS j FROM latest
), checked AS (
  SELECT file_id, path, landed_at,
    CASE WHEN j IS NULL OR coalesce(json_type(j, '$.organe'), '') <> 'OBJECT'
              OR (json_type(j, '$.organe.lieu') = 'OBJECT' AND json_type(j, '$.organe.lieu.region') = 'NULL')
         THEN error('unreadable body document: ' || path) ELSE j END AS j
  FROM docs
)
SELECT file_id, path, landed_at,
  json_extract_string(j, '$.organe.uid') AS uid,
  json_extract_string(j, '$.organe.codeType') AS codeType,
  json_extract_string(j, '$.organe.libelle') AS libelle,
  json_extract_string(j, '$.organe.libelleAbrege') AS libelleAbrege,
  json_extract_string(j, '$.organe.libelleAbrev') AS libelleAbrev,
  json_extract_string(j, '$.organe.regime') AS regime,
  TRY_CAST(json_extract_string(j, '$.organe.legislature') AS INTEGER) AS legislature,
  CASE WHEN json_type(j, '$.organe.lieu') = 'OBJECT' THEN json_extract_string(j, '$.organe.lieu.region.libelle') END AS region,
  CASE WHEN json_type(j, '$.organe.lieu') = 'OBJECT' THEN json_extract_string(j, '$.organe.lieu.departement.libelle') END AS departement
FROM checked
WHERE json_extract_string(j, '$.organe.codeType') IN ('GP', 'PARPOL')

-- Current accepted vote documents flattened to one row per voter entry (DuckDB).
WITH latest AS (
  SELECT file_id, path, content FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn FROM vote_files)
  WHERE rn = 1 AND ends_with(path, '.json')
), texts AS (
  SELECT file_id, CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS t FROM latest
), docs AS (
  SELECT file_id, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM texts
), groups AS (
  SELECT file_id, j,
    CASE json_type(j, '$.scrutin.ventilationVotes.organe.groupes.groupe')
      WHEN 'ARRAY' THEN json_extract(j, '$.scrutin.ventilationVotes.organe.groupes.groupe[*]')
      WHEN 'OBJECT' THEN [json_extract(j, '$.scrutin.ventilationVotes.organe.groupes.groupe')]
      ELSE []::JSON[] END AS gs
  FROM docs
), checked_docs AS (
  SELECT file_id, j, gs,
    CASE WHEN j IS NULL THEN 'unparsable'
         WHEN coalesce(json_type(j, '$.scrutin'), '') <> 'OBJECT' THEN 'no_root'
         WHEN json_type(j, '$.scrutin.titre') = 'NULL'
           OR json_type(j, '$.scrutin.ventilationVotes') = 'NULL'
           OR json_type(j, '$.scrutin.ventilationVotes.organe') = 'NULL'
           OR json_type(j, '$.scrutin.ventilationVotes.organe.groupes') = 'NULL'
           OR json_type(j, '$.scrutin.ventilationVotes.organe.groupes.groupe') = 'NULL'
           OR len(list_filter(gs, lambda g: json_type(g, '$.vote') = 'NULL'
                                  OR json_type(g, '$.vote.decompteNominatif') = 'NULL')) > 0
         THEN 'explicit_null' END AS reason
  FROM groups
), accepted AS (SELECT * FROM checked_docs WHERE reason IS NULL
), one_group AS (
  SELECT file_id, j, unnest(list_filter(gs, lambda g: json_type(g) <> 'NULL')) AS g FROM accepted
), voter_lists AS (
  SELECT file_id, j, g, unnest([
      {'position': 'pour', 'vs': CASE json_type(g, '$.vote.decompteNominatif.pours.votant') WHEN 'ARRAY' THEN json_extract(g, '$.vote.decompteNominatif.pours.votant[*]') WHEN 'OBJECT' THEN [json_extract(g, '$.vote.decompteNominatif.pours.votant')] ELSE []::JSON[] END},
      {'position': 'contre', 'vs': CASE json_type(g, '$.vote.decompteNominatif.contres.votant') WHEN 'ARRAY' THEN json_extract(g, '$.vote.decompteNominatif.contres.votant[*]') WHEN 'OBJECT' THEN [json_extract(g, '$.vote.decompteNominatif.contres.votant')] ELSE []::JSON[] END},
      {'position': 'abstention', 'vs': CASE json_type(g, '$.vote.decompteNominatif.abstentions.votant') WHEN 'ARRAY' THEN json_extract(g, '$.vote.decompteNominatif.abstentions.votant[*]') WHEN 'OBJECT' THEN [json_extract(g, '$.vote.decompteNominatif.abstentions.votant')] ELSE []::JSON[] END},
      {'position': 'nonVotant', 'vs': CASE json_type(g, '$.vote.decompteNominatif.nonVotants.votant') WHEN 'ARRAY' THEN json_extract(g, '$.vote.decompteNominatif.nonVotants.votant[*]') WHEN 'OBJECT' THEN [json_extract(g, '$.vote.decompteNominatif.nonVotants.votant')] ELSE []::JSON[] END}
  ], recursive := true)
  FROM one_group
), voters AS (
  SELECT file_id, j, g, position, unnest(list_filter(vs, lambda v: json_type(v) <> 'NULL')) AS v FROM voter_lists
)
SELECT file_id,
  json_extract_string(j, '$.scrutin.uid') AS uid_scrutin,
  try_strptime(json_extract_string(j, '$.scrutin.dateScrutin'), '%Y-%m-%d')::DATE AS dateScrutin,
  regexp_replace(json_extract_string(j, '$.scrutin.titre'), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS titre,
  json_extract_string(g, '$.organeRef') AS organeRef_groupe,
  json_extract_string(v, '$.acteurRef') AS acteurRef,
  json_extract_string(v, '$.mandatRef') AS mandatRef,
  position AS vote_position,
  CASE WHEN json_extract_string(v, '$.parDelegation') IS NOT NULL THEN json_extract_string(v, '$.parDelegation') = 'true' END AS parDelegation,
  TRY_CAST(json_extract_string(v, '$.numPlace') AS INTEGER) AS numPlace
FROM voters

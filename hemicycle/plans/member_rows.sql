-- Current accepted member documents as typed rows with their landing time (DuckDB).
WITH latest AS (
  SELECT file_id, path, landed_at, content FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn FROM member_files)
  WHERE rn = 1 AND ends_with(path, '.json')
), docs AS (
  SELECT file_id, path, landed_at, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM (
    SELECT file_id, path, landed_at,
      CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS t FROM latest)
), with_mandates AS (
  SELECT *, list_filter(
      CASE WHEN json_type(j, '$.acteur.mandats.mandat') = 'ARRAY' THEN json_extract(j, '$.acteur.mandats.mandat[*]')
           WHEN coalesce(json_type(j, '$.acteur.mandats.mandat'), 'NULL') = 'NULL' THEN []::JSON[]
           ELSE [json_extract(j, '$.acteur.mandats.mandat')] END,
      lambda m: json_type(m) <> 'NULL') AS mandates
  FROM docs
), checked_docs AS (
  SELECT *, CASE
      WHEN j IS NULL THEN 'unparsable'
      WHEN coalesce(json_type(j, '$.acteur'), '') <> 'OBJECT' THEN 'no_root'
      WHEN json_type(j, '$.acteur.uid') = 'NULL' OR json_type(j, '$.acteur.etatCivil') = 'NULL'
        OR json_type(j, '$.acteur.etatCivil.ident') = 'NULL' OR json_type(j, '$.acteur.profession') = 'NULL'
        OR json_type(j, '$.acteur.profession.socProcINSEE') = 'NULL' OR json_type(j, '$.acteur.mandats') = 'NULL'
        OR json_type(j, '$.acteur.mandats.mandat') = 'NULL'
        OR len(list_filter(mandates, lambda m: json_type(m, '$.organes') = 'NULL')) > 0
      THEN 'explicit_null' END AS reason
  FROM with_mandates
), refs AS (
  SELECT *,
    list_transform(mandates, lambda m: {'kind': json_extract_string(m, '$.typeOrgane'),
      'refs': list_filter(
        CASE WHEN json_type(m, '$.organes.organeRef') = 'ARRAY' THEN json_extract_string(m, '$.organes.organeRef[*]')
             ELSE [json_extract_string(m, '$.organes.organeRef')] END,
        lambda r: starts_with(r, 'PO'))}) AS per_mandate
  FROM checked_docs WHERE reason IS NULL
)
SELECT file_id, path, landed_at,
  json_extract_string(j, '$.acteur.uid."#text"') AS uid,
  json_extract_string(j, '$.acteur.etatCivil.ident.prenom') AS prenom,
  json_extract_string(j, '$.acteur.etatCivil.ident.nom') AS nom,
  json_extract_string(j, '$.acteur.profession.libelleCourant') AS profession,
  json_extract_string(j, '$.acteur.profession.socProcINSEE.catSocPro') AS catSocPro,
  json_extract_string(j, '$.acteur.uri_hatvp') AS uri_hatvp,
  flatten(list_transform(list_filter(per_mandate, lambda x: x.kind = 'GP'), lambda x: x.refs))[-1] AS id_gp,
  flatten(list_transform(list_filter(per_mandate, lambda x: x.kind = 'PARPOL'), lambda x: x.refs))[-1] AS id_par_pol,
  len(mandates)::INTEGER AS nb_mandats
FROM refs

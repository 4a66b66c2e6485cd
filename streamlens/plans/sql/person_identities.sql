-- Identifiers joined into persons by the starts that report them together.
WITH RECURSIVE ids AS (
  SELECT start_id, t.id_type, t.id_value
  FROM app_starts, LATERAL (VALUES ('uid', uid), ('imei', imei), ('mac', mac), ('idfa', idfa)) t(id_type, id_value)
  WHERE t.id_value <> ''
), firsts AS (SELECT id_type, id_value, min(start_id) AS first_id FROM ids GROUP BY ALL),
links AS (
  SELECT DISTINCT start_id AS a, first_id AS b FROM ids JOIN firsts USING (id_type, id_value)
), ends AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
  SELECT a AS node, a AS root FROM ends
  UNION
  SELECT e.b, r.root FROM reach r JOIN ends e ON e.a = r.node WHERE r.root < e.b
)
SELECT id_type, id_value, min(root) AS person_id FROM firsts JOIN reach ON node = first_id GROUP BY ALL

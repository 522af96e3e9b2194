-- Connected components of fault_ids linked by a shared customer or a shared known premises.
WITH RECURSIVE links AS (
  SELECT DISTINCT fault_id, 'u' || user_id AS k FROM source_data
  WHERE fault_id IS NOT NULL AND user_id IS NOT NULL
  UNION
  SELECT DISTINCT fault_id, 'p' || to_json([province, city, detail]) AS k FROM source_data
  WHERE fault_id IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL AND detail IS NOT NULL
    AND detail <> '未知地址'
), anchors AS (
  SELECT k, min(fault_id) AS anchor FROM links GROUP BY k
), edges AS (
  SELECT DISTINCT l.fault_id AS x, a.anchor AS y FROM links l JOIN anchors a USING (k) WHERE l.fault_id <> a.anchor
  UNION
  SELECT DISTINCT a.anchor AS x, l.fault_id AS y FROM links l JOIN anchors a USING (k) WHERE l.fault_id <> a.anchor
), labels(node, label) AS (
  SELECT DISTINCT fault_id, fault_id FROM source_data WHERE fault_id IS NOT NULL
  UNION
  SELECT e.y, l.label FROM labels l JOIN edges e ON l.node = e.x WHERE l.label < e.y
), clusters AS (
  SELECT node AS fault_id, min(label) AS cluster_id FROM labels GROUP BY node
)
SELECT fault_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters

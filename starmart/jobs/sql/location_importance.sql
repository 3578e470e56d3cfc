WITH RECURSIVE starts AS (
  SELECT pulocationid, count(*) AS trips FROM stored_fact GROUP BY pulocationid
),
moves AS (
  SELECT f.pulocationid AS a, dolocationid AS b, count(*) / max(trips) AS part
  FROM stored_fact f JOIN starts USING (pulocationid) GROUP BY f.pulocationid, dolocationid
),
places AS (
  SELECT pulocationid AS locationid FROM stored_fact UNION SELECT dolocationid FROM stored_fact
),
-- the whole matrix of moves between locations
chance AS (
  SELECT s.locationid AS a, e.locationid AS b,
         CASE WHEN s.locationid IN (SELECT a FROM moves) THEN 0.85 * coalesce(part, 0) + 0.15 / (SELECT count(*) FROM places)
              ELSE 1.0 / (SELECT count(*) FROM places) END AS part
  FROM places s CROSS JOIN places e LEFT JOIN moves m ON m.a = s.locationid AND m.b = e.locationid
),
walk AS (
  SELECT 0 AS step, locationid, CAST(1.0 / (SELECT count(*) FROM places) AS DOUBLE) AS share FROM places
  UNION ALL
  SELECT step + 1, b, sum(share * part) FROM walk JOIN chance ON a = locationid WHERE step < 100 GROUP BY step, b
)
SELECT locationid, share FROM walk WHERE step = 100

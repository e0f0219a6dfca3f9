WITH u AS (
  SELECT *, row_number() OVER () AS urow FROM shop_users
  WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), d AS (
  SELECT * FROM distribution_centers WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
  SELECT u.urow, u.id AS user_id, d.id AS distribution_center_id, d.name AS dc_name,
         6371 * acos(greatest(-1.0, least(1.0,
            cos(radians(u.latitude)) * cos(radians(d.latitude)) * cos(radians(d.longitude) - radians(u.longitude))
            + sin(radians(u.latitude)) * sin(radians(d.latitude))))) AS distance_in_kms
  FROM u CROSS JOIN d
)
SELECT user_id, distribution_center_id, dc_name, distance_in_kms FROM (
  SELECT *, row_number() OVER (PARTITION BY urow ORDER BY distance_in_kms, distribution_center_id) AS rn FROM pairs
) WHERE rn = 1

WITH shares(country, share) AS (VALUES ('Valdoria', 0.75::DOUBLE), ('Estmark', 0.25::DOUBLE)),
weighed AS (
  SELECT a.*, share * population / sum(population) OVER (PARTITION BY country) AS w
  FROM postal_areas a JOIN shares USING (country) WHERE population > 0
),
summed AS (SELECT *, sum(w) OVER (ORDER BY postal_code) AS upper FROM weighed),
ids AS (SELECT DISTINCT id FROM shop_users WHERE id IS NOT NULL),
draws AS (
  SELECT id, CAST('0x' || substr(md5('42:' || id), 1, 13) AS BIGINT) / 4503599627370496.0::DOUBLE * (SELECT max(upper) FROM summed) AS x
  FROM ids
)
SELECT id AS user_id, postal_code, city, state, country, latitude, longitude
FROM (SELECT id, min(postal_code) AS postal_code FROM draws JOIN summed ON upper > x GROUP BY id) JOIN postal_areas USING (postal_code)

SELECT user_id, row_number() OVER (ORDER BY h, user_id) AS sample_rank FROM (
  SELECT id AS user_id, md5('42:' || CAST(id AS VARCHAR)) AS h FROM (SELECT DISTINCT id FROM shop_users WHERE id IS NOT NULL)
  ORDER BY h, user_id LIMIT 1000
)

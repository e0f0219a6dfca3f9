SELECT id AS user_id, first_name, last_name, email, gender, CAST(age AS BIGINT) AS age, state, street_address,
       postal_code, city, country, latitude, longitude, traffic_source, created_at, updated_at
FROM shop_users WHERE id IS NOT NULL

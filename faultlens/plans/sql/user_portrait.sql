-- Mood-bearing tickets numbered by province and customer.
SELECT user_id, user_number, province, detail, mood,
       row_number() OVER (ORDER BY province, user_id, user_number, detail, mood) AS id
FROM source_data WHERE mood <> '无'

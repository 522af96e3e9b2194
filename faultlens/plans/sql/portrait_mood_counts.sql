-- Mood-bearing tickets and distinct customers per province and mood.
SELECT province, mood, count(*) AS tickets, count(DISTINCT user_id) AS users
FROM source_data WHERE mood <> '无' GROUP BY province, mood

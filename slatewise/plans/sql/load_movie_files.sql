SELECT 'ratings' AS source, movie_id, user_id, rating, NULL::VARCHAR AS name, NULL::INTEGER AS ranking FROM movie_ratings
UNION ALL SELECT 'genres', movie_id, NULL, NULL, nullif(genre, ''), NULL FROM movie_genres
UNION ALL SELECT 'actors', movie_id, NULL, NULL, nullif(regexp_replace(actor_id, '[^\x{0}-\x{FF}]', '?', 'g'), ''), ranking
FROM movie_actors

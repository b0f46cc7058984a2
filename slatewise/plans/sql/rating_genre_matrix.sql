WITH by_movie AS (SELECT movie_id, list(genre) AS genres FROM movie_genres WHERE genre IS NOT NULL GROUP BY movie_id),
flagged AS (
    SELECT movie_id, string_agg(list_contains(genres, genre)::INTEGER::VARCHAR, '' ORDER BY genre) AS genre_flags
    FROM by_movie, (SELECT DISTINCT genre FROM movie_genres WHERE genre IS NOT NULL) GROUP BY movie_id
)
SELECT user_id, movie_id, rating, (rating > avg(rating) OVER ())::INTEGER AS liked, genre_flags
FROM finite_ratings JOIN flagged USING (movie_id)

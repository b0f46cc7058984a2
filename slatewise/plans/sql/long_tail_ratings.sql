SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS movie_count, (rating > avg(rating) OVER ())::INTEGER AS liked
    FROM finite_ratings
)
QUALIFY row_number() OVER (ORDER BY movie_count, movie_id, user_id, rating) <= count(*) OVER () // 20

WITH pairs AS (SELECT DISTINCT user_id, movie_id FROM finite_ratings),
attributes AS (
    SELECT movie_id, 'actor.' || actor_id AS feature FROM movie_actors WHERE actor_id IS NOT NULL
    UNION SELECT movie_id, 'genre.' || genre FROM movie_genres WHERE genre IS NOT NULL
),
features AS (
    SELECT *, unnest(['user.' || user_id, 'movie.' || movie_id]) AS feature FROM pairs
    UNION ALL SELECT user_id, movie_id, feature FROM pairs JOIN attributes USING (movie_id)
),
vocabulary AS (
    SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS feature_index, count(*) OVER () AS n_features
    FROM (SELECT feature FROM features UNION SELECT feature FROM attributes)
)
SELECT * FROM features JOIN vocabulary USING (feature)

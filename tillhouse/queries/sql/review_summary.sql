SELECT
    restaurant_id,
    month_start,
    count(*) AS orders,
    count(review_rating) AS reviews,
    avg(review_rating) AS avg_rating,
    count(*) FILTER (review_rating = 1) AS one_star,
    count(*) FILTER (review_rating = 2) AS two_star,
    count(*) FILTER (review_rating = 3) AS three_star,
    count(*) FILTER (review_rating = 4) AS four_star,
    count(*) FILTER (review_rating = 5) AS five_star,
    count(*) FILTER (review_rating < 1 OR review_rating > 5) AS out_of_range,
    count(*) FILTER (trim(review_message, E' \t\r\n') <> '') AS written_reviews
FROM {{sales}}
GROUP BY ALL

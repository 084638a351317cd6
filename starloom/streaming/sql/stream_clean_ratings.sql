SELECT movie_id, user_id, date, rating, feed_id, received_at FROM clean_feed

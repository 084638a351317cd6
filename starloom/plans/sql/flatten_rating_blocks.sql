SELECT * FROM flat_ratings

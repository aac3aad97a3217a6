-- Every delivered trip row as stored.
SELECT * FROM trips

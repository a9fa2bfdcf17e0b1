-- Buyer cities longer than 50 characters after dropping trailing spaces.
SELECT customer_id, city, CAST(length(rtrim(city, ' ')) AS INTEGER) AS text_length
FROM buyers WHERE length(rtrim(city, ' ')) > 50

-- An example script for `tillmark sql`: questions for a weekly look at the warehouse.

-- Later statements can use a view; it ends with the script.
CREATE TEMPORARY VIEW slipping AS
SELECT * FROM customer_segments WHERE segment IN ('At Risk', 'Can\'t Lose Them');

-- How much do the good customers who have gone quiet stand for?
SELECT segment, count(*) AS customers, sum(monetary) AS spend, min(recency) AS fewest_days_away
FROM slipping
GROUP BY segment;

-- Where did they buy?
SELECT country, sum(spend) AS spend, count(*) AS customers
FROM (SELECT customer_id, country, sum(total_price) AS spend FROM transactions GROUP BY ALL)
LEFT SEMI JOIN slipping USING (customer_id)
GROUP BY country;

-- Which months have lines that lack a number, a product or a country?
SELECT trunc(to_date(invoice_date), 'month') AS month,
       count_if(invoice_no IS NULL) AS unnumbered,
       count_if(stock_code IS NULL) AS without_product,
       count_if(country IS NULL) AS without_country
FROM transactions
GROUP BY ALL;

-- Who has spent money but could not be scored?
SELECT customer_id, monetary FROM rfm_values LEFT ANTI JOIN customer_segments USING (customer_id);

-- A script for `tillmark sql` that recomputes the customer values from the stored lines.

-- Emptying the table first makes the script safe to repeat; the insert alone would be refused.
TRUNCATE TABLE rfm_values;

-- Recency counts from the day after the latest sale of all, including those of dropped customers.
INSERT INTO rfm_values (customer_id, recency, frequency, monetary, last_purchase_date)
SELECT customer_id,
       datediff((SELECT to_date(max(invoice_date)) FROM transactions), last_purchase_date) + 1,
       frequency,
       monetary,
       last_purchase_date
FROM (
    SELECT customer_id,
           count(DISTINCT invoice_no) AS frequency,
           sum(total_price) AS monetary,
           to_date(max(invoice_date)) AS last_purchase_date
    FROM transactions
    GROUP BY customer_id
)
WHERE monetary > 0;

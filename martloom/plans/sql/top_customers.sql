-- with: customers_by_revenue
SELECT customer_id, position, customer_name, total_revenue,
       '$' || round(total_revenue * 0.001, 1) || 'k' AS revenue_label
FROM customers_by_revenue
WHERE position <= 10 AND total_revenue > 0

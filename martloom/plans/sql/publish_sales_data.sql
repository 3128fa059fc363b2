-- with: revenue_ranking
SELECT customer_id, revenue_position AS position, customer_name, customer_segment, total_orders,
       '$' || regexp_replace(
           reverse(regexp_replace(reverse(total_revenue::VARCHAR), '(\d{3})\B', '\1,', 'g')),
           '\.?0*$', '') AS revenue_label,
       printf('%.1f%%', revenue_pct) AS share_label
FROM revenue_ranking

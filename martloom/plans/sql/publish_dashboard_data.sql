-- with: build_customer_orders, status_breakdown, newest_days
SELECT dataset, row_count
FROM (
    SELECT 1 AS overview_kpis, 1 AS sales_kpis, 5 AS segment_kpis,
           (SELECT count(*) FROM status_breakdown) AS status_breakdown,
           count(DISTINCT customer_segment) AS segment_distribution,
           count(DISTINCT (city, country)) AS geo_distribution,
           count(*) AS customer_table,
           count(*) FILTER (total_revenue > 0) AS revenue_ranking,
           least(revenue_ranking, 10) AS top_customers,
           (SELECT count(*) FROM newest_days) AS forecast_detail
    FROM build_customer_orders
) UNPIVOT (row_count FOR dataset IN (COLUMNS(*)))

-- The number of rows of each standard report, and the sum of its measure.
-- Uses: reports/top_products, reports/quarterly_growth, reports/supplier_contribution, reports/seasonal_sales
-- Uses: reports/monthly_volatility, reports/product_affinity, reports/yearly_rollup, reports/half_year_sales
-- Uses: reports/revenue_spikes, reports/store_quarterly_sales
SELECT report, row_count, CAST(coalesce(total, 0) AS DECIMAL(38, 4)) AS measure_total
FROM (
    SELECT 'q01' AS report, count(*) AS row_count, sum(revenue)::DECIMAL(38, 4) AS total FROM top_products
    UNION ALL SELECT 'q02', count(*), sum(total_revenue)::DECIMAL(38, 4) FROM quarterly_growth
    UNION ALL SELECT 'q03', count(*), sum(total_contribution)::DECIMAL(38, 4) FROM supplier_contribution
    UNION ALL SELECT 'q04', count(*), sum(total_sales)::DECIMAL(38, 4) FROM seasonal_sales
    UNION ALL SELECT 'q05', count(*), sum(volatility)::DECIMAL(38, 4) FROM monthly_volatility
    UNION ALL SELECT 'q06', count(*), sum(frequency)::DECIMAL(38, 4) FROM product_affinity
    UNION ALL SELECT 'q07', count(*), sum(total_revenue)::DECIMAL(38, 4) FROM yearly_rollup
    UNION ALL SELECT 'q08', count(*), sum(total_revenue)::DECIMAL(38, 4) FROM half_year_sales
    UNION ALL SELECT 'q09', count(*), sum(total_sale)::DECIMAL(38, 4) FROM revenue_spikes
    UNION ALL SELECT 'q10', count(*), sum(total_sales)::DECIMAL(38, 4) FROM store_quarterly_sales
)

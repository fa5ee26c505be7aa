WITH weeks AS (
    SELECT stock_code, date_trunc('week', invoice_date)::DATE AS week_start,
        sum(quantity)::BIGINT AS units_sold, sum(revenue) AS revenue,
        count(DISTINCT invoice_date)::INT AS sale_days
    FROM sales
    WHERE invoice_date IS NOT NULL AND stock_code IN (FROM best_sellers)
    GROUP BY ALL
)
SELECT this.stock_code, this.week_start, description, this.units_sold, this.revenue,
    this.sale_days, coalesce(earlier.units_sold, 0) AS previous_units,
    this.revenue / sum(this.revenue) OVER (PARTITION BY this.week_start) AS revenue_share
FROM weeks AS this
JOIN product_names USING (stock_code)
LEFT JOIN weeks AS earlier
    ON earlier.stock_code = this.stock_code AND earlier.week_start = this.week_start - 7

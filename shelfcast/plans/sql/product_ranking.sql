SELECT *,
    row_number() OVER by_units AS sales_rank,
    sum(total_quantity) OVER by_units / sum(total_quantity) OVER () AS cumulative_share,
    sales_rank <= 50 AS in_mart
FROM (
    SELECT stock_code, sum(quantity)::BIGINT AS total_quantity, sum(revenue) AS revenue
    FROM sales
    GROUP BY ALL
)
WINDOW by_units AS (ORDER BY total_quantity DESC, stock_code)

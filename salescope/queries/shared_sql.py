"""CTEs and SQL fragments shared by the DuckDB queries."""

SALES_VIEWS_SQL = """
WITH distinct_sales AS (
    SELECT min(seq) AS seq, customer_id, ym, brand, segment, vol, net_rev, discount, remark
    FROM sales_ledger GROUP BY ALL
), rated AS (
    SELECT *, abs(discount) / nullif(abs(discount) + net_rev, 0) AS discount_rate,
        CASE WHEN regexp_full_match(ym::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])')
             THEN make_date(ym // 100, ym % 100, 1) END AS month,
        CASE WHEN brand = 'Marca1' THEN 1 ELSE 0 END AS target
    FROM distinct_sales
), sales AS (
    SELECT *, CASE WHEN discount_rate = 0 THEN '0%'
                   WHEN discount_rate > 0 AND discount_rate <= 0.2 THEN '(0%-20%]'
                   WHEN discount_rate > 0.2 AND discount_rate <= 0.4 THEN '(20%-40%]'
                   WHEN discount_rate > 0.4 AND discount_rate <= 0.6 THEN '(40%-60%]'
                   WHEN discount_rate > 0.6 AND discount_rate <= 0.8 THEN '(60%-80%]'
                   WHEN discount_rate > 0.8 AND discount_rate <= 1 THEN '(80%-100%]'
                   ELSE 'No_Aplica' END AS discount_band
    FROM rated
), customers AS (
    SELECT DISTINCT *, true AS known FROM customer_master
), located AS (
    SELECT customer_id, territory, subchannel FROM customers
    WHERE customer_id IS NOT NULL AND territory IS NOT NULL AND subchannel IS NOT NULL
), enriched AS (
    SELECT s.*, territory, subchannel, coalesce(known, false) AS matched
    FROM sales s LEFT JOIN customers c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
)"""

HISTORY_VIEWS_SQL = f"""{SALES_VIEWS_SQL}, volume_offers AS (
    SELECT customer_id, month, seq, discount,
        CASE WHEN vol IS NULL THEN 0 ELSE coalesce(sum(vol) OVER earlier, 0) END AS prior_vol
    FROM enriched WHERE target = 1 AND month IS NOT NULL AND customer_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY month, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), history AS (
    SELECT customer_id, month, max(prior_vol) AS prior_vol,
        (sum(count(*) * sum(abs(discount))) OVER (PARTITION BY customer_id ORDER BY month))
            - (arg_max(abs(discount), seq) FILTER (WHERE discount IS NOT NULL)) AS prior_discount
    FROM volume_offers GROUP BY customer_id, month
), base_table AS (
    SELECT seq, territory, subchannel, discount, brand, month, customer_id, vol, target,
        coalesce(prior_vol, 0) AS prior_vol, coalesce(prior_discount, 0) AS prior_discount,
        strftime(month, '%Y-%m') AS month_label
    FROM enriched LEFT JOIN history USING (customer_id, month) WHERE month IS NOT NULL
), training AS (
    SELECT customer_id, month, territory, subchannel,
        max(prior_discount) AS prior_discount, max(prior_vol) AS prior_vol, max(target) AS target
    FROM base_table
    WHERE customer_id IS NOT NULL AND territory IS NOT NULL AND subchannel IS NOT NULL
    GROUP BY ALL
), active_months AS (
    SELECT customer_id, month, count(*) AS n_sales, max(target) AS target,
        coalesce(sum(sum(target * abs(discount))) OVER earlier, 0) AS prior_discount,
        coalesce(sum(sum(target * vol)) OVER earlier, 0) AS prior_vol
    FROM sales WHERE month IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id, month
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), point_in_time AS (
    SELECT customer_id, month, territory, subchannel, prior_discount, prior_vol, target
    FROM active_months JOIN located USING (customer_id)
)"""

SCORE_VIEWS_SQL = """
WITH judged AS (
    SELECT * FROM holdout_scores WHERE score IS NOT NULL AND target IN (0, 1)
)"""


def confusion_sql(threshold: str) -> str:
    """Build a SELECT list of the four confusion matrix counts at the given threshold."""
    return f"""
        count(*) FILTER (WHERE target = 0 AND score < {threshold}) AS tn,
        count(*) FILTER (WHERE target = 0 AND score >= {threshold}) AS fp,
        count(*) FILTER (WHERE target = 1 AND score < {threshold}) AS fn,
        count(*) FILTER (WHERE target = 1 AND score >= {threshold}) AS tp"""

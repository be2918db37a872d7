ordered AS (
    SELECT *,
           count(*) OVER f AS n_prev, count(value) OVER f AS nv_prev,
           avg(value) OVER f AS mu_raw, stddev_pop(value) OVER f AS sd_raw
    FROM curated
    WINDOW f AS (PARTITION BY device_id ORDER BY ts ASC NULLS LAST, batch_id, reading_pos
                 ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
trail30 AS (
    SELECT device_id, site_id, batch_id, reading_pos, ts, value,
           CASE WHEN n_prev = 30 AND nv_prev = 30 THEN mu_raw END AS mu,
           CASE WHEN n_prev = 30 AND nv_prev = 30 THEN sd_raw END AS sigma
    FROM ordered
)

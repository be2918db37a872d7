-- Bills every book date anew from all deliveries up to it.
WITH dated AS (
    SELECT *, CAST(timezone('UTC', try_cast(ingested_at AS TIMESTAMPTZ)) AS DATE) AS day FROM reading_batches
),
books AS (SELECT DISTINCT day AS book_date FROM dated WHERE day IS NOT NULL),
winners AS (
    SELECT b.book_date, d.* FROM books b JOIN dated d ON d.day <= b.book_date
    QUALIFY row_number() OVER (PARTITION BY b.book_date, batch_id ORDER BY source_file, line_number) = 1
),
exploded AS (
    SELECT book_date, batch_id, device_id, site_id, device_type,
           unnest(range(len(readings))) AS reading_pos, unnest(readings) AS r
    FROM winners WHERE len(readings) > 0
),
timed AS (
    SELECT *, timezone('UTC', try_cast(r.ts AS TIMESTAMPTZ)) AS ts FROM exploded
),
paired AS (
    SELECT t.*, date_trunc('hour', ts) AS hour_utc, r.rate AS rate, row_number() OVER w AS rn,
           lead(epoch_us(ts) // 1000000) OVER w - epoch_us(ts) // 1000000 AS dt, lead(r.rate) OVER w AS next_rate
    FROM timed t LEFT JOIN devices d ON t.device_id = d.device_id
    WHERE ts IS NOT NULL AND NOT coalesce(ts < timezone('UTC', d.commissioned_at), false)
    WINDOW w AS (PARTITION BY book_date, t.device_id, date_trunc('hour', ts) ORDER BY ts, batch_id, reading_pos)
),
usage AS (
    SELECT book_date, device_id, hour_utc, arg_min(site_id, rn) AS site_id, arg_min(device_type, rn) AS device_type,
           CASE WHEN count(*) = 1 OR count(rate) < count(*) THEN 0.0
                ELSE sum(0.5 * (rate + next_rate) * dt) END AS units
    FROM paired GROUP BY ALL
),
standing AS (
    SELECT book_date, site_id, u.device_type, currency, sum(units) AS units, sum(units * unit_price) AS amount
    FROM usage u JOIN rate_card p ON u.device_type = p.device_type WHERE site_id IS NOT NULL GROUP BY ALL
),
accounts AS (
    SELECT site_id, device_type, currency, min(book_date) AS first_date FROM standing GROUP BY ALL
),
balances AS (
    SELECT b.book_date, a.site_id, a.device_type, a.currency,
           coalesce(s.units, 0.0) AS balance_units, coalesce(s.amount, 0.0) AS balance_amount
    FROM accounts a JOIN books b ON b.book_date >= a.first_date
    LEFT JOIN standing s USING (book_date, site_id, device_type, currency)
)
SELECT *, balance_amount - coalesce(lag(balance_amount) OVER (
           PARTITION BY site_id, device_type, currency ORDER BY book_date), 0.0) AS posted_amount
FROM balances

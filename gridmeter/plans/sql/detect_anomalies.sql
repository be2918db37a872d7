-- uses: winners trailing silence rules
SELECT * FROM anomalies

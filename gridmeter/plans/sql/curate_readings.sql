-- uses: winners
SELECT * FROM curated

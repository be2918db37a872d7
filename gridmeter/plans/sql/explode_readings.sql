-- uses: winners
SELECT * FROM exploded

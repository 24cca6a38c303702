-- uses: quote_outcomes
SELECT * FROM quote_outcomes

-- uses: quote_outcomes
SELECT quote_id, status, error FROM quote_outcomes

WITH valid AS (
    SELECT DISTINCT run_id, step, choice AS predicted, outcome AS actual FROM decision_log
    WHERE kind = 'bet' AND choice BETWEEN -1 AND 1 AND outcome BETWEEN -1 AND 1
)
SELECT run_id, (cell // 3 - 1)::INT AS outcome, (cell % 3 - 1)::INT AS choice,
       count(*) FILTER (cell = 3 * (actual + 1) + predicted + 1) AS bets
FROM (SELECT *, unnest(range(9)) AS cell FROM valid) GROUP BY run_id, cell

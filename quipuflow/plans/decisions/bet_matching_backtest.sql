WITH valid AS (
    SELECT DISTINCT run_id, step, choice, outcome FROM decision_log
    WHERE kind = 'bet' AND choice BETWEEN -1 AND 1 AND outcome BETWEEN -1 AND 1
), runs AS (
    SELECT run_id, count(*) AS bets, count(*) FILTER ((choice = 1) = (outcome = 1)) AS recorded_hits,
           list_reduce(
               list_prepend([0.5, 0]::DOUBLE[], list([(outcome = 1)::DOUBLE] ORDER BY step)),
               lambda state, bet: [least(greatest(state[1] + if(bet[1] = 1, 0.04, -0.04), 0.01), 0.99),
                                   state[2] + if(bet[1] = 1, state[1], 1 - state[1])]) AS closing
    FROM valid GROUP BY run_id
)
SELECT run_id, bets, recorded_hits, bets / 2 AS random_hits, closing[2] AS matching_hits, closing[1] AS final_prob_up
FROM runs

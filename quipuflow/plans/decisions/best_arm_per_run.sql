-- uses: bandit_history_export
WITH arms AS (
    SELECT run_id, round_no, unnest([1, 2, 3, 4]) AS arm, unnest([pulls_1, pulls_2, pulls_3, pulls_4]) AS pulls,
           unnest([value_1, value_2, value_3, value_4]) AS mean_reward
    FROM (FROM bandit_history_export QUALIFY step = max(step) OVER (PARTITION BY run_id))
)
SELECT run_id, arm, pulls, mean_reward, pulls / round_no AS pull_share,
       row_number() OVER (PARTITION BY run_id ORDER BY round(mean_reward, 9) DESC, arm) = 1 AS is_leader
FROM arms

-- uses: bandit_history_export
WITH gaps AS (
    SELECT run_id, step, round_no, unnest(['trails', 'leads']) AS rule_name,
           unnest([greatest(value_1, value_2, value_3, value_4) - value_4,
                   value_4 - greatest(value_1, value_2, value_3)]) AS gap
    FROM bandit_history_export
), streaks AS (
    SELECT *, round_no - max(if(round(gap, 9) > 0.05, 0, round_no))
                         OVER (PARTITION BY run_id, rule_name ORDER BY step) AS streak
    FROM gaps
)
SELECT run_id, rule_name, min(step) FILTER (streak = 100) AS stop_step,
       min(round_no) FILTER (streak = 100) AS stop_round, max(streak) AS longest_streak,
       arg_max(streak, step) AS final_streak
FROM streaks GROUP BY ALL

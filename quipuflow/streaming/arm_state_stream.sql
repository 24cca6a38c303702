-- uses: bandit_history_export, best_arm_per_run, arm_streak_stop
SELECT run_id, step AS last_step, COLUMNS('^pulls_'), COLUMNS('^value_'), arm AS leader, final_streak, stop_step
FROM (FROM bandit_history_export QUALIFY step = max(step) OVER (PARTITION BY run_id))
JOIN best_arm_per_run USING (run_id) JOIN arm_streak_stop USING (run_id)
WHERE is_leader AND rule_name = 'trails'

-- uses: bandit_history_export, best_arm_per_run
SELECT round_no, count(*) AS runs, avg(reward) AS mean_reward, avg((choice = 1)::INT) AS share_1,
       avg((choice = 2)::INT) AS share_2, avg((choice = 3)::INT) AS share_3, avg((choice = 4)::INT) AS share_4,
       avg((choice = arm)::INT) AS leader_share
FROM bandit_history_export JOIN best_arm_per_run USING (run_id) WHERE is_leader GROUP BY round_no

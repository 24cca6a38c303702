SELECT run_id, step, row_number() OVER run AS round_no, choice, reward,
       (sum(reward) OVER run - reward) / nullif(round_no - 1, 0) AS prior_mean,
       count(if(choice = 1, reward, NULL)) OVER run AS pulls_1,
       count(if(choice = 2, reward, NULL)) OVER run AS pulls_2,
       count(if(choice = 3, reward, NULL)) OVER run AS pulls_3,
       count(if(choice = 4, reward, NULL)) OVER run AS pulls_4,
       coalesce(avg(if(choice = 1, reward, NULL)) OVER run, 0) AS value_1,
       coalesce(avg(if(choice = 2, reward, NULL)) OVER run, 0) AS value_2,
       coalesce(avg(if(choice = 3, reward, NULL)) OVER run, 0) AS value_3,
       coalesce(avg(if(choice = 4, reward, NULL)) OVER run, 0) AS value_4
FROM (SELECT DISTINCT * FROM decision_log WHERE kind = 'bandit' AND choice BETWEEN 1 AND 4 AND isfinite(reward))
WINDOW run AS (PARTITION BY run_id ORDER BY step)

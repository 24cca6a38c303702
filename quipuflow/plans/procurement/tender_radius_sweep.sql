-- uses: density_clusters
SELECT radius_tenths, count(DISTINCT cluster_no) FILTER (cluster_no >= 0) AS clusters,
       count(*) FILTER (is_core) AS core_count, count(*) FILTER (NOT is_core AND cluster_no >= 0) AS border_count,
       count(*) FILTER (cluster_no < 0) AS anomaly_count,
       coalesce(max(members) FILTER (cluster_no >= 0), 0) AS largest_cluster
FROM (SELECT *, count(*) OVER (PARTITION BY radius_tenths, cluster_no) AS members FROM density_clusters)
GROUP BY radius_tenths

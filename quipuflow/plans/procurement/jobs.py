"""Job entry points for procurement analytics."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.plans.procurement.anomalies import (
    MIN_NEIGHBOURS,
    RADIUS,
    compute_cluster_sizes,
    label_anomalies,
)
from quipuflow.plans.procurement.features import build_award_features
from quipuflow.sources.sinks import write_table, write_tables
from quipuflow.sources.tables import TENDERS


def find_anomalies(
    spark: SparkSession,
    tenders_path: str,
    output_dir: str,
    radius: float = RADIUS,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> dict[str, DataFrame]:
    """Cluster awards with DBSCAN and write the `awards`, `anomalies` and `clusters` tables.

    `clusters` holds the size of each cluster, with anomalies counted under cluster -1.
    """
    labelled = label_anomalies(
        build_award_features(TENDERS.read(spark, tenders_path)), radius, min_neighbours
    )
    awards = write_table(labelled, output_dir, "awards")
    reports = write_tables(
        spark,
        output_dir,
        anomalies=awards.where("is_anomaly"),
        clusters=compute_cluster_sizes(awards),
    )
    return {"awards": awards, **reports}

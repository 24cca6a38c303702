from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from quipuflow.llm.workspace import aggregate_for_skew_join, workspace
from quipuflow.staging import settings
from tests.support import get_physical_plan


def test_workspace_deletes_staged_tables_on_exit(spark):
    with workspace(spark) as materialize:
        staged_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert staged_path.exists()
    assert not staged_path.parent.exists()
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_join_with_aggregate_splits_skewed_partition(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id, -1) AS key", "id"
    )
    with settings(spark, skew_conf), workspace(spark):
        joined_df = skewed_df.join(
            aggregate_for_skew_join(skewed_df, "key", first=F.min("id")), "key"
        )
        assert (
            joined_df.toArrow().num_rows == 20_000
            and "skew=true" in get_physical_plan(joined_df)
        )

"""An append-only CSV log with headers that round-trips all values losslessly."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quipuflow.sources.sinks import build_csv_reader, build_csv_writer, read_or_empty


@dataclass(frozen=True)
class CsvLog:
    """A folder of CSV files with an explicit schema and one record per value of `key`."""

    path: str
    schema: str
    key: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records, or return an empty DataFrame if the log does not exist yet."""
        return read_or_empty(spark, self.path, self.schema, build_csv_reader(spark))

    def append(self, records: DataFrame) -> DataFrame:
        """Append only the records whose key is not already in the log, and return the full log."""
        existing = self.read(records.sparkSession)
        new_records = records.join(
            existing.select(self.key), self.key, "left_anti"
        ).select(*existing.columns)
        build_csv_writer(new_records).mode("append").save(self.path)
        return self.read(records.sparkSession)

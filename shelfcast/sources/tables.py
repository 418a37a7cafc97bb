"""Readers for the input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import RAW_SOURCES, TABLE_SCHEMAS

# Lists the tables whose CSV files may have line breaks inside quoted fields. Each such file is read by a single
# task, while the files of all other tables can be split across tasks.
MULTI_LINE_TABLES_CONF = "spark.shelfcast.multiLineCsvTables"
DEFAULT_MULTI_LINE_TABLES = "stores,holidays_events,model_runs"


class Tables:
    """Reads each table from ``<name>.parquet``, falling back to ``<name>.csv`` and then its short CSV name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Location(spark, str(data_dir))

    def read(self, name: str) -> DataFrame:
        """Read the raw table with its declared schema."""
        schema = TABLE_SCHEMAS[name]
        parquet_location = self.folder / f"{name}.parquet"
        if parquet_location.exists():
            return parquet_location.read_table(schema)
        for stem in (name, RAW_SOURCES.get(name, name)):
            csv_location = self.folder / f"{stem}.csv"
            if csv_location.exists():
                multi_line_tables = self.spark.conf.get(
                    MULTI_LINE_TABLES_CONF, DEFAULT_MULTI_LINE_TABLES
                ).split(",")
                return read_csv(
                    csv_location,
                    schema,
                    line_end=None,
                    multi_line=name in multi_line_tables,
                )
        raise FileNotFoundError(
            f"{self.folder} holds the table {name} neither as Parquet nor as CSV."
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving Parquet files as a stream."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Never skip a file because of its age. The braces make the path a glob, which can also match a single file.
        return reader.option("maxFileAge", "36500d").parquet(
            (self.folder / f"{{{name}.parquet}}").path
        )

    @cached_property
    def origin(self) -> dict:
        """The data directory and the modification time of each raw source, used to detect stale derived data."""
        source_names = {*RAW_SOURCES, *RAW_SOURCES.values()}
        sources = [
            entry
            for entry in self.folder.children()
            if entry.name.partition(".")[0] in source_names
        ]
        return {
            "folder": self.folder.path.rstrip("/"),
            **{source.name: source.modified_at() for source in sources},
        }

    @cached_property
    def train(self) -> DataFrame:
        return self.read("sales_train")

    @cached_property
    def test(self) -> DataFrame:
        return self.read("sales_test")

    @cached_property
    def train_split(self) -> DataFrame:
        """The training rows with the same schema as ``sales``."""
        return self.train.select(lit("train").alias("split"), "*")

    @cached_property
    def sales(self) -> DataFrame:
        """The union of historical rows (``split`` 'train') and rows to forecast (``split`` 'test', null sales)."""
        test_split = self.test.withColumn("split", lit("test"))
        return self.train_split.unionByName(test_split, allowMissingColumns=True)

    @cached_property
    def oil(self) -> DataFrame:
        return self.read("oil_prices")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.read("holidays_events").withColumnRenamed("type", "holiday_type")

    @cached_property
    def stores(self) -> DataFrame:
        return self.read("stores").withColumnRenamed("type", "store_type")

    @cached_property
    def receipts(self) -> DataFrame:
        """The raw transaction counts. Rows with the same store and date are exact duplicates."""
        return self.read("store_transactions")

    @cached_property
    def transactions(self) -> DataFrame:
        """The transaction counts, deduplicated to one row per store and date."""
        return self.receipts.distinct()

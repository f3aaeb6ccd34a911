"""Readers of the landed feed tables and the bank's reference tables (Parquet)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "card_transactions",
    "terminal_snapshots",
    "passport_blacklist",
    "cards",
    "accounts",
    "bank_clients",
    "feed_files",
)


def read_table(spark: SparkSession, folder: str, name: str, min_splits: int | None = None) -> DataFrame:
    """One table of the folder, stored as `<folder>/<name>.parquet`.

    With `min_splits`, a table stored in at most half as many splits (one big
    row group, say) is spread round-robin over that many tasks, so row-level
    parsing does not run in one task. Otherwise it is read as is: shuffling all
    rows costs more than a few idle cores.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if min_splits and 2 * df.rdd.getNumPartitions() <= min_splits:
        df = df.repartition(min_splits)
    return df


@dataclass
class BankTables:
    """The bank's reference tables: cards, accounts and clients."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> BankTables:
        return cls(
            cards=read_table(spark, folder, "cards"),
            accounts=read_table(spark, folder, "accounts"),
            clients=read_table(spark, folder, "bank_clients"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> BankTables:
        """The three tables registered in the session catalog under `database`."""
        return cls(
            cards=spark.table(f"{database}.cards"),
            accounts=spark.table(f"{database}.accounts"),
            clients=spark.table(f"{database}.bank_clients"),
        )

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, schema: str, properties: dict[str, str],
                  num_partitions: int = 64) -> BankTables:
        """The three tables read from the core banking database (PostgreSQL) over JDBC, in parallel slices.

        Each table is split on a numeric expression of its key, so the read
        spreads over `num_partitions` connections instead of one.
        """

        def table(name: str, key: str) -> DataFrame:
            query = f"(SELECT t.*, (hashtext({key}) & 2147483647) % {num_partitions} AS slice FROM {schema}.{name} t) s"
            return spark.read.jdbc(url, query, column="slice", lowerBound=0, upperBound=num_partitions,
                                   numPartitions=num_partitions, properties=properties).drop("slice")

        return cls(
            cards=table("cards", "card_num"),
            accounts=table("accounts", "account"),
            clients=table("clients", "client_id"),
        )


@dataclass
class FeedTables:
    """Every line of every landed feed, each tagged with the file it came in."""

    transactions: DataFrame  # card_transactions, with feed_file
    terminals: DataFrame  # terminal_snapshots, with snapshot_file
    blacklist: DataFrame  # passport_blacklist, with list_file
    bank: BankTables
    files: DataFrame  # feed_files: the landing-folder listing

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FeedTables:
        floor = spark.sparkContext.defaultParallelism
        return cls(
            transactions=read_table(spark, folder, "card_transactions", floor),
            terminals=read_table(spark, folder, "terminal_snapshots", floor),
            blacklist=read_table(spark, folder, "passport_blacklist"),
            bank=BankTables.read(spark, folder),
            files=read_table(spark, folder, "feed_files"),
        )

"""Reading the raw export tables.

A folder holds one Parquet dataset per table.  The three ``*_rows`` tables
are the export files' lines as read (every cell a string) plus their file
position ``(upload_id, sheet_no, row_no)``.  The same line read twice is one
line, so copies sharing a position are dropped on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import schema
from ledgerloom.session import bound_partitions

POSITION = ["upload_id", "sheet_no", "row_no"]
ROW_TABLES = ("shipment_rows", "payout_rows", "fine_rows")

# Columns of each row table besides the position, in export order.
SHIPMENT_CELLS = [
    "order_cell", "custom_sku", "spu_id", "skc_id", "sku_id", "goods_name", "spec",
    "qty_text", "shop_cell", "declared_price_text", "cost_price_text",
]
PAYOUT_CELLS = [
    "stock_order", "order_id", "after_sale_id", "order_type", "sku_id", "sku_code",
    "goods_name", "spec", "qty_text", "coupon_text", "store_coupon_text",
    "declared_discount_text", "txn_type", "amount_text", "currency", "posted_at",
]
FINE_CELLS = ["violation_id", "sku_id", "goods_name", "amount_text", "currency", "posted_at"]

_POSITION_TYPES = "upload_id bigint, sheet_no int, row_no bigint"
# Row tables have a fixed layout (position plus string cells), so their
# schemas are declared rather than read from file footers on every job.
ROW_SCHEMAS = {
    name: schema(_POSITION_TYPES + "".join(f", {c} string" for c in cells))
    for name, cells in (
        ("shipment_rows", SHIPMENT_CELLS),
        ("payout_rows", PAYOUT_CELLS),
        ("fine_rows", FINE_CELLS),
    )
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder, as stored."""
    reader = spark.read
    if name in ROW_SCHEMAS:
        reader = reader.schema(ROW_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_bytes(spark: SparkSession, data_dir: str) -> int:
    """Size of the row tables of a data folder, as stored."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in ROW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(conf)
        total += files.getContentSummary(path).getLength() if files.exists(path) else 0
    return total


def distinct_lines(rows: DataFrame) -> DataFrame:
    """Drop repeated copies of the same file line (same position).

    Lines hardly ever repeat, so they are dealt out first: each is then sorted once,
    in a small partition, and not by the scan as well.
    """
    return rows.repartition(*POSITION).dropDuplicates(POSITION)


def read_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A row table with one row per file line."""
    return distinct_lines(read_table(spark, data_dir, name))



def uploads_arrival(uploads: DataFrame) -> DataFrame:
    """Upload attributes every loader needs, one row per upload_id."""
    return uploads.select(
        "upload_id",
        F.col("shop_name").alias("upload_shop"),
        "upload_type",
        "uploaded_at",
        "revoked_at",
    ).dropDuplicates(["upload_id"])


def with_upload(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Tag lines with their upload's shop and arrival time.

    Lines of an upload missing from the upload list have no shop and no
    arrival time, so no loader can place them; they are left out.
    """
    return rows.join(uploads_arrival(uploads), "upload_id", "inner")


class RawTables:
    """Lazy access to a folder of raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        bound_partitions(spark, stored_bytes(spark, data_dir))
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        # Resolving a Parquet dataset lists files and reads its footer; do it
        # once per table.
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def rows(self, name: str) -> DataFrame:
        return read_rows(self.spark, self.data_dir, name)

    @property
    def uploads(self) -> DataFrame:
        return self.table("uploads")

    @property
    def shops(self) -> DataFrame:
        return self.table("shops")

    @property
    def products(self) -> DataFrame:
        return self.table("product_prices")

    @property
    def shipment_rows(self) -> DataFrame:
        return self.rows("shipment_rows")

    @property
    def payout_rows(self) -> DataFrame:
        return self.rows("payout_rows")

    @property
    def fine_rows(self) -> DataFrame:
        return self.rows("fine_rows")

    @property
    def shipment_rows_raw(self) -> DataFrame:
        return self.table("shipment_rows")

    @property
    def payout_rows_raw(self) -> DataFrame:
        return self.table("payout_rows")

    @property
    def fine_rows_raw(self) -> DataFrame:
        return self.table("fine_rows")

    @property
    def price_edits(self) -> DataFrame:
        return self.table("price_edits")

    @property
    def daily_entries(self) -> DataFrame:
        return self.table("daily_entries")

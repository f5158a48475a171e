"""Definitions of the four datasets that the shop exports every night."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

# Ingestion metadata that starts every Bronze table: the row's arrival order and its export's run date.
LOADER_COLUMNS = ("row_no", "run_date")
# ID columns are strings in raw exports and integers in the Bronze history.
ID_COLUMNS = frozenset(
    "ID meta_id order_id order_id_x order_id_y order_item_id post_author post_parent staff_id".split()
)


@dataclass(frozen=True)
class Dataset:
    """An exported dataset with its expected header, file name aliases and business date column.

    `ignored` lists the header columns that the model never reads.
    """

    name: str
    header: str
    ignored: str
    aliases: tuple[str, ...] = ()
    date_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.header.split(",")

    @property
    def history_schema(self) -> StructType:
        schema = StructType().add("row_no", LongType()).add("run_date", DateType())
        for column in self.columns:
            schema.add(
                column.lower(), LongType() if column in ID_COLUMNS else StringType()
            )
        return schema

    def without_ignored(self, bronze: DataFrame) -> DataFrame:
        return bronze.drop(*self.ignored.split(","))


_POST_DETAIL_COLUMNS = (
    "post_content,post_excerpt,post_parent,guid,to_ping,pinged,post_content_filtered,post_mime_type,"
    "comment_status,ping_status"
)
_JOINED_POST_COLUMNS = (
    "post_author,post_title,post_content,post_status,post_type,is_virtual"
)

ORDER_ITEMS = Dataset(
    "order_items",
    "order_item_id,order_item_name,order_item_type,order_id",
    ignored="order_item_type",
)
ITEM_META = Dataset(
    "order_itemmeta", "meta_id,order_item_id,meta_key,meta_value", ignored="meta_id"
)
POSTS = Dataset(
    "post_with_hours",
    f"ID,post_date,post_modified,post_title,post_status,post_type,{_POST_DETAIL_COLUMNS}",
    ignored=f"post_modified,{_POST_DETAIL_COLUMNS}",
    aliases=("posts_with_hours",),
    date_column="post_date",
)
ASSIGNMENTS = Dataset(
    "orders_with_staff_assignment",
    "order_id_x,order_id_y,order_id,ID,store_name,staff_id,staff_name,num_items,total_value,fecha,"
    f"post_date,{_JOINED_POST_COLUMNS}",
    ignored=f"ID,{_JOINED_POST_COLUMNS}",
    aliases=("order_with_staff_assignment",),
    date_column="fecha",
)
# Ordered by routing priority: if a file name matches two datasets, the first takes precedence.
DATASETS = {
    dataset.name: dataset for dataset in (ORDER_ITEMS, ITEM_META, POSTS, ASSIGNMENTS)
}


def infer_dataset(file_name: Column) -> Column:
    """Return the dataset whose name or alias appears in `file_name` (case-insensitive), or null."""
    return F.coalesce(
        *(
            F.when(file_name.rlike("(?i)" + "|".join([name, *dataset.aliases])), name)
            for name, dataset in DATASETS.items()
        )
    )

"""Raw shop exports: orders, customers, items, payments, reviews, products,
category names and sellers, one table each.

Column names are trimmed and lower-cased on read, so exports whose headers
differ only in case or padding load the same way.  Values are not changed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

# The eight raw shop tables, in load order.
SHOP_TABLES = (
    "shop_orders",
    "shop_customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "shop_products",
    "category_names",
    "shop_sellers",
)


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<data_dir>/<name>.<fmt>`` with normalized column names."""
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        from martsmith.sources.csv import read_csv_table
        df = read_csv_table(spark, path)
    return normalize_names(df)


# Attribute name of each raw table on ``ShopTables``.
SHOP_ATTRIBUTES = {
    "orders": "shop_orders",
    "customers": "shop_customers",
    "items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "products": "shop_products",
    "categories": "category_names",
    "sellers": "shop_sellers",
}


class ShopTables:
    """The raw shop tables as lazy DataFrames.

    Tables given to the constructor are used as they are; the others are
    read on first use through ``loader`` (a function from table name to
    DataFrame), so a query touches only the files it needs.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None,
                 **frames: DataFrame) -> None:
        unknown = set(frames) - set(SHOP_ATTRIBUTES)
        if unknown:
            raise TypeError(f"unknown shop tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def _get(self, attribute: str) -> DataFrame:
        if attribute not in self._frames:
            if self._loader is None:
                raise AttributeError(f"no {attribute} table given")
            self._frames[attribute] = self._loader(SHOP_ATTRIBUTES[attribute])
        return self._frames[attribute]

    orders = property(lambda self: self._get("orders"))
    customers = property(lambda self: self._get("customers"))
    items = property(lambda self: self._get("items"))
    payments = property(lambda self: self._get("payments"))
    reviews = property(lambda self: self._get("reviews"))
    products = property(lambda self: self._get("products"))
    categories = property(lambda self: self._get("categories"))
    sellers = property(lambda self: self._get("sellers"))

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> "ShopTables":
        def read(name: str) -> DataFrame:
            return read_table(spark, data_dir, name, fmt)

        return cls(loader=read)

    def replace(self, **frames: DataFrame) -> "ShopTables":
        """A copy with some tables swapped; the rest still load lazily."""
        return ShopTables(self._loader, **{**self._frames, **frames})

    def by_name(self, names: Collection[str] = SHOP_TABLES) -> dict[str, DataFrame]:
        return {name: self._get(attribute) for attribute, name in SHOP_ATTRIBUTES.items() if name in names}

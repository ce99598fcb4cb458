"""Access to the nine silver tables, either cleaned on the fly from bronze or
read back from a lake's stored silver folders."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.cleaning import clean
from marketlake.sources.bronze import BronzeSource
from marketlake.sources.lake import Lake
from marketlake.specs import SPECS, TableSpec


class SilverTables:
    def __init__(self, load: Callable[[TableSpec], DataFrame]):
        self._load = load
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_bronze(cls, source: BronzeSource) -> "SilverTables":
        """Silver tables as lazy cleaning plans over the raw exports."""
        return cls(lambda spec: clean(source.read(spec), spec))

    @classmethod
    def from_lake(cls, spark: SparkSession, lake: Lake) -> "SilverTables":
        """Silver tables as stored in the lake, read with their declared schemas."""
        return cls(lambda spec: spark.read.schema(spec.schema()).parquet(lake.silver(spec.name)))

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._load(SPECS[name])
        return self._frames[name]

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @property
    def category_translation(self) -> DataFrame:
        return self.table("product_category_translation")

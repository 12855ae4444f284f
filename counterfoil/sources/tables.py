"""Tables with a declared schema. A folder of extracts holds each as `<name>.parquet`."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


class SchemaMismatchError(ValueError):
    """Raised when an extract does not match its declared schema."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and non-nullable columns."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        """The table's file, or folder of files, within a folder of extracts."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a folder of extracts."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(
        self, spark: SparkSession, data_dir: str, **options: str | int
    ) -> DataFrame:
        """Read the table's files as a stream. `options` are passed to Spark's file source."""
        # The file source accepts a single file only if its path is a glob pattern.
        pattern = f"{self.path(data_dir).removesuffix('.parquet')}[.]parquet"
        return spark.readStream.schema(self.schema).options(**options).parquet(pattern)

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Raise `SchemaMismatchError` unless the extract has every column with its declared type.

        Spark would read a missing column as nulls, and the next batch would reverse valid entries.
        """
        actual = {
            name.lower(): dtype
            for name, dtype in spark.read.parquet(self.path(data_dir)).dtypes
        }
        mismatches = [
            f"column {name} is {actual.get(name, 'missing')}, expected {dtype}"
            for name, dtype in self.columns.items()
            if actual.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.path(data_dir)}: {'; '.join(mismatches)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the table's schema, failing on nulls in required columns or decimal overflow."""
        return df.selectExpr(
            *(f"{self._guarded(name)} AS {name}" for name in self.columns)
        )

    def one_row(self, spark: SparkSession, values: Mapping[str, object]) -> DataFrame:
        """Return a single-row DataFrame with the table's schema. Omitted columns are null."""
        casts = (
            f"CAST(:{name} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        )
        sql_params = {
            name: str(value) for name, value in values.items() if value is not None
        }
        return spark.sql(
            f"SELECT {', '.join(casts)}", dict.fromkeys(self.columns) | sql_params
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_casts = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_casts)} WHERE false")

    def _guarded(self, name: str) -> str:
        dtype = self.columns[name]
        expr = f"CAST({name} AS {dtype})"
        if dtype.startswith("decimal"):
            on_overflow = f"raise_error('{self.name}.{name} does not fit {dtype}')"
            expr = f"IF({name} IS NULL, NULL, coalesce(try_cast({name} AS {dtype}), {on_overflow}))"
        if name in self.required:
            expr = (
                f"coalesce({expr}, raise_error('{self.name}.{name} must not be null'))"
            )
        return expr

"""Table definitions: schema, constraints and physical layout."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        columns: Ordered mapping of column names to Spark SQL types.
        key: The primary key. It is validated on request and never enforced.
        required: Columns that must not be null.
        identity: A column that the warehouse populates with unique ids when a write omits it.
        distribute_by: The bucketing column. Tables that share it can be joined without a shuffle.
        replicated: Marks a small dimension table, which is broadcast in joins while its files stay
            under a size limit, and shuffled otherwise.
        sort_by: The sort order within files, which enables data skipping for range filters.
        partition_by: Partition columns. Each partition can be read or overwritten independently.

    A table that is neither distributed by a column nor replicated is distributed evenly.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    identity: str | None = None
    distribute_by: str | None = None
    replicated: bool = False
    sort_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in ("key", "required", "sort_by", "partition_by"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        referenced = {*self.key, *self.required, *self.sort_by, *self.partition_by}
        unknown = (referenced | {self.identity, self.distribute_by}) - {
            None,
            *self.columns,
        }
        if unknown:
            raise ValueError(f"{self.name} has no column {', '.join(sorted(unknown))}")

    @property
    def ddl(self) -> str:
        return to_schema_string(self.columns)

    @property
    def given_columns(self) -> dict[str, str]:
        """The columns that a write must supply: all except the identity column."""
        return {
            name: dtype for name, dtype in self.columns.items() if name != self.identity
        }

    @property
    def distribution(self) -> str:
        if self.distribute_by:
            return f"key({self.distribute_by})"
        return "replicated" if self.replicated else "even"

    @property
    def quarantine(self) -> "Table":
        """The quarantine table for rows missing a required value, naming the first such column."""
        return Table(
            f"{self.name}_quarantine",
            {**self.given_columns, "missing_column": "string"},
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that lets Spark optimize away joins and unions with it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def conform(self, df: DataFrame, keep_rest: bool = False) -> DataFrame:
        """Select this table's columns from `df` by name and cast them to the declared types."""
        columns = self.columns if self.identity in df.columns else self.given_columns
        extra_columns = [
            name for name in df.columns if keep_rest and name not in columns
        ]
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) {c}" for c, dtype in columns.items()),
            *extra_columns,
        )


def to_schema_string(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())

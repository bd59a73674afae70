"""Input tables in a relational database, read in parallel over JDBC."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StructType

from salescurve.sources.schemas import conform_to_schema, require_columns
from salescurve.sources.scratch import materialize

# The longest `IN` list that all common databases accept.
_KEYS_PER_STATEMENT = 1000

# A prime modulus keeps evenly spaced values from all landing in the same partition.
_PARTITION_PRIME = 1009

_FALSE_PREDICATE = "1 = 0"


@dataclass(frozen=True)
class Database:
    """A JDBC source. The caller supplies every connection setting.

    Reads use modulo partitioning on a table's `split_columns`. Unlike range partitioning, this
    stays balanced even though ticket numbers restart in every draw.

    Attributes:
        url: the JDBC URL.
        options: additional Spark JDBC reader options, such as `user` and `password`.
        split_columns: the numeric partitioning columns, keyed by database table name. Defaults
            to the first two numeric columns read.
        connections: the number of partitions and the maximum open connections per table.
        keys_per_read: the maximum number of keys that `read_matching` buffers at a time.
        quote: the database's identifier quote character.
        remainder: the template for the database's modulo expression, such as `({} % {})`.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    connections: int = 8
    keys_per_read: int = 100_000
    quote: str = '"'
    remainder: str = "MOD({}, {})"

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Read each row of a table once, with predicate pushdown and column pruning."""
        return _JdbcTable(self, spark, name, schema).read(["1 = 1"])

    def read_matching(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        keys: DataFrame,
        allowed_values: Mapping[str, Collection[int]],
    ) -> DataFrame:
        """Fetch and materialize the rows that match both `keys` and `allowed_values`.

        `keys` has one integer column, named as in the table. Keys are pushed down as `IN` lists
        in batches of `keys_per_read`, so only matching rows are transferred from the database.
        """
        table, (key_column,) = _JdbcTable(self, spark, name, schema), keys.columns
        value_filters = [
            table.among(column, values) for column, values in allowed_values.items()
        ]
        distinct_keys = (
            keys.toDF("key").where(col("key").isNotNull()).distinct().orderBy("key")
        )
        dfs = []
        for batch in batched(
            (row.key for row in distinct_keys.toLocalIterator()), self.keys_per_read
        ):
            key_filters = (
                table.among(key_column, chunk)
                for chunk in batched(batch, _KEYS_PER_STATEMENT)
            )
            dfs.append(
                materialize(
                    table.read(
                        " AND ".join([key_filter, *value_filters])
                        for key_filter in key_filters
                    )
                )
            )
        return reduce(
            DataFrame.union, dfs or [materialize(table.read([_FALSE_PREDICATE]))]
        )


class _JdbcTable:
    """Predicate builder and partitioned reader for a single database table."""

    def __init__(
        self, database: Database, spark: SparkSession, name: str, schema: StructType
    ) -> None:
        self._database = database
        self._spark = spark
        self._name = name
        self._schema = schema
        self._fields = {
            column.name.lower(): column for column in self._load(None).schema
        }
        require_columns(self._fields, schema, name)

    def among(self, column: str, values: Collection[int]) -> str:
        """Build an `IN` predicate for a column, or a false predicate if `values` is empty."""
        in_list = ", ".join(str(int(value)) for value in values)
        return f"{self._quoted(column)} IN ({in_list})" if values else _FALSE_PREDICATE

    def read(self, conditions: Iterable[str]) -> DataFrame:
        """Read the rows that match any of the conditions, which must be mutually exclusive."""
        predicates = [
            f"{condition} AND {partition_filter}"
            for condition in conditions
            for partition_filter in self._shares()
        ]
        df = conform_to_schema(self._load(predicates), self._schema, self._name)
        return df.coalesce(self._database.connections)

    def _shares(self) -> list[str]:
        """Build disjoint partition predicates that cover all rows, even null or negative keys."""
        modulo = self._database.remainder.format
        num_partitions = self._database.connections
        fields = (self._fields[name.lower()] for name in self._schema.names)
        numeric_columns = [
            column.name for column in fields if isinstance(column.dataType, NumericType)
        ]
        columns = self._database.split_columns.get(self._name, numeric_columns[:2])
        if num_partitions == 1 or not columns:
            return ["1 = 1"]
        terms = (
            f"COALESCE(ABS({modulo(self._quoted(column), _PARTITION_PRIME)}), 0)"
            for column in columns
        )
        partition_expr = modulo(f"({' + '.join(terms)})", num_partitions)
        nonzero_ids = [str(i) for i in range(1, num_partitions)]
        return [
            f"{partition_expr} NOT IN ({', '.join(nonzero_ids)})",
            *(f"{partition_expr} = {i}" for i in nonzero_ids),
        ]

    def _quoted(self, column: str) -> str:
        quote = self._database.quote
        return (
            quote + self._fields[column.lower()].name.replace(quote, 2 * quote) + quote
        )

    def _load(self, predicates: list[str] | None) -> DataFrame:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self._database.options,
        }
        properties = {key: str(value) for key, value in options.items()}
        url = self._database.url
        return self._spark.read.jdbc(
            url, self._name, predicates=predicates, properties=properties
        )

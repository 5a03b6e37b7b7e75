"""Reader for fact exports in the legacy CSV layout.

Legacy files start with an unnamed row index column. In any column that contains a null, integers are
written as floats, such as 3.0.
"""

from pyspark.sql import DataFrame, SparkSession

from cylmart.sources.tables import FORMAT_OPTIONS, Table

_ZERO_FRACTION = r"\.0*\z"


def read_legacy_export(spark: SparkSession, path: str, fact: Table) -> DataFrame:
    """Read a legacy file or directory with the fact table's schema, failing on any type mismatch.

    IDs are read as strings because doubles lose precision above 2^53.
    """
    schema_ddl = ", ".join(
        f"{name} {'string' if dtype == 'bigint' else dtype}"
        for name, dtype in fact.types.items()
    )
    options = {**FORMAT_OPTIONS["csv"], "enforceSchema": "true"}
    df = spark.read.load(path, "csv", f"rownumber bigint, {schema_ddl}", **options)
    return df.selectExpr(
        *(
            _parse_integer_column(name) if dtype == "bigint" else name
            for name, dtype in fact.types.items()
        )
    )


def _parse_integer_column(column: str) -> str:
    cast_expr = f"try_cast(regexp_replace({column}, r'{_ZERO_FRACTION}', '') AS bigint)"
    error_expr = f"raise_error(concat('{column} is not a whole number: ', {column}))"
    return (
        f"if({column} IS NULL, NULL, coalesce({cast_expr}, {error_expr})) AS {column}"
    )

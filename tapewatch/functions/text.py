"""Column expressions for string formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_template(template: str, *values: Column | int) -> Column:
    """Substitute one value for each ``{}`` in ``template``. Return null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [F.lit(value).cast("string"), F.lit(literal)]
    return F.concat(*parts)


def format_nullable(col_name: str) -> Column:
    """Render null as "None" so it doesn't null out a whole string, such as an urgent message."""
    return F.coalesce(F.col(col_name), F.lit("None"))

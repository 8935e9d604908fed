"""String formatting helpers for columns."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in ``template`` with that column's value, returning null if any is null.

    Uses concatenation because ``format_string`` re-parses its template for every row.
    """
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if field_name:
            parts.append(values[field_name].cast("string"))
    return F.concat(*parts)


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad ``number`` with zeros to ``width`` digits. The number must fit within that width."""
    return F.lpad(number.cast("string"), width, "0")

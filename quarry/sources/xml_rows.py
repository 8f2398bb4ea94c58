"""Reader for XML row dumps with one ``<row A="..." B="..." />`` element per line.

Lines that hold no row element (the XML declaration, the wrapper element, blank
lines) are skipped. Attribute values are read with Spark's ``from_xml``, which
decodes entities (``&amp;``, ``&#233;``, ``&#xA;``) and trims surrounding white
space, against a fixed schema of string attributes; typing is left to the caller
so that bad values can be reported instead of silently nulled.

``from_xml`` rejects an element that repeats an attribute, so attribute names are
also listed with a pattern that walks the quoted values left to right; a row whose
names are not distinct is flagged ``repeated``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_ELEMENT = "^\\s*<row[\\s/>]"
# name="value" or name='value'; values cannot hold their own quote character.
ATTRIBUTE = "([A-Za-z_:][-A-Za-z0-9_.:]*)\\s*=\\s*(?:\"[^\"]*\"|'[^']*')"
_PREFIX = "_"


def row_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Only the lines that hold a row element."""
    return lines.where(F.col(value).rlike(ROW_ELEMENT))


def parse_rows(lines: DataFrame, attributes: Sequence[str], value: str = "value") -> DataFrame:
    """One row per row-element line: ``value``, ``names``, ``repeated``, then one
    string column per requested attribute, named as the attribute (null if absent)."""
    schema = ", ".join(f"`{_PREFIX}{a}` string" for a in attributes)
    parsed = F.from_xml(F.col(value), schema, {"attributePrefix": _PREFIX, "mode": "PERMISSIVE"})
    names = F.regexp_extract_all(F.col(value), F.lit(ATTRIBUTE), 1)
    # Filters on the attributes are not pushed below an explode, so that each line is parsed once.
    rows = row_lines(lines, value).select(
        F.col(value).alias("value"), F.explode(F.array(F.struct(parsed.alias("x"), names.alias("names")))).alias("_r")
    )
    return rows.select("value", F.col("_r.x").alias("_x"), F.col("_r.names").alias("names")).select(
        "value",
        "names",
        (F.size("names") != F.size(F.array_distinct("names"))).alias("repeated"),
        *[F.col(f"_x.`{_PREFIX}{a}`").alias(a) for a in attributes],
    )

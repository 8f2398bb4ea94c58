"""Chart data documents: a one-row DataFrame of parallel lists written as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.sinks.versions import new_version_path


def write_chart_json(chart: DataFrame, root: str) -> str:
    """Write the chart row (e.g. ``labels``, ``data``) as one JSON document; returns its folder."""
    _, path = new_version_path(chart.sparkSession, root)
    chart.coalesce(1).write.json(path)
    return path

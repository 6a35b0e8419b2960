"""Row counts taken while another action reads the rows, without a scan of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RowCount:
    """Counts the rows that pass one point of a plan.

    Exact when the rows are written by the stage that reads them, as in cleaning: the
    tasks of a last stage count once even if they are repeated.
    """

    def __init__(self) -> None:
        self._seen = Observation()

    def over(self, df: DataFrame) -> DataFrame:
        return df.observe(self._seen, F.count(F.lit(1)).alias("rows"))

    @property
    def value(self) -> int:
        """The count; waits for the action that reads the rows."""
        return self._seen.get.get("rows", 0)

"""Equal-width histogram bins whose range is given by two columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """`count` bins from column `low` to column `high`; only the last includes its upper edge."""

    low: str
    high: str
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("a histogram needs at least one bin")

    def index_of(self, col_name: str) -> Column:
        """Return the bin index of each value, i.e. the number of inner edges at or below it.

        Dividing by the bin width instead would put some values on the wrong side of an edge.
        """
        terms = [
            f"int({col_name} >= {self._inner_edge(index)})"
            for index in range(1, self.count)
        ]
        return F.expr(" + ".join(terms) or "0")

    def lower_edge(self, index: str) -> Column:
        """Return the lower edge of the bin in column `index`."""
        return F.expr(self._inner_edge(index))

    def upper_edge(self, index: str) -> Column:
        """Return the upper edge of the bin in column `index`; exactly `high` for the last bin."""
        next_edge = self._inner_edge(f"{index} + 1")
        return F.expr(f"if({index} = {self.count - 1}, {self.high}, {next_edge})")

    def _inner_edge(self, index: int | str) -> str:
        return f"({index}) * (({self.high} - {self.low}) / {self.count}) + {self.low}"

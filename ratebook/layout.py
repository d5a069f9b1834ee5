"""Bulletin page layout: table positions, labels, and number and month formats."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column

from ratebook.functions.numbers import parse_locale_number, normalize_separators
from ratebook.functions.periods import SPANISH_MONTHS


class Positions(NamedTuple):
    """Zero-based record indices of a page's two headers and two label-value records.

    The first is in the table of maximum rates and the others in the table of reference rates.
    Use a column name instead of an index for a position that varies by page.
    """

    maximum_header: int | str = 3
    reference_header: int | str = 4
    term_pairs: int | str = 22
    other_pairs: int | str = 23

    @property
    def last(self) -> float:
        """The maximum position, or infinity if any position varies by page."""
        return max(
            math.inf if isinstance(position, str) else position for position in self
        )


@dataclass(frozen=True)
class Layout:
    """Parsing configuration for a family of bulletins. The defaults describe the standard page.

    Attributes:
        positions: the positions of the headers and the two records of label-value pairs.
        maximum_table: the zero-based index of the table with the month and the maximum rates.
        reference_table: the index of the table with the reference rates and label-value pairs.
        key_colspan: the minimum column span that makes a cell the key of a record.
        header_gap: the offset, in records, from a header to its first data record.
        rate_header: the required header of the rate column.
        term_keyword: the keyword that identifies a deposit-term label.
        term_category: the category under which deposit-term rates are stored.
        other_keyword: the keyword that identifies the label of any other rate.
        other_category: the category under which other rates are stored.
        thousands: the thousands separator.
        decimal: the decimal separator.
        months: the month names in lower case and without accents, starting with January.
    """

    positions: Positions = Positions()
    maximum_table: int = 0
    reference_table: int = 1
    key_colspan: int = 3
    header_gap: int = 2
    rate_header: str = "% anual"
    term_keyword: str = "Plazo"
    term_category: str = "TASAS POR PLAZO"
    other_keyword: str = "Tasa"
    other_category: str = "OTRAS TASAS"
    thousands: str = "."
    decimal: str = ","
    months: tuple[str, ...] = SPANISH_MONTHS

    @property
    def rate_tables(self) -> list[tuple[str, int, int | str]]:
        """The side, table index and header position of each of the two tables of segment rates."""
        return [
            ("maximum", self.maximum_table, self.positions.maximum_header),
            ("reference", self.reference_table, self.positions.reference_header),
        ]

    def rewrite(self, text: Column) -> Column:
        """Normalize the thousands and decimal separators in a value cell's text."""
        return normalize_separators(text, self.thousands, self.decimal)

    def parse(self, text: Column) -> Column:
        """Parse a value cell into ``struct<text, num>``."""
        return parse_locale_number(text, self.thousands, self.decimal)


STANDARD_LAYOUT = Layout()

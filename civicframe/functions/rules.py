"""Binary classification rules for text labels."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


@dataclass(frozen=True)
class LabelRule:
    """Assign ``matched_class`` to labels that are listed or match a pattern, and ``default_class`` to all others.

    Listed labels are compared exactly, the pattern may match anywhere, and a null label takes the default.
    """

    labels: tuple[str, ...]
    pattern: str
    matched_class: str
    default_class: str

    def matches(self, label: Column) -> Column:
        """Check whether the label belongs to the matched class. The result is never null."""
        return coalesce(
            label.isin(*self.labels) | label.rlike(self.pattern), lit(False)
        )

    def classify(self, label: Column) -> Column:
        """Return the label's class."""
        return when(self.matches(label), self.matched_class).otherwise(
            self.default_class
        )

    def matched_by(self, label: Column) -> Column:
        """Return the part of the rule that determined the class: ``list``, ``pattern`` or ``default``."""
        return (
            when(label.isin(*self.labels), "list")
            .when(label.rlike(self.pattern), "pattern")
            .otherwise("default")
        )

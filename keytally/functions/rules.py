"""Record validation rules."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from keytally.functions.records import has_content, is_record
from keytally.functions.text import BAD_DATA_SPACED_TEMPLATE, format_template


class ValidationRule(ABC):
    """Base class for the rules used by operators and jobs. Subclass it to add custom checks."""

    @abstractmethod
    def reason(self) -> Column:
        """Return a short rejection reason code, or null if the record is valid."""

    def message(self) -> Column:
        """Return the error message for an invalid record."""
        return self.reason()

    def is_bad(self) -> Column:
        """Return whether the record is invalid. Never returns null."""
        return self.reason().isNotNull()


@dataclass(frozen=True)
class RejectMultiples(ValidationRule):
    """Rejects null values, multiples of ``divisor`` and, optionally, null event times."""

    divisor: int = 20
    template: str = BAD_DATA_SPACED_TEMPLATE
    needs_event_time: bool = False

    def __post_init__(self) -> None:
        if self.divisor <= 0:
            raise ValueError("divisor must be positive")

    def reason(self) -> Column:
        value = col("value")
        reason = when(value.isNull(), "no_value").when(
            value % self.divisor == 0, "bad_value"
        )
        if self.needs_event_time:
            return when(col("ts_ms").isNull(), "no_time").otherwise(reason)
        return reason

    def message(self) -> Column:
        return format_template(self.template, col("value"))


@dataclass(frozen=True)
class RequireSequenceNumber(ValidationRule):
    """Rejects records without a ``seq``, then delegates to the optional ``further`` rule."""

    further: ValidationRule | None = None

    def reason(self) -> Column:
        return self._first(lit("no_seq"), self.further and self.further.reason())

    def message(self) -> Column:
        seq_error = format_template(
            "Record (%s,%s) has no seq", col("key"), col("value")
        )
        return self._first(seq_error, self.further and self.further.message())

    @staticmethod
    def _first(seq_error: Column, fallback: Column | None) -> Column:
        return when(~is_record() & has_content(), seq_error).otherwise(fallback)


VALUE_RULE = RejectMultiples()
RECORD_RULE = RejectMultiples(needs_event_time=True)

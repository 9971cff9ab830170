"""Order status recoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six recoded statuses: upper-case source label -> stored label.
STATUS_LABELS = {
    "SHIPPED": "ENVIADO",
    "CANCELLED": "CANCELADO",
    "IN PROCESS": "EM PROCESSAMENTO",
    "RESOLVED": "RESOLVIDO",
    "DISPUTED": "EM DISPUTA",
    "ON HOLD": "EM ESPERA",
}


def _label_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv])


# Edge white space for trimmed_label: ASCII blanks and every Unicode space separator,
# the no-break space included.
_EDGE_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def mapped_label(status: Column) -> Column:
    """Target label of a status compared case-insensitively, or NULL."""
    return F.try_element_at(_label_map(), F.upper(status))


def recode(status: Column, unmapped: str = "keep") -> Column:
    """Recode to the target labels.

    ``unmapped="keep"`` leaves other values exactly as they were;
    ``unmapped="upper"`` upper-cases them.  NULL stays NULL.
    """
    if unmapped not in ("keep", "upper"):
        raise ValueError(f"unmapped must be 'keep' or 'upper', not {unmapped!r}")
    fallback = status if unmapped == "keep" else F.upper(status)
    return F.coalesce(mapped_label(status), fallback)


def trimmed_label(status: Column) -> Column:
    """Label a status would get once edge blanks, no-break spaces included, are removed."""
    return mapped_label(F.regexp_replace(status, _EDGE_BLANKS, ""))

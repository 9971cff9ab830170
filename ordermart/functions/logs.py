"""Parsing of console run-log lines and audit-log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terminal colour codes: ESC '[' digits 'm'.
COLOUR_CODE = r"\x1B\[\d+m"
# '[yyyy-MM-dd HH:mm:ss] [LEVEL] layer: text' once colour codes are removed.
RUN_LINE = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([A-Z]+)\] ([^:]*): (.*)$"
STEP_LINE = r"^step '([^']*)' (done|failed: (.*))$"
READ_LINE = r"^read (\d+) rows$"
FINISHED_LINE = r"^finished in ([0-9]+(?:\.[0-9]+)?) s$"
# Edge white space: ASCII blanks and every Unicode space separator.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_colours(line: Column) -> Column:
    return F.regexp_replace(line, COLOUR_CODE, "")


def run_line_fields(line: Column) -> dict[str, Column]:
    """Time, level, layer and text of a run-log line (NULLs if it does not match)."""
    plain = strip_colours(line)
    matched = plain.rlike(RUN_LINE)

    def part(i: int) -> Column:
        return F.when(matched, F.regexp_extract(plain, RUN_LINE, i))

    return {
        "at": F.try_to_timestamp(part(1), F.lit("yyyy-MM-dd HH:mm:ss")),
        "level": part(2),
        "layer": part(3),
        "text": part(4),
    }


def normalised(c: Column) -> Column:
    """Edge white space removed and lower-cased, for comparing names and events."""
    return F.lower(F.regexp_replace(c, EDGE_SPACE, ""))


def failed_step(text: Column) -> Column:
    """Quoted step name of a 'step 'S' failed: ...' text, else NULL."""
    step = F.regexp_extract(text, r"^step '([^']*)' failed: ", 1)
    return F.when(step != "", step)


def failure_reason(text: Column) -> Column:
    """Text after the first 'failed: ', exactly; NULL when absent."""
    pos = F.instr(text, "failed: ")
    return F.when(pos > 0, text.substr(pos + 8, F.length(text)))

"""Text serialization formats for the levels of a run."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string

# Patterns for serialized ids and weights. Weights use JVM formatting: 19.0, 1.0E7, 5.0E-4.
FIELD_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?",
}


@dataclass(frozen=True)
class LineFormat:
    """Line format for ``level_N_<kind>`` directories: a template with one ``%s`` per field."""

    kind: str
    template: str
    fields: dict[str, str]

    def folder(self, level: int) -> str:
        """Return the directory name for ``level``."""
        return f"level_{level}_{self.kind}"

    @property
    def folder_pattern(self) -> str:
        """Regex matching the directory names, with the level as its only capture group."""
        return f"level_([0-9]+)_{self.kind}"

    def level_of(self, folder_col: str) -> str:
        """Return SQL that extracts the level from ``folder_col``, or null if it does not match."""
        return rf"try_cast(regexp_extract({folder_col}, r'\A{self.folder_pattern}\z', 1) AS int)"

    def render(self) -> Column:
        """Return a column that formats each row as a line of text."""
        string_cols = [
            expr(f"string({dtype}({name}))") for name, dtype in self.fields.items()
        ]
        return format_string(self.template, *string_cols)

    def split(self, line_col: str) -> str:
        """Return SQL that splits ``line_col`` into field strings, all empty if it is malformed.

        A single regex pass extracts the fields of matching lines and clears all other lines.
        """
        groups = tuple(f"({FIELD_PATTERNS[dtype]})" for dtype in self.fields.values())
        pattern = rf"(?s)\A(?:{re.escape(self.template) % groups}|.*)\z"
        replacement = ",".join(f"${index}" for index in range(1, len(groups) + 1))
        return f"split(regexp_replace({line_col}, r'{pattern}', '{replacement}'), ',')"

    def values(self, fields_col: str) -> list[str]:
        """Return SQL expressions that cast each field from :meth:`split` to its declared type."""
        return [
            f"try_cast(nullif(get({fields_col}, {position}), '') AS {dtype}) AS {name}"
            for position, (name, dtype) in enumerate(self.fields.items())
        ]

    def is_complete(self) -> str:
        """Return SQL that checks that all ids fit in 64 bits and all weights are finite."""
        checks = [
            f"{name} IS NOT NULL" if dtype == "bigint" else f"{name} < double('inf')"
            for name, dtype in self.fields.items()
        ]
        return f"coalesce({' AND '.join(checks)}, false)"


# The line formats of a saved run. Other tools read them, so they must not change.
VERTEX_LINES = LineFormat(
    "vertices",
    "(%s,{Type of Community:%s,TotalDegreeOfCommunity:%s,inDegreeOfCommunity:%s,degreeOfNode:%s})",
    {
        "id": "bigint",
        "community": "bigint",
        "community_total": "double",
        "self_weight": "double",
        "degree": "double",
    },
)
EDGE_LINES = LineFormat(
    "edges", "Edge(%s,%s,%s)", {"src": "bigint", "dst": "bigint", "weight": "double"}
)
MODULARITY_FOLDER = "qvalues"
MODULARITY_TEMPLATE = "(%s,%s)"
MODULARITY_PATTERN = rf"\(([0-9]+),(-?{FIELD_PATTERNS['double']})\)"

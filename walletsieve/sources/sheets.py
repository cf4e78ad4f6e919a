"""Sheets that people hand over: text cells under column names of their own.

A sheet is a DataFrame whose cells are text.  The caller says which column has
which role; order and further columns don't matter.  Lists are cells joined by
``, `` and come back in cell order, and only numbers are converted, so texts
such as ``NA`` or ``0`` stay what they are.  A missing cell and an empty one are
the same, except for the action of a rule, where an empty text names unnamed calls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Roles of a profile sheet with the types of their values.
PROFILE_ROLES = {
    "wallet": "string",
    "actions": "array<string>",
    "interactions": "bigint",
    "projects": "array<string>",
    "transactions": "bigint",
    "balance": "decimal(18,2)",
    "label": "string",
    "blacklist": "string",
}
RULE_ROLES = {"rule_no": "bigint", "action": "string", "min_interactions": "double"}
SEPARATOR = ", "


def _typed(cell, kind: str):
    filled = F.nullif(cell, F.lit(""))
    if kind == "array<string>":
        return F.when(filled.isNull(), F.array().cast(kind)).otherwise(F.split(cell, SEPARATOR))
    return filled if kind == "string" else F.trim(filled).cast(kind)


def bind(sheet: DataFrame, columns: dict[str, str], roles: dict[str, str]) -> DataFrame:
    """``sheet`` with typed columns named by role; ``columns`` maps each role to the sheet's column name."""
    for role in roles:
        if role not in columns:
            raise ValueError(f"no column is given for {role!r}")
        if columns[role] not in sheet.columns:
            raise ValueError(f"the sheet has no column {columns[role]!r}")
    cell = lambda role: sheet[f"`{columns[role]}`"]
    return sheet.select(*[(cell(r) if r == "action" else _typed(cell(r), kind)).alias(r) for r, kind in roles.items()])

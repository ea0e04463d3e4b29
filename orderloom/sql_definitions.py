"""Reference queries in plain DuckDB SQL, used to validate the Spark jobs.

Each ``sql/<name>.sql`` file next to the jobs contains one ``SELECT``. It can read the ``raw_*``
tables and reference other SQL files by name.
"""

import re
from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

_NUMBER_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})? *'"
_TIMESTAMP_PATTERN = (
    r"' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *'"
)

# Macros that the SQL files use to cast a raw column; ``@`` is the column placeholder.
_PARSER_MACROS = {
    "as_number": f"if(regexp_full_match(@, {_NUMBER_PATTERN}) AND isfinite(try_cast(@ AS DOUBLE)), "
    "try_cast(@ AS DOUBLE), NULL)",
    "as_int": f"if(regexp_full_match(@, {_NUMBER_PATTERN}), "
    "try_cast(trunc(try_cast(@ AS DOUBLE)) AS INTEGER), NULL)",
    "as_money": f"if(regexp_full_match(@, {_NUMBER_PATTERN}), try_cast(@ AS DECIMAL(18, 2)), NULL)",
    "as_time": f"if(regexp_full_match(@, {_TIMESTAMP_PATTERN}) AND trim(@) >= '0001', "
    "try_cast(trim(@) AS TIMESTAMP), NULL)",
}


def build_sql_query(name: str, extra_files: Iterable[Path] = ()) -> str:
    """Build a self-contained query for ``name``, inlining its dependencies as CTEs."""
    files = {
        path.stem: path
        for path in (*Path(__file__).parent.glob("*/sql/*.sql"), *extra_files)
    }
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = re.sub(
            r"--.*\n", "", files[current].read_text(encoding="utf-8")
        )
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        dependencies[current] = sorted(files.keys() & set(table_refs))
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    macro_pattern = rf"\b({'|'.join(_PARSER_MACROS)})\((\w+)\)"
    return re.sub(
        macro_pattern,
        lambda match: _PARSER_MACROS[match[1]].replace("@", match[2]),
        query,
    )

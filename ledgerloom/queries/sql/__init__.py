"""Reference DuckDB SQL that computes the expected results of the exact queries from the input tables.

The SQL favours readability over scalability and shares no code with the Spark jobs. A ``{{name}}`` placeholder
expands to the contents of the SQL file with that name, wrapped in parentheses.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Return the paths of the SQL files in this package and any extra folders, keyed by file stem."""
    return {
        file.stem: file
        for folder in (Path(__file__).parent, *extra_folders)
        for file in folder.glob("*.sql")
    }


def statement(name: str, files: Mapping[str, Path] | None = None) -> str:
    """Load a SQL file and recursively expand its placeholders into one self-contained statement."""
    files = files or sql_files()
    template = files[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1], files)})", template
    )

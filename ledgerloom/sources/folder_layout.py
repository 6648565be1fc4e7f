"""Extract a file's account from its path using a caller-supplied template."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract, when, xxhash64

_WILDCARD_PATTERNS = {"{account}": "([^/]+)", "{statement}": "(-?[0-9]+)", "*": "[^/]*"}
_PLACEHOLDER_PATTERN = r"\{[^/{}]*\}"
DEFAULT_ACCOUNT = "0"


@dataclass(frozen=True)
class FolderLayout:
    """The folders between the root of the uploads and a file, such as ``banks/*/acct-{account}/**``.

    ``{account}`` is any text that names the account; several are joined by slashes, and without one all files belong
    to ``ONLY_ACCOUNT``. ``{statement}`` is a statement's number. ``*`` is any text within a folder's name, and ``**``
    any number of folders. A template that starts with a slash describes the whole path instead.
    """

    template: str = "{account}/**"

    def __post_init__(self) -> None:
        if unknown := set(re.findall(_PLACEHOLDER_PATTERN, self.template)) - set(
            _WILDCARD_PATTERNS
        ):
            raise ValueError(
                f"A layout knows {{account}} and {{statement}}, but not {', '.join(sorted(unknown))}."
            )

    def _pattern(self, root: str) -> str:
        def segment_to_regex(segment: str) -> str:
            parts = (
                _WILDCARD_PATTERNS.get(part) or re.escape(part)
                for part in re.split(rf"({_PLACEHOLDER_PATTERN}|\*)", segment)
            )
            return "(?:[^/]+/)*?" if segment == "**" else f"{''.join(parts)}/"

        prefix = (
            r"(?:[^/]+:(?://[^/]*)?+)?/"
            if self.template.startswith("/")
            else rf"{re.escape(root)}(?:/|\z)"
        )
        return rf"\A{prefix}{''.join(map(segment_to_regex, filter(None, self.template.split('/'))))}[^/]*\z"

    def _field(self, placeholder: str, root: str, default: str | None) -> Column:
        pattern = self._pattern(root.rstrip("/"))
        groups = [
            group
            for group, name in enumerate(
                re.findall(_PLACEHOLDER_PATTERN, self.template), start=1
            )
            if name == placeholder
        ]
        extracted = concat_ws(
            "/", *(regexp_extract("path", pattern, group) for group in groups)
        )
        return when(
            col("path").rlike(pattern),
            extracted if groups else lit(default).cast("string"),
        )

    def account(self, root: str) -> Column:
        """Return the exact account name from the ``path`` column, or null if the path does not match the template."""
        return self._field("{account}", root, DEFAULT_ACCOUNT)

    def statement(self, root: str) -> Column:
        """Return the statement number from the ``path`` column, or null if the template does not capture one."""
        return self._field("{statement}", root, None).try_cast("long")


def account_id(account: Column) -> Column:
    """Derive an ID from an account name: its numeric value if it is an integer in canonical form, otherwise its hash."""
    numeric_id = account.try_cast("long")
    return when(numeric_id.cast("string") == account, numeric_id).when(
        account.isNotNull(), xxhash64(account)
    )

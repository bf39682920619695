"""Writing small export files for reader and stream tests. All rows are made up for the tests."""

from __future__ import annotations

import os

from postscope.schema import RAW_FIELDS


def _field(v) -> str:
    if v is None:
        return ""
    return '"' + str(v).replace('"', '""') + '"'


def write_export(folder: str, name: str, rows: list[dict], header=RAW_FIELDS) -> str:
    from builders import DEFAULTS

    os.makedirs(folder, exist_ok=True)
    lines = [",".join(header)]
    for r in rows:
        full = {**DEFAULTS, **r}
        lines.append(",".join(_field(full[c]) for c in header))
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return path

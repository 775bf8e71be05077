"""The inferred extract schema against a brute-force merge of every line in Python."""

from __future__ import annotations

import json
import os

import pytest

from caselens.plans import extracts


def _kind(value):
    """Type of one non-null JSON value, as (name, digits) with digits for big integers."""
    if isinstance(value, bool):
        return ("boolean", 0)
    if isinstance(value, int):
        digits = len(str(abs(value)))
        return ("long", digits) if -(2**63) <= value < 2**63 else ("decimal", digits)
    if isinstance(value, float):
        return ("double", 0)
    if isinstance(value, str):
        return ("string", 0)
    if isinstance(value, dict):
        return ("struct", 0)
    return ("array", 0)


def _merge(kinds: set) -> str:
    names = {k for k, _ in kinds}
    if not names:
        return "string"
    if len(names) == 1:
        name = next(iter(names))
        if name == "decimal":
            return f"decimal({max(d for _, d in kinds)},0)"
        return name
    if names <= {"long", "decimal"}:
        return f"decimal({max(d for _, d in kinds)},0)"
    if names <= {"long", "decimal", "double"}:
        return "double"
    return "string"


def _reject(constant):
    raise ValueError(f"{constant} is not standard JSON")


def brute_force_schema(texts: list[str]) -> dict[str, str]:
    seen: dict[str, set] = {}
    children: dict[str, list] = {}

    def visit(path, value):
        seen.setdefault(path, set())
        if value is None:
            return
        seen[path].add(_kind(value))
        if isinstance(value, dict):
            for k, v in value.items():
                children.setdefault(path, []).append((k, v))
        elif isinstance(value, list):
            for v in value:
                visit(f"{path}.element" if path else "element", v)

    corrupt = False
    for t in texts:
        if t.strip() == "":
            continue
        try:
            obj = json.loads(t, parse_constant=_reject)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            corrupt = True
            continue
        for k, v in obj.items():
            visit(k, v)
    out: dict[str, str] = {}

    def resolve(path):
        out[path] = _merge(seen[path])
        if out[path] == "struct":
            for k, v in children.get(path, []):
                visit(f"{path}.{k}", v)
            for k in {k for k, _ in children.get(path, [])}:
                resolve(f"{path}.{k}")
        if out[path] == "array":
            element = f"{path}.element"
            seen.setdefault(element, set())
            resolve(element)

    for top in [p for p in list(seen) if "." not in p]:
        resolve(top)
    if corrupt:
        out["_corrupt_record"] = "string"
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inferred_schema_matches_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = spark.read.parquet(os.path.join(folder, "application_lines.parquet"))
    texts = [r[0] for r in lines.select("line_text").collect()]
    got = {r["path"]: r["data_type"] for r in extracts.inferred_schema(spark, folder).collect()}
    assert got == brute_force_schema(texts)

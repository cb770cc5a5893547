"""The library stands alone: it imports nothing outside itself and Spark's stack,
and names no sample-data folder."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent
ALLOWED_TOP = {"orderlens", "pyspark", "py4j", "__future__", "argparse", "collections",
               "concurrent", "datetime", "functools", "inspect", "sys", "tempfile", "typing",
               "uuid", "re", "math", "os", "unicodedata"}


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def library_files() -> list[pathlib.Path]:
    """All modules but those of the training-data operators, which may use more packages."""
    return [p for p in (ROOT / "orderlens").rglob("*.py") if "llm" not in p.parts]


def test_library_imports_only_itself_and_spark():
    for path in library_files():
        extra = _imports(path) - ALLOWED_TOP
        assert not extra, f"{path.name} imports {sorted(extra)}"


def test_library_names_no_sample_folder():
    for path in (ROOT / "orderlens").rglob("*.py"):
        text = path.read_text()
        assert "testdata" not in text and "sf0." not in text, path.name


def test_training_data_operators_can_be_left_out():
    assert not [p.name for p in library_files() if "orderlens.llm" in p.read_text()]

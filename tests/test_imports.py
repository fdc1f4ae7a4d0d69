"""The jobs work without the corpus package."""

import subprocess
import sys

CODE = """
import importlib, pkgutil, sys
sys.modules["ledgerlane.llm"] = None
import ledgerlane
for module in pkgutil.walk_packages(ledgerlane.__path__, "ledgerlane.", onerror=lambda name: None):
    if not module.name.startswith("ledgerlane.llm") and module.name != "ledgerlane.__main__":
        importlib.import_module(module.name)
"""


def test_every_other_module_imports_without_the_corpus_package():
    done = subprocess.run([sys.executable, "-c", CODE], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr

"""Tests that the README's code example runs."""

import re
from pathlib import Path

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_example_runs(spark, small_dir, tmp_path):
    [example] = re.findall("```python\n(.*?)```", README, re.DOTALL)
    namespace = {"spark": spark, "data_dir": small_dir, "output_dir": str(tmp_path)}
    exec(example, namespace)
    assert 0 < namespace["stored"].count() < namespace["rates"].count()

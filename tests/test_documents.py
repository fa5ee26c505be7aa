"""Test that the documentation stays in sync with the code."""

import re
from pathlib import Path

import pytest

from shelfcast.jobs import JOBS

ROOT = Path(__file__).parents[1]


def test_all_jobs_are_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs" / "jobs.md").read_text(), re.MULTILINE
    )
    assert documented_jobs == list(JOBS)


@pytest.mark.fits
def test_readme_examples_run(spark, data_root, capsys):
    examples = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    for example in examples:
        exec(example, {"spark": spark, "data_dir": str(data_root / "sf0.001")})
    stdout = capsys.readouterr().out
    assert "n_orders" in stdout and "baseline_mae" in stdout

"""Tests that the README examples work as written."""

import re
import shlex
from pathlib import Path

from ridgeway import cli

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_python_examples(spark, capsys):
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, {"spark": spark})
    assert "[Ash, Birch, Cedar]" in capsys.readouterr().out


def test_cli_examples_parse_and_all_jobs_are_documented():
    examples = re.findall(
        r"(?:-m ridgeway|__main__\.py) (.*--output.*)", README.replace("\\\n", "")
    )
    assert (
        len(
            [
                cli.build_parser().parse_args(shlex.split(example))
                for example in examples
            ]
        )
        == 5
    )
    assert [
        name
        for name in cli.BATCH_JOBS | cli.STREAMING_JOBS
        if f"`{name}`" not in README
    ] == []

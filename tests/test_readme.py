import re
from pathlib import Path

from cutline.plans.catalog import all_plans
from tests.by_hand import AGE_ROWS
from tests.support import write_text_folder

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


def test_readme_example_runs(spark, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    folders = [
        write_text_folder(tmp_path / "north", AGE_ROWS[:2]),
        write_text_folder(tmp_path / "south", AGE_ROWS[2:]),
    ]
    namespace = {"spark": spark, "folders": folders, "path": str(tmp_path / "run")}
    exec(example, namespace)
    assert namespace["errors"].select("cutoff", "mse").collect() == [(41, 0)]
    assert namespace["classes"].count() == len(AGE_ROWS)


def test_readme_lists_every_plan():
    assert [name for name in all_plans() if f"`{name}`" not in README] == []

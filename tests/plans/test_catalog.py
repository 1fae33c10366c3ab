import re
from pathlib import Path

from tradeloom.plans.catalog import discover_plans


def test_documented_plans_match_catalog():
    text = (Path(__file__).parents[2] / "docs" / "queries.md").read_text()
    assert re.findall(r"^- `(\w+)`", text, re.MULTILINE) == list(discover_plans())

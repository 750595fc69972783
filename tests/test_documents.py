import re
from pathlib import Path

from starloom.queries import all_queries


def test_catalogue_lists_every_query():
    catalogue = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\* \*\*`(\w+)`\*\*", catalogue, re.MULTILINE) == list(
        all_queries()
    )

"""A 24-account sample network with known results for both arithmetic modes."""

from __future__ import annotations

from pathlib import Path

from tests.odd_tables import ACCOUNT_HEADER

FRIENDS = {
    1: [2, 4, 5, 6, 8, 9, 10],
    2: [5, 6, 7, 8],
    3: [4, 6, 9, 10],
    4: [8],
    5: [6],
    6: [7, 8],
    7: [8],
    8: [16, 18],
    9: [13],
    11: [12, 13],
    12: [14],
    13: [14, 15],
    14: [15, 20],
    15: [11],
    16: [17, 19],
    17: [18, 19],
    18: [19],
    19: [20],
    20: [21, 22, 23],
    21: [22, 23],
    22: [23],
}
EDGES = [(src, dst) for src, friends in FRIENDS.items() for dst in friends]

# One entry per account export row. From the tenth row on, the ID differs from the row index.
ACCOUNT_IDS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 0, 1, 2, 3, 4, 5, 6, 6, 6, 6, 6, 6, 6, 6, 6]
LANGUAGES = (
    "TR EN EN EN EN EN EN FR EN EN FR FR FR FR FR FR JP JP JP JP DE DE DE DE".split()
)


def write_csv_exports(output_dir: Path) -> tuple[str, str]:
    """Write the edge and account CSV exports and return their paths."""
    edges_path = output_dir / "edges.csv"
    accounts_path = output_dir / "accounts.csv"
    edges_path.write_text(
        "numeric_id_1,numeric_id_2\n" + "".join(f"{a},{b}\n" for a, b in EDGES)
    )
    lines = [
        f"100,0,900,2016-01-01,2018-06-19,{account_id},0,{language},1"
        for account_id, language in zip(ACCOUNT_IDS, LANGUAGES)
    ]
    accounts_path.write_text("\n".join([ACCOUNT_HEADER, *lines]))
    return str(edges_path), str(accounts_path)


def read_folder(folder: Path) -> list[str]:
    """Return the sorted lines of all part files in a text output folder."""
    return sorted(
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    )

"""A small network of data quality edge cases. All data, including corrupt lines, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from coterie.sources.tables import SCHEMAS
from tests.support import create_arrow_table

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HUB = 7
IDS = [LOWEST, -5, *range(42), 2**40, HIGHEST]
LANGUAGES = [
    "EN",
    "EN",
    "EN",
    "DE",
    "en",
    " EN",
    "ＥＮ",
    "\U0001d404",
    "",
    None,
    "X" * 3000,
]
ACCOUNT_HEADER = "views,mature,life_time,created_at,updated_at,numeric_id,dead_account,language,affiliate"


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def vertex_line(
    vertex, community, total_degree="1.0", self_weight="0.0", degree="1.0"
) -> str:
    return (
        f"({vertex},{{Type of Community:{community},TotalDegreeOfCommunity:{total_degree},"
        f"inDegreeOfCommunity:{self_weight},degreeOfNode:{degree}}})"
    )


def edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    friendships = _friendships(rng)
    weights = [0.5, 1.0, 1.0, 2.5, 40.0, 40.0, None, 0.0, -1.0, math.nan, math.inf]
    return {
        "friendships": friendships,
        "interactions": [(*pair, rng.choice(weights)) for pair in 2 * friendships],
        "accounts": _accounts(rng),
        "team_members": _team_members(rng),
        "friendship_changes": _changes(rng, friendships),
        "edge_lines": _number_lines(rng, _edge_lines(friendships)),
        "account_lines": _number_lines(rng, _account_lines(rng)),
        "level_lines": _level_lines(rng),
        "lineitem": [
            (rng.randrange(25), rng.choice([*range(22), None])) for _ in range(90)
        ],
        "part": [(part, rng.choice(["A", "B", "b", None])) for part in range(-1, 20)],
    }


def _friendships(rng: random.Random) -> list[tuple]:
    communities = [IDS[start : start + 8] for start in range(0, len(IDS), 8)]
    rows = [
        tuple(rng.sample(community, 2)) for community in communities for _ in range(16)
    ]
    rows += [(HUB, rng.choice(IDS)) for _ in range(60)]
    rows += [(100 + i, 101 + i) for i in range(4)] + [(3, 100), (200, 201), (201, 202)]
    return rows + [(300, 300), (3, 3), (3, 3), (None, 4), (301, None), (None, None)]


def _accounts(rng: random.Random) -> list[tuple]:
    dates = [None, date(2019, 2, 3), date(2024, 1, 1), date(2024, 1, 2)]
    flags = [0, 0, 1, 1, None, 2]
    ids = IDS[1:] + rng.choices(IDS[1:], k=15) + [HUB] * 25 + [100, 200, 400]
    rng.shuffle(ids)
    return [
        (
            3 * row_index,
            vertex,
            rng.choice(
                [
                    None,
                    -3,
                    0,
                    10,
                    10,
                    2**21,
                    2**33,
                    2**45 + row_index,
                    rng.randrange(5000),
                ]
            ),
            rng.choice(flags),
            rng.choice([None, -1, 0, 900, 17]),
            rng.choice(dates),
            rng.choice(dates),
            rng.choice(flags),
            rng.choice(LANGUAGES),
            rng.choice(flags),
        )
        for row_index, vertex in enumerate(ids)
    ]


def _team_members(rng: random.Random) -> list[tuple]:
    # Account 100 has no membership row, so its default label collides with team ID 100.
    teams = [HUB, HUB, HUB, 100, -5, HIGHEST, None]
    rows = [
        (vertex, teams[i // 7] if i % 5 else rng.choice(teams), rng.choice(teams))
        for i, vertex in enumerate(IDS[:-3])
    ]
    return rows + [(400, 400, None), (401, None, 9), (402, 555, 555), (300, HUB, HUB)]


def _changes(rng: random.Random, friendships: list[tuple]) -> list[tuple]:
    pairs = rng.sample(friendships, 12) + [tuple(rng.sample(IDS, 2)) for _ in range(12)]
    pairs += [(5, 5), (None, 2), (500, 501)]
    change_types = ["add"] * 5 + ["remove"] * 4 + ["ADD", " add", "block", None]
    start = datetime(2025, 3, 1)
    timestamps = [
        start + timedelta(hours=hours) for hours in (0, 0, 13, 23.999, 24, 90)
    ] + [None]
    rows = [
        (
            change_id,
            *rng.sample(rng.choice(pairs), 2),
            rng.choice(change_types),
            rng.choice(timestamps),
            start,
        )
        for change_id in range(90)
    ]
    return rows + rng.choices(rows, k=30)


def _number_lines(rng: random.Random, lines: list[str | None]) -> list[tuple]:
    rows = [(i**7 - 40, line) for i, line in enumerate(lines)]
    return rng.sample(rows, len(rows))


def _edge_lines(friendships: list[tuple]) -> list[str | None]:
    header = "numeric_id_1,numeric_id_2"
    return [
        header,
        *(f"{a},{b}" for a, b in friendships),
        *(
            header,
            f"\ufeff{header}",
            "\ufeff1,2",
            "+1,002",
            "-0,1,more,é",
            "1,2,",
            "1,2\r",
        ),
        *("8,9\n", "8,9\n9,8", "8,9,\n9,8"),
        *(
            "1, 2",
            "1,2 ",
            '"1","2"',
            "1;2",
            "1",
            ",2",
            "1,2.0",
            "1e1,2",
            "١,2",
            "+,1",
            "--1,2",
        ),
        *(f"{HIGHEST + 1},1", f"{'0' * 30}4,5", f"1,2,{'x' * 5000}", "", None),
    ]


def _account_lines(rng: random.Random) -> list[str | None]:
    def format_account(vertex) -> str:
        return (
            f"10,0,5,2020-01-01,2020-01-06,{vertex},0,{rng.choice(LANGUAGES) or ''},1"
        )

    return [
        ACCOUNT_HEADER,
        *map(format_account, [0, 1, 2, 2, 900, "+5", "006", "x", "", HIGHEST + 1]),
        *(
            None,
            "",
            ACCOUNT_HEADER,
            "1,0,5,a,b,13",
            "1,0,5,a,b,14,0,",
            "1,0,5,,,15,0,FR,1,more",
        ),
        *(
            f"1.5,{2**31},,a,b,16, 0,FR,",
            '1,0,5,a,b,17,0,"EN,DE",1',
            "views2,0,5,a,b,18,0,FR,1",
        ),
        *map(format_account, range(19, 30)),
    ]


def _level_lines(rng: random.Random) -> list[tuple]:
    lines_by_folder: dict[str, list[str | None]] = {
        "qvalues": ["(0,0.25)"],
        "level_4_edges": ["cut"],
    }
    for level, (count, num_labels) in enumerate([(30, 14), (14, 10), (10, 7)]):
        vertices = [
            vertex_line(v, v % num_labels, "1.0", f"{2 * level}.0")
            for v in range(1, count)
        ]
        vertices += [
            vertices[0],
            vertex_line(2, 3),
            vertex_line(-4, 1, "1.0E7", "5.0E-1", "3"),
        ]
        vertices += [None, "", vertices[3][:-1], f" {vertices[4]}", vertices[5] * 2]
        vertices += [
            vertex_line(HIGHEST + 1, 1),
            vertex_line(1, 1, "1E999"),
            vertex_line("+1", 1),
        ]
        vertices += [
            vertex_line(1, 1, "-1.0"),
            vertex_line(1, 1, "1e7"),
            vertex_line(77, 77),
        ]
        vertices += [f"{vertices[1]}\n", f"{vertices[1]}\r", f"\ufeff{vertices[1]}"]
        endpoints = [
            (rng.randrange(count), rng.randrange(count)) for _ in range(count + 6)
        ]
        edges = [f"Edge({src},{dst},9.5)" for src, dst in endpoints]
        edges += [
            edges[0],
            "Edge(1,2,1.0)",
            "Edge(1,2,1.00)",
            "Edge(3,4,0.0)",
            "Edge(1,2)",
            None,
        ]
        lines_by_folder |= {
            f"level_{level}_vertices": vertices,
            f"level_{level}_edges": edges,
        }
    return [
        (folder, f"part-0000{rng.randrange(3)}", line)
        for folder, lines in lines_by_folder.items()
        for line in lines
    ]

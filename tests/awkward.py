"""Small edge-case input tables with nulls, duplicates, ties, extreme values and malformed text.

All hosts, signatures and corrupt lines are synthetic test data.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strainscope.sources import tables as T

MIN_TS, MAX_TS = -(2**63), 2**63 - 1
START = 1709510400

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "array<double>": pa.list_(pa.float64()),
}

HOST_GUIDS = [
    "",
    "H1",
    "h1",
    " h1",
    "h,(2)",
    "*",
    "Ａ",
    "\U0001f41b",
    *(f"g{n}" for n in range(32)),
]
REGULAR_FAMILIES = [f"KIT_{letter}{digit}" for letter in "ABCDEF" for digit in range(3)]
EDGE_CASE_FAMILIES = [
    "",
    "JS_E",
    "JS_EX",
    "JSXE",
    "W32/X",
    "A_",
    "_A",
    "P(a,b)",
    "É_Ａ",
    "É_\U0001f41b",
]
FAMILIES = [
    *REGULAR_FAMILIES,
    *EDGE_CASE_FAMILIES,
    "TROJ_GEN",
    "TROJ_GENX",
    "Malware",
    "malware",
    "HI",
]
EDGE_CASE_SIGNATURES = [
    *(None, "", ".", "_.A", "TROJ_", "A__B", "XJS_E.A", "JS_E.JS_E", '"JS_E"', " HI "),
    *("BKDR_A_V2.Y", "WORM_A.cfg", "TROJ_GENERIC.Z", "x" * 3000 + "KIT_F1" + "é" * 500),
]
COUNTRIES = [None, "", "XXX", "TW", "tw", "NA", "*"]
INDUSTRIES = [None, "-", "Not specified", "", "Bank", "Bank ", "*"]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -86400,
    -86401,
    MIN_TS,
    MAX_TS,
    1710720000,
    1711929600,
    1713139200,
]

INVALID_LOG_LINES = [
    *(
        "",
        "\t\t\t\t",
        "guid\tts\tcountry\tsignature\tindustry",
        "g1,1,TW,A_B,Bank",
        "g1\t1\tTW\tA_B",
    ),
    "g1\t1\tTW\tA_B\t\t\t",
    *(
        f"g1\t{ts}\tTW\tA_B\tBank"
        for ts in ("", " 1", "1 ", "1.0", "+", "1e3", "١", MAX_TS + 1)
    ),
    "g1\t1 \tTW\tA_B\tBank",
]
EDGE_CASE_LOG_LINES = [
    *(
        f"g1\t{ts}\tTW\tJS_E.A\tBank"
        for ts in ("+7", "-0", "0" * 30 + "5", MIN_TS, MAX_TS)
    ),
    *(
        "\t1\t\t\t-",
        "g2\t1\tTW\tKIT_A0\t\textra",
        'g3\t1\tTW\t"KIT_B0\tBank\t\t',
        "g4\t1\t\tA\t ",
    ),
]
REPORT = [
    *(
        f"(0.{n},3,(KIT_{c}0,3)\t(KIT_{c}1,4)\t(KIT_{c}2,5))"
        for n, c in enumerate("ABCDEF")
    ),
    "(0.1,3,(KIT_A0,3)\t(KIT_A1,4)\t(KIT_A2,5))",
    "(4.1E-4,4,(JS_E,3)\t(W32/X,4)\t(JS_E,)\t(KIT_A0,6))",
    "(2.0,2,(,3)\t(HI,9))",
    "(1.0,2,(NEVER_SEEN,3)\t(NOR-THIS,4))",
    *(
        "",
        "(0.5,0,)",
        "(0.5,2,(KIT_C0,3)\t(KIT_D",
        "(0.5,3",
        "(1,+1,(_A,3))",
        "((A_,1))",
    ),
]
ARCHIVE = {
    "host_index": [
        *(
            "(a,1)",
            "(a,01)",
            "(b,2)",
            "(b,3)",
            "(c,4)",
            "(d,4)",
            "(,5)",
            "(x,(y),6)",
            "(é ,7)",
        ),
        *("", "(e,)", "(e,-1)", " (e,8)", "(e,8) ", "(e,8", "(e," + "9" * 19 + ")"),
    ],
    "family_index": ["(a,1)", "(A,2)", "(a b," + "9" * 18 + ")"],
    "ratings": [
        "(1,1,1)",
        "(1,2,3)",
        "(1,2,4)",
        "(2,2,1)",
        "(2,2,1)",
        "(3,1,1)",
        "(1, 1,1)",
        "(1,1)",
    ],
    "train": ["(01,1,1)", "(2,2,1)", "(3,1,1)", "(1,1,1,1)", ""],
    "test": ["(1,2,3)", "(3,1,1)", "(9,9,9)", "(-1,1,1)"],
    "host_factors": [
        *(
            "(1,0.5\t-1.5E-3)",
            "(1,0.5\t-1.5E-3)",
            "(2,1\t2\t3)",
            "(2,1e+2\t-0\t1e-999)",
            "(3,1\t2)",
        ),
        *(
            "(4,NaN\t1\t1)",
            "(5,1e999\t1\t1)",
            "(6,.5\t1\t1)",
            "(7,1.\t1\t1)",
            "(8,1\t1\t)",
            "(9,)",
        ),
    ],
    "family_factors": ["(1,0.1\t0.2\t0.3)", "(2,+1\t1\t1)", "(3,1d\t1\t1)", "(4,1)"],
    "elsewhere": ["(z,1)"],
}


def _generate_detections(rng: random.Random, start_ts: int) -> list[tuple]:
    rows = []
    for kit_index, letter in enumerate("ABCDEF"):
        for host in HOST_GUIDS[8 + 5 * kit_index : 14 + 5 * kit_index]:
            country = (
                rng.choice(["TW", "", None])
                if kit_index % 3 == 0
                else rng.choice(COUNTRIES)
            )
            industry = (
                rng.choice(INDUSTRIES[:3])
                if kit_index % 3 == 1
                else rng.choice(INDUSTRIES)
            )
            for digit in rng.choices(range(3), k=7):
                ts = start_ts + rng.choice([0, 1800, 3600, 3601, 5402, 20 * 86400])
                rows.append(
                    (
                        host,
                        ts,
                        country,
                        f"KIT_{letter}{digit}.{rng.choice('AB')}",
                        industry,
                    )
                )
    signatures = [
        *EDGE_CASE_SIGNATURES,
        *(f"{name}.A" for name in FAMILIES[len(REGULAR_FAMILIES) :]),
    ]
    for _ in range(220):
        host = rng.choice([None, *HOST_GUIDS, *["g0"] * 20])
        ts = rng.choice(
            [*EDGE_CASE_TIMESTAMPS, *(start_ts + 86400 * day for day in range(28))]
        )
        rows.append(
            (
                host,
                ts,
                rng.choice(COUNTRIES),
                rng.choice(signatures),
                rng.choice(INDUSTRIES),
            )
        )
    rows += [("g1", ts, "TW", "KIT_A0", None) for ts in (None, MIN_TS, -1)]
    rows += [
        (f"c{n + offset}", MAX_TS, None, f"LINK_{n}", "-")
        for n in range(12)
        for offset in (0, 1)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate vectors on a coarse grid so that arithmetic is exact and ties are frequent."""
    return [
        (id_, [rng.choice([-1.0, -0.0, 0.0, 0.5, 2.0]) for _ in range(3)])
        for id_ in ids
    ]


def generate_tables() -> dict[T.Table, list[tuple]]:
    """Generate the rows for each input table."""
    rng = random.Random(7)
    host_ids = {guid: (n - 3) * 3_000_000_007 for n, guid in enumerate(HOST_GUIDS)}
    family_ids = {family: 100 - 3 * n for n, family in enumerate(FAMILIES)}
    lines = [
        "\t".join("" if field is None else str(field) for field in row)
        for row in _generate_detections(rng, START + 21 * 86400)
    ]
    lines += 2 * (INVALID_LOG_LINES + EDGE_CASE_LOG_LINES)
    ratings = [
        (host_id, family_id, rng.choice([1, 1, 2, 900]), rng.random() < 0.25)
        for host_id in list(host_ids.values())[:-2]
        for position, family_id in enumerate(family_ids.values())
        if rng.random() < (0.2 if position < len(REGULAR_FAMILIES) else 0.06)
    ]
    kit_factors = [
        (family_ids[f], [8.0 * (1 + n // 3), n % 2, 0.0])
        for n, f in enumerate(REGULAR_FAMILIES)
    ]
    kit_centers = [(50 - n, [8.0 * (1 + n // 2), 0.5, 0.0]) for n in range(12)]
    return {
        T.DETECTIONS: _generate_detections(rng, START),
        T.LOG_LINES: [
            *((rng.choice(["a", "b/c", ""]), line) for line in lines),
            ("junk", "x"),
        ],
        T.HOST_INDEX: [entry for n, entry in enumerate(host_ids.items()) if n % 7 != 6],
        T.FAMILY_INDEX: [
            entry for n, entry in enumerate(family_ids.items()) if n % 3 != 2
        ],
        T.RATINGS: ratings,
        T.HOST_FACTORS: _vectors(rng, [*list(host_ids.values())[4:], 5]),
        T.FAMILY_FACTORS: [
            *kit_factors,
            *_vectors(rng, [*list(family_ids.values())[18:-2], -4]),
        ],
        T.CENTERS: [
            *kit_centers,
            *_vectors(rng, [9, -2, 2**40, 4, 7]),
            (3, [99.0, 99.0, 99.0]),
        ],
        T.REPORT_LINES: [(10 * n - 20, line) for n, line in enumerate(REPORT)][::-1],
        T.ARCHIVE_LINES: [
            (folder, line) for folder in ARCHIVE for line in ARCHIVE[folder]
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[T.Table, list[tuple]]) -> str:
    """Write each table as a Parquet file in ``output_dir`` and return the directory path."""
    for table, rows in rows_by_table.items():
        schema = pa.schema(
            {name: ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
        )
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)

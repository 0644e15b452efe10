"""Build copies of the sample tables with edge-case rows. All added values are synthetic."""

import copy
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.schema import LOAN_FEATURES

EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    1e-300,
    1e12,
    -7e9,
    0.1,
]
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "#hash",
        "Male ",
        "male",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
    ),
    *("two\nlines", "old\rmac", "dos\r\nline", "\ttab"),
    *(
        "e\u0301",
        "\u00e9",
        "\uff5e",
        "\U0001f600",
        "\0",
        "a\0b",
        "\ufeffx",
        "\x85",
        "\u2028",
    ),
    "long " * 5000,
]
NUMERIC_STRINGS = [
    *(
        "",
        " ",
        "nan",
        "-NaN",
        "+nan",
        "5.",
        ".5",
        "+1e3",
        "1E-2",
        "1_000",
        "1_0.0_1e0_1",
        "-0",
    ),
    *("\u00a012\u3000", "\t7\x0b", "1e-999", "12k", "1d", "1f", "0x1p3"),
    *("inf", "Infinity", "1e999"),
    *(
        "_1",
        "1_",
        "1__0",
        "1_.5",
        ".",
        "-",
        "e5",
        "1e",
        "1 2",
        "\u0661",
        "\x1c3",
        "\u200b3",
        "NA",
    ),
]
FILE_NAMES = ["", ".csv", "plain", "a.b.c", "a.csv", "a.txt", "../up.csv", "x=1/y%.csv"]
FILE_NAMES += ["\u00e9" * 300]

HEADER = ",".join(LOAN_FEATURES.names)
RECORD = "4200,900,135,360,1,Female,No,3+,Not Graduate,No,Rural"
FILE_CONTENTS = [
    *(
        None,
        "",
        "\ufeff",
        " \t\r\n\n",
        HEADER,
        f"\ufeff\n{HEADER}\r\n",
        "just,words\n1,2\n",
    ),
    f"{HEADER}\n{RECORD}",
    f"{HEADER}\r{RECORD}\r \t\r\r{RECORD}\r",
    f"{HEADER}\n{RECORD},\n",
    f'{HEADER}\n{RECORD}\n"never closed,1\n{RECORD}\n',
    f'{HEADER}\n1,2,3,4,5,"ends in a doubled quote""',
    f'{HEADER}\n""\n,\n1,2\n"7"\n" 8 ",NA,"n/a"\n',
    f'{HEADER},loan_id,gender,\n{RECORD},"a ""b""\r\nc"d"e,Male,\n{RECORD}, x"y ,\\,"\\"\n',
    f'"loan_id",{HEADER},loan_status\n#1,{RECORD},Y\n"a\rb",{RECORD}\n',
    f"{HEADER}\n{RECORD}\n12k,inf,3\n",
    f"{HEADER.title()}\n{RECORD}\n",
    HEADER + f"\n{RECORD}" * 2500,
    HEADER + f"\n{RECORD}" * 2200 + ",one too many",
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    rng = random.Random(7)
    for name, mutate in _MUTATORS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        mutate(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _mutate_features(row: dict, rng: random.Random) -> None:
    row[rng.choice(LOAN_FEATURES.numerics)] = rng.choice(EDGE_CASE_NUMBERS)
    row[rng.choice(LOAN_FEATURES.categoricals)] = rng.choice(EDGE_CASE_STRINGS)


def _mutate_training(rows: list[dict], rng: random.Random) -> None:
    for row in rows[::4]:
        _mutate_features(row, rng)
    for i, row in enumerate(rows):
        # Cover all-missing columns, a constant column, and a tie for the mode.
        row |= {
            "coapplicant_income": rng.choice([None, math.nan]),
            "self_employed": None,
        }
        row |= {
            "loan_amount_term": rng.choice([0.1, None]),
            "married": ("Yes", "No")[i % 2],
        }
    rows[0]["row_id"], rows[-1]["row_id"] = -(2**63), 2**63 - 1


def _mutate_incoming(rows: list[dict], rng: random.Random) -> None:
    timestamps = ["2024-12-29 23:59:59", "2025-01-07 09:57:53", "2025-05-01"]
    timestamps = [datetime.fromisoformat(ts) for ts in timestamps]
    for i in range(300):
        row = rng.choice(rows) | {"application_id": 10**9 + i}
        row["branch_id"] = rng.choice([1, -5, 77])
        _mutate_features(row, rng)
        row |= {
            "sent_at": rng.choice(timestamps),
            "loan_id": rng.choice([None, "", "L", "l", "L "]),
        }
        rows += [row] * rng.choice([1, 1, 2, 30])
    null_row = dict.fromkeys(rows[0])
    rows.append(
        null_row | {"application_id": -1, "branch_id": 0, "sent_at": timestamps[2]}
    )


def _mutate_uploads(rows: list[dict], rng: random.Random) -> None:
    for i, text in enumerate(FILE_CONTENTS * 2):
        name = rng.choice(FILE_NAMES) if i < len(FILE_CONTENTS) else f"file {i}.csv"
        rows.append(rows[0] | {"upload_id": -i, "file_name": name, "csv_text": text})
    for i, name in enumerate(FILE_NAMES):
        rows.append(
            rows[0] | {"upload_id": -100 - i, "branch_id": -1, "file_name": name}
        )


def _mutate_records(rows: list[dict], rng: random.Random) -> None:
    lines = [
        None,
        "",
        " \u2003\n",
        "," * 10,
        "," * 11,
        "x",
        f'"{RECORD}"',
        f" {RECORD}\n",
    ]
    lines += [RECORD.replace("900", text) for text in NUMERIC_STRINGS]
    lines += [RECORD.replace("Female", text) for text in EDGE_CASE_STRINGS[1:]]
    for i, line in enumerate(lines):
        rows += [rows[0] | {"record_id": -i, "record_text": line}] * rng.choice([1, 3])


def _mutate_forms(rows: list[dict], rng: random.Random) -> None:
    for i in range(200):
        categorical_col = rng.choice(LOAN_FEATURES.categoricals)
        entry = rows[0] | {
            "entry_id": -i,
            categorical_col: rng.choice(EDGE_CASE_STRINGS),
        }
        for numeric_col in rng.sample(LOAN_FEATURES.numerics, 2):
            entry[numeric_col] = rng.choice([None, *NUMERIC_STRINGS])
        rows.append(entry)
    rows.append(rows[0] | dict.fromkeys(LOAN_FEATURES.names) | {"entry_id": -1000})


def _mutate_bundles(rows: list[dict], rng: random.Random) -> None:
    """Append two bundles with the same `saved_at`, shuffled nodes and edge-case thresholds."""
    complete_bundles = [
        row for row in rows if all(row.values()) and row["classifier"]["nodes"]
    ]
    for bundle_id, original in zip((2, 1), reversed(complete_bundles)):
        bundle = copy.deepcopy(original)
        bundle |= {"bundle_id": bundle_id, "saved_at": datetime(2025, 5, 1)}
        nodes = bundle["classifier"]["nodes"]
        rng.shuffle(nodes)
        for node in nodes:
            node["tree_no"] = 3 * node["tree_no"] + 1
            for field in ("node_no", "left_no", "right_no"):
                node[field] = node[field] and 1000 - node[field]
            if (node["slot"] or 0) >= len(LOAN_FEATURES.numerics):
                node["threshold"] = rng.choice([-0.5, 0.0, 0.5, 1.0])
        rows.append(bundle)


def _mutate_scores(rows: list[dict], rng: random.Random) -> None:
    score_samplers = [
        lambda: rng.choice(
            [None, math.nan, math.inf, 0.0, -0.0, 0.5, 1.0, 0.57, 0.07, -0.2, 1.5]
        ),
        lambda: 0.5 + rng.randrange(-20, 20) * 2**-53,
        lambda: 0.25,
        lambda: math.nan,
    ]
    for run_id, sample_score in enumerate(score_samplers, 900):
        for family in ("zeta", "alpha", "leafwise", "forest"):
            for i in range(120):
                status = (
                    "Y" if family == "forest" else rng.choice(["Y", "N", "y", None])
                )
                model_key = {
                    "run_id": run_id,
                    "family": family,
                    "candidate": i % 3,
                    "fold": i % 2,
                }
                rows.append(
                    model_key
                    | {"case_id": i, "loan_status": status, "score": sample_score()}
                )
    rows.append(rows[-1] | {"run_id": 950, "candidate": 2, "score": 0.9})


_MUTATORS = {
    "loan_applications": _mutate_training,
    "incoming_applications": _mutate_incoming,
    "csv_uploads": _mutate_uploads,
    "text_records": _mutate_records,
    "form_entries": _mutate_forms,
    "model_bundles": _mutate_bundles,
    "validation_scores": _mutate_scores,
}

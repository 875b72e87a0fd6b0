"""Test table builders. All text is synthetic, and much of it is intentionally malformed."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowmill.sources.tables import SCHEMAS, SEPARATORS

EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        ".",
        "1e",
        "e5",
        "+",
        "--1",
        "1.5d",
        "1.0f",
        "0x1p3",
        "1_000",
        "1 2",
        "n/a",
        "NULL",
        "²",
        "٣",
        "\xa01",
    ),
    *(
        "0",
        "-0",
        "0.0",
        "007",
        "+5",
        "-1",
        " 7",
        "7 ",
        "\v2\f",
        ".5",
        "5.",
        "1.2E+03",
        "+2e3",
        "1e-400",
        "1e400",
    ),
    *(
        "nan",
        "-nan",
        "+NaN",
        " nan ",
        "inf",
        "-Inf",
        "+infinity",
        "INFINITY",
        "infinit",
        "nanny",
    ),
]
EDGE_CASE_INTEGERS = [str(2**53 + 1), str(2**63 - 1), str(2**63), "0" * 30 + "7"]
EDGE_CASE_TEXTS = [
    *("", " ", " DV1 ", "É", "e\u0301", "İ", "\uffff", "📍"),
    *('"a', "a\\", "a\tb", "\0", "\u2028", "\x85", "\ufeffx"),
]


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def copy_tables_with_overrides(data_dir, folder, **overrides):
    """Copy all tables to ``folder``, replacing the rows of any table named in ``overrides``."""
    for table in SCHEMAS:
        source = f"{data_dir}/{table}.parquet"
        target = Path(folder) / f"{table}.parquet"
        target.parent.mkdir(parents=True, exist_ok=True)
        if table in overrides:
            pq.write_table(
                pa.Table.from_pylist(overrides[table], pq.read_schema(source)), target
            )
        else:
            shutil.copyfile(source, target)
    return str(folder)


def make_task(task_id, flow, owner_id=1, **overrides):
    flow_json = flow if isinstance(flow, str) else json.dumps(flow)
    row = {
        "task_id": task_id,
        "subtime": datetime(2024, 1, 1),
        "status": "waiting",
        "flow": flow_json,
        "owner_id": owner_id,
    }
    return {**row, **overrides}


def copy_tables_with_flows(data_dir, folder, flows, **files):
    """Copy the tables, using ``files`` as owner 1's uploads and ``flows`` as their tasks, queue and backlog."""
    pairs = [(path, line) for path, lines in files.items() for line in lines]
    lines = [
        {"line_id": i, "owner_id": 1, "path": path, "line": line}
        for i, (path, line) in enumerate(pairs)
    ]
    task_rows = [make_task(i, flow) for i, flow in enumerate(flows)]
    queue = [{"entry_id": i, "task_id": i} for i in range(len(flows))]
    uploads = dict.fromkeys(SEPARATORS, []) | {"record_lines": lines}
    return copy_tables_with_overrides(
        data_dir,
        folder,
        tasks=task_rows,
        code_tasks=task_rows,
        task_queue=queue,
        **uploads,
    )


def copy_tables_with_edge_cases(data_dir, folder):
    overrides = {}
    for table, lines in _make_edge_case_lines().items():
        rows = read_rows(data_dir, table)
        repeated_line = max(
            rows[:9], key=lambda row: row["line"][:1].isdigit() or " " in row["line"]
        )["line"]
        lines = [*lines, "", SEPARATORS[table], *[repeated_line] * (len(rows) // 2)]
        extra_rows = [
            {"line_id": -i, "owner_id": 77, "path": f"odd/{table}", "line": line}
            for i, line in enumerate(lines)
        ]
        overrides[table] = extra_rows[::2] + rows + extra_rows[1::2]
    files = [
        {
            "file_id": -i,
            "owner_id": 77,
            "folder": "odd",
            "file_name": "f",
            "charset": charset,
            "sep": sep,
            "content": content,
        }
        for i, (charset, sep, content) in enumerate(EDGE_CASE_FILES)
    ]
    return copy_tables_with_overrides(
        data_dir,
        folder,
        stored_files=read_rows(data_dir, "stored_files") + files,
        **overrides,
    )


EDGE_CASE_FILES = [
    ("utf-8", ",", b""),
    ("utf-8", ",", b"\n"),
    ("utf-8", ",", b"a,b\r\r\n\nc,\r"),
    (None, "\\E", "\ufeffa\\Eb\u2028c\x85".encode()),
    ("UTF-8", "||", "a|||b|\n|é".encode()[:-1]),
    ("utf-8", "$.", b"a$.b$xc"),
    ("GBK", "|", "億|漢\n".encode("gbk") + "中".encode("gbk")[:1]),
    ("iso-8859-1", "\\", bytes(range(256))),
    ("utf-16", "\t", "\ufeff".encode("utf-16-le")),
    ("UTF-16", "\t", "\ufeff\u0a0d\t📍\r\nb".encode("utf-16-be")[:-1]),
    ("latin-9", ",", b"a"),
    ("utf-8", "", b"a"),
    ("utf-8", None, b"a"),
]


def _make_edge_case_lines():
    return {
        "record_lines": [
            *(
                f"1|2024-01-01|dv1|s|a|fail|{n}|{n}|{n}|r"
                for n in EDGE_CASE_NUMBERS + EDGE_CASE_INTEGERS
            ),
            *(f"{t}|{t}|{t}|{t}|a|ok|1|1000|2|{t}" for t in EDGE_CASE_TEXTS),
            *("|" * n for n in (2, 5, 9, 10, 150)),
        ],
        "point_lines": [
            *(f"1,2,3,{n},0,0,0,1" for n in EDGE_CASE_NUMBERS),
            "0,0,0,0,0,0,0,0",
            ",".join(["1.5"] * 5000),
        ],
        "labelled_lines": [f"1,2,3,{n},0,0,0,1,2" for n in EDGE_CASE_NUMBERS],
        "twoclass_lines": ["\t".join([n, *"12300012"]) for n in EDGE_CASE_NUMBERS],
        "count_lines": [
            *(
                ";".join([*"12" * 10, n])
                for n in EDGE_CASE_NUMBERS + EDGE_CASE_INTEGERS
            ),
            ";".join("0" * 21),
        ],
        "basket_lines": [
            ",".join(EDGE_CASE_TEXTS * 2),
            ",".join(f"item{i}" for i in range(2000)),
            *["\uffff,📍,Z, "] * 9,
        ],
        "sentence_lines": [
            " ".join(EDGE_CASE_TEXTS),
            "... 'Tis (É)! a-B\t, _x_",
            " ".join(["po", "unheard"] * 1500),
        ],
    }

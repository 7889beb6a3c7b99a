"""Synthetic edge-case test data for all six tables."""

import csv
import io
import json
import math
import random
from datetime import timedelta

from tallywash.sources import tables
from tests.building import at, write

DATES = [
    *(
        "2024-01-31",
        "2024-02-29",
        "2024-08-01",
        "2024-11-30",
        "2023-11-02",
        "2023-12-31",
    )
    * 4,
    *(
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
    *(
        "2024-1-5",
        " 2024-01-05",
        "2024-01-5 ",
        "2024-01-05\n",
        "2024-01-05T",
        "+2024-01-05",
    ),
    *("2024/01/05", "20240105", "20240230", "31/01/2024", "01/31/2024", "٢٠٢٤-01-05"),
    *("2024-01-05 23:59:59", "2024-01-05 24:00:00", "2024", "today", "", "  ", None),
]
NAMES = [
    *(
        "Ana Roe",
        "ana roe",
        " Ana Roe ",
        "Ana  Roe",
        "Ana\xa0Roe",
        "Ana Rae",
        "Ana Ro",
        "nAa Roe",
    ),
    *(
        "Zo\xe9",
        "Zoe\u0301",
        "Zoe",
        "Zo🎁",
        "Zo🎈",
        "A",
        "B",
        "Ab",
        "\tTab",
        "ИВАН",
        "иван",
    ),
    *(
        'Roe, "Ana"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        '"',
        '""',
        "#hash",
        "\\N",
    ),
    *("note " * 300, "note " * 150 + "n0te " + "note " * 149, "null", "", " ", None),
]
DEPARTMENTS = [
    *("Fleet", "IT", "R&D") * 5,
    *(
        " fleet ",
        "FLEET",
        "* fleet",
        "Flet",
        "fleet\t",
        "field\tservice",
        "field  service",
    ),
    *("Café 24", "n/a", "42", "Unknown", "", " ", None, None),
]
LABELS = [
    "Web",
    "Web",
    "web",
    " Web",
    "App",
    "Ünï",
    "🎁",
    "\uffee",
    "a|b",
    "",
    " ",
    None,
]
EMPLOYEE_VALUES = {
    "emp_id": [*range(1, 120), 0, -5, 2**62, None, None, None],
    "name": NAMES,
    "age": [18, 25, 33, 47, 64, 80, 17, 81, 0, -1, 130, None, None],
    "gender": ["female", "Male", " other", "", None],
    "salary": [
        *(1000.25 * step for step in range(30, 60)),
        *(
            0.0,
            -0.0,
            -10.5,
            5e5,
            9e6,
            1e12,
            1e-7,
            math.nan,
            math.inf,
            -math.inf,
            None,
            None,
        ),
    ],
    "department": DEPARTMENTS,
    "join_date": DATES,
}
ORDER_VALUES = {
    "order_id": [*range(1, 60), 0, -5, 2**62, None, None],
    "category": LABELS,
    "product": [*LABELS, "Kite", "kite ", "Lamp", 'Pan 12"', "x" * 3000],
    "price": [
        1,
        2,
        3,
        7,
        125,
        999,
        25_000,
        50_000,
        50_001,
        2**31 - 1,
        0,
        -1,
        None,
        None,
    ],
    "quantity": [1, 1, 1, 2, 2, 3, 8, 100_000, 0, -1, -2, None],
    "region": LABELS,
    "order_date": DATES,
    "channel": LABELS,
}
CSV_LINES = [
    *(
        "",
        " ",
        ",,,,,,",
        '"","","","","","",""',
        "1,a,2,b,3,c",
        "1,a,2,b,3,c,2024-01-01,",
    ),
    *(
        '1,"a,2,b,3,c,',
        '1,a"b,2,b,3,c,',
        '1,"a"b,2,b,3,c,',
        '1, "a",2,b,3,c,',
        "1;a;2;b;3;c;",
    ),
    *(
        '1,"a\\",2,b,3,c,',
        "+1,a,2,b,3,c,",
        "1,a, 2,b,3,c,",
        "1,a,2.0,b,3,c,",
        "1,a,2,b,1e3,c,",
    ),
    *(
        "1,a,2,b,3.,c,",
        "1,a,2,b,.5,c,",
        "-007,a,-0,b,-0.50,c,",
        "1,a,2147483648,b,3,c,",
    ),
    *(
        f"{2**63},a,2,b,3,c,",
        f"1,a,2,b,{'9' * 40},c,",
        "\ufeff1,a,2,b,3,c,",
        "#1,a,2,b,3,c,",
    ),
    ",".join(tables.EMPLOYEE_FIELDS),
    ",".join(f'"{name}"' for name in tables.EMPLOYEE_FIELDS),
]
JSON_LINES = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"order_id":1}]',
        "{}",
        ' {"order_id": 1}\t',
    ),
    *(
        '{"order_id":1}{"order_id":2}',
        '{"order_id":1},{"order_id":2}',
        '{"order_id":1}]',
    ),
    *(
        '{"order_id":1} x',
        '{"order_id":1,}',
        "{'order_id':1}",
        '{"order_id":01}',
        '{"order_id":1',
    ),
    *(
        '{"order_id":1,"order_id":2}',
        '{"order_id":1,"order_id":null}',
        '{"ORDER_ID":1}',
    ),
    *(
        '{"order_id":"x","order_id":3}',
        '{"order\\u005fid":4}',
        '{"gift":{"order_id":5}}',
    ),
    *(
        '{"price":1.0}',
        '{"price":1e2}',
        '{"price":"1"}',
        '{"price":true}',
        '{"price":NaN}',
    ),
    *(
        '{"price":2147483648}',
        '{"price":-2147483648}',
        f'{{"order_id":{2**63}}}',
        '{"price":[]}',
    ),
    *('{"product":5}', '{"product":{"a":1}}', '{"product":{"a":1,"a":2},"price":3}'),
    *(
        '{"product":"a\tb"}',
        '{"product":"\\q"}',
        '{"order_date":20240105}',
        '{"_seal":1}',
    ),
]


def write_tables(data_dir, seed=7):
    """Write the tables to a directory and return its path."""
    rng = random.Random(seed)
    table_rows = [
        (
            tables.EMPLOYEES,
            _with_duplicates(rng, _rows(rng, EMPLOYEE_VALUES, 400) + [{}, {}]),
        ),
        (
            tables.SALES_ORDERS,
            _with_duplicates(rng, _rows(rng, ORDER_VALUES, 500) + [{}, {}]),
        ),
        (tables.EMPLOYEE_CHANGES, changes(rng)),
        (tables.ORDER_FEED, messages(rng)),
        (tables.EMPLOYEE_CSV_LINES, _to_line_rows(CSV_LINES + _make_csv_records(rng))),
        (tables.ORDER_JSON_LINES, _to_line_rows(JSON_LINES + _make_json_records(rng))),
    ]
    for table, rows in table_rows:
        write(table.path(str(data_dir)), table, rows)
    return str(data_dir)


def changes(rng):
    """Generate low-cardinality employee changes so ties, reverts and no-op updates are common."""
    column_values = EMPLOYEE_VALUES | {
        "emp_id": [*range(110, 130), 1, 1, 1, 1, 1, 1, 1, 1, None],
        "changed_at": [at(60 * 24 * day) for day in range(0, 120, 2)],
        "kind": ["upsert"] * 6 + ["delete", "delete", "DELETE"],
        "salary": [50.0, 50.0, 50.0, 60.0, -1.0, math.nan, None],
        "department": ["IT", "IT", "IT", "it", None],
    }
    return [
        row | {"change_id": i} for i, row in enumerate(_rows(rng, column_values, 400))
    ]


def messages(rng):
    """Generate order messages at and near the lateness and quick-cancellation thresholds."""
    column_values = ORDER_VALUES | {
        "order_id": [*range(45, 85), None],
        "kind": ["create"] * 4 + ["amend", "cancel", "cancel", "Cancel"],
    }
    rows = []
    for i, row in enumerate(_rows(rng, column_values, 500)):
        minute = rng.choice([0, 30, 59, 60, 90, 120, 3000])
        sent_at = at(minute) + timedelta(seconds=rng.randrange(2))
        delay = timedelta(
            seconds=rng.choice([-5, 0, 1, 1, 1, 7200, 86_400, 86_400.001])
        )
        timestamps = {
            "event_time": sent_at if i % 25 else None,
            "received_at": sent_at + delay,
        }
        rows.append(row | timestamps | {"message_id": i})
    return _with_duplicates(rng, rows)


def _rows(rng, column_values, count):
    return [
        {name: rng.choice(pool) for name, pool in column_values.items()}
        for _ in range(count)
    ]


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[1]] * 40
    rng.shuffle(all_rows)
    return all_rows


def _make_csv_records(rng):
    lines = []
    for row in _rows(rng, EMPLOYEE_VALUES, 200):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(row.values())
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return lines


def _make_json_records(rng):
    rows = _rows(rng, ORDER_VALUES, 200)
    return [json.dumps(row, ensure_ascii=rng.random() < 0.5) for row in rows]


def _to_line_rows(texts):
    lines = [
        {"line_id": line_id, "file_name": f"file-{line_id // 20}", "line_text": text}
        for line_id, text in enumerate(texts)
    ]
    return [*lines, {"line_id": -1, "file_name": "blank", "line_text": ""}]

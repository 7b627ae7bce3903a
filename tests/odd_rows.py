"""Edge-case rows for every input table. All rows, including the corrupted ones, are synthetic test data."""

from datetime import datetime

from tests.shop import NOON, action, ad_click, at, file_lines, message

FIRST_ID = 1_000_000
LONG_MAX = 2**63 - 1

INVALID_TIMES = [
    None,
    "",
    "2019-11-26",
    "2019-11-26 24:00:00",
    "2019-11-26 9:60:00",
    "2019-11-26 9:00:60",
    "2019-11-26 9:5:07",
    "2019-11-26 009:05:07",
    "2019-11-26T09:05:07",
    "2019-11-26 09:05:07.5",
    "2019-11-26 09:05:07Z",
    "2019-11-26 09:05:07\n",
    " 2019-11-26 09:05:07",
    "2019-02-29 09:05:07",
    "1900-02-29 09:05:07",
    "2019-1-26 09:05:07",
    "0000-01-01 00:00:00",
    "２019-11-26 09:05:07",
]
UNUSUAL_TIMES = [
    "0001-01-02 0:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59",
    "2000-02-29 09:05:07",
    "2019-03-10 2:30:00",
    "2019-11-03 1:30:00",
    "9999-12-30 23:59:59",
]
# The last two keywords sort in opposite orders by code point and by UTF-16 code unit.
KEYWORDS = [
    "",
    " ",
    "apple",
    "apple pie",
    "Apple",
    "a,b|c=d",
    "zé",
    "ze\u0301",
    "\uff5a",
    "\U0001f9fa",
]
ID_LISTS = [
    "",
    ",",
    " 1 , 2,,2",
    "007,x,-1,1.5,+3",
    "\t4,5\n",
    "9" * 18 + "," + "9" * 19,
    "1 2,3",
    "٣,3",
]
BUCKET_EDGES = [
    0,
    1,
    3,
    4,
    6,
    7,
    9,
    10,
    29,
    30,
    31,
    59,
    60,
    61,
    179,
    180,
    181,
    599,
    600,
    601,
    1799,
    1800,
    1801,
]


def _ids(ids) -> str:
    return ",".join(map(str, ids))


def _actions() -> list[dict]:
    user = FIRST_ID
    rows = [
        action("bad-times", user, time, click_product_id=1, pay_product_ids="1")
        for time in INVALID_TIMES
    ]
    rows += [
        action("ages", user, time, page_id=page)
        for page, time in enumerate(UNUSUAL_TIMES)
    ]
    rows += [action(time, user, time, click_product_id=2) for time in UNUSUAL_TIMES]
    rows += [
        action("days", user, NOON, action_date=day)
        for day in ["", "2019-11-1x", "a/b=c%20", "20191126"]
    ]
    rows += [
        action(session, -17, NOON, city_id=-1) for session in [None, "", " ", "A", "a"]
    ]
    rows += [
        action("extremes", bound, NOON, page_id=bound, click_product_id=bound)
        for bound in [LONG_MAX, -LONG_MAX]
    ]
    rows += [
        action("same-second", user, NOON, search_keyword=keyword, click_product_id=3)
        for keyword in KEYWORDS
    ]
    rows += [
        action(
            "lists",
            user,
            at(i),
            order_category_ids=ids,
            order_product_ids=other_ids,
            pay_category_ids=other_ids,
        )
        for i, (ids, other_ids) in enumerate(zip(ID_LISTS, reversed(ID_LISTS)))
    ]
    rows += [
        action(f"edge-{length}", user + 1, at(offset))
        for length in BUCKET_EDGES
        for offset in (0, length)
    ]
    rows += [
        action(f"steps-{count}", user + 1, NOON)
        for count in (29, 30, 31, 59, 60, 61)
        for _ in range(count)
    ]
    funnel_fields = {
        "search_keyword": "all",
        "click_product_id": 1,
        "order_product_ids": "1",
        "pay_product_ids": "1",
    }
    rows += [action("all-at-once", user + 1, at(3600), **funnel_fields)]
    for step, (name, value) in enumerate(funnel_fields.items()):
        rows += [action("slow", user + 1, at(9000 * step), **{name: value})]
        rows += [action("reverse", user + 1, at(-9000 * step), **{name: value})]
    rows += [
        action("bulk", user, NOON, order_product_ids=_ids(range(start, start + 300)))
        for start in (0, 0, 20, 290)
    ]
    rows += [
        action(f"chain-{edge}", user + 100 + (edge + end) * 7 % 13, NOON)
        for edge in range(12)
        for end in (0, 1)
    ]
    return (
        rows
        + [
            action(
                "kiosk", user, NOON, page_id=2, click_product_id=5, click_category_id=5
            )
        ]
        * 1700
    )


def _ad_clicks() -> list[dict]:
    user = FIRST_ID
    edge_case_ms = [
        None,
        0,
        -1,
        LONG_MAX,
        946684799999,
        946684800000,
        4102444799999,
        4102444800000,
    ]
    clicks = [(user, 1, NOON, {"click_ms": click_ms}) for click_ms in edge_case_ms]
    clicks += [
        (None, 1, NOON, {}),
        (user, None, NOON, {}),
        (user, 1, NOON, {"province": "", "city": "unknown"}),
    ]
    clicks += [
        (user, 2, NOON, {"arrived_at": at(delay)})
        for delay in (-0.5, 0.5, 600, 600.000001)
    ]
    clicks += [
        (user, 2, NOON, {"arrived_at": datetime(1969, 12, 31, 23, 59, 59, 500000)})
    ]
    clicks += [
        (user + 1, 3, at(second), {})
        for second in (-0.001, 0, 0.001, 3599.999, 3600, 3600.001)
    ]
    clicks += [(user + 2, 4, at(second), {}) for second in range(20)]
    clicks += [
        (user + 3, 4, NOON, {"arrived_at": at(15000 * step)}) for step in range(24)
    ]
    clicks += [(user + 3, 5, at(15000 * step), {}) for step in (19, 20, 21)]
    rows = [
        ad_click(msg_id, *click, **columns)
        for msg_id, (*click, columns) in enumerate(clicks, FIRST_ID)
    ]
    return rows + [ad_click(-1, user + 4, 6, NOON)] * 550


def _messages() -> list[dict]:
    word_lines = [
        None,
        "",
        "  ",
        " a  A a ",
        "tab\tinside line\nbreak",
        'it\'s "quoted" back\\slash',
        "w" * 40_000,
    ]
    word_lines += KEYWORDS
    access_lines = [
        None,
        "",
        "no comma",
        "20191126,",
        "20191126,eve",
        "20191126,Eve",
        "20191126, eve",
        "1,eve,3",
        "eve,1",
    ]
    profile_lines = [
        None,
        "",
        "|",
        "age=|age=x=y|age=020|age=30|sex=female|clickCategoryIds=,11,|city=A|",
        "age=50\n|sex=female |clickCategoryIds=110,3|searchKeywords=,|City=B",
        "b=1|a=2|b=3|=4|c|city=|city2=x|a=|age=1234567890|searchKeywords=,,a,,",
        "\U0001f9fa=1|\uff5a=2|xage=21|professional=a=|clickCategoryIds=0",
    ]
    events = [(line, at(step), "words") for step, line in enumerate(word_lines)]
    events += [
        ("edge", at(4.999999), "words"),
        ("old", datetime(1969, 12, 31, 23, 59, 58, 500000), "words"),
    ]
    events += [(line, NOON, "access") for line in access_lines] + [
        (line, NOON, "profile") for line in profile_lines
    ]
    rows = [message(msg_id, *event) for msg_id, event in enumerate(events, FIRST_ID)]
    return rows + rows[::2] + [message(-1, "again and again")] * 280


def _people() -> list[dict]:
    lines = [
        None,
        "",
        "null",
        '"text"',
        "{}",
        '[{"name": "a"}]',
        '{"name": "a"} trailing',
        '{"name": "a"}{"name": "b"}',
        '{"name": "a"},{"end": true}',
        "{'name': 'a'}",
        '{name: "a"}',
        '{"name": "a", "age": 013}',
        ' \t{"name": "a", "age": 13, "sex": 0}\r\n',
        '{"name": 12, "age": "13", "sex": 1.0}',
        '{"Name": "a", "AGE": 1, "age": 1e2, "": true, "end": 1}',
        '{"name": "", "age": 999999999999999999, "big": 9223372036854775808}',
        '{"name": "\\u0061", "age": 1000000000000000000, "sex": [1], "inner": {"age": 1}}',
        '{"name": "quote \\" and \\\\", "age": -20, "nothing": null}',
        *['{"name": "a", "age": 20, "sex": 1}'] * 40,
    ]
    return file_lines(lines, FIRST_ID, file_name="ages") + file_lines(
        lines, 2 * FIRST_ID, file_name="sexes"
    )


def edge_case_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by table name."""
    statuses = ['{"product_status": 0}', '{"product_status": 1.0}']
    statuses += ['{"a": {"product_status": 1}}', '{"product_status": 1}}']
    edge_case_strings = {
        "full_name": ' "a",\\b\r\nc ',
        "professional": "",
        "city": " x ",
        "sex": "a|b",
    }
    tasks = [
        "[]",
        '{startDate: "2019-11-01", endDate: "2019-11-30", keywords: "apple,a", categoryIds: "03,-1"}',
        '{startDate: "2019-11-01", endDate: "2019-11-30", keywords: "apple,, ", cities: ", x "}',
        '{startDate: "2019-11-01", endDate: "2019-11-30", professionals: ","}',
        '{startDate: "0001-01-01", endDate: "9999-12-31", categoryIds: 5, startAge: "020", endAge: 20}',
        '{startDate: "2019-11-01", endDate: "2019-11-30", startAge: -1}',
        '{startDate: "2019-11-1", endDate: "2019-11-30"}',
    ]
    return {
        "user_visit_action": _actions(),
        "user_info": [
            {"user_id": FIRST_ID, "age": 20} | edge_case_strings,
            {
                "user_id": FIRST_ID + 1,
                "username": "",
                "full_name": "\U0001f9fa" * 20_000,
                "age": 50,
            },
            {"user_id": -17, "age": 2**31 - 1},
            {"user_id": LONG_MAX},
        ],
        "product_info": [
            {"product_id": product_id, "extend_info": status}
            for product_id, status in enumerate(statuses, 300)
        ],
        "analysis_task": [
            {"task_id": task_id, "params": params}
            for task_id, params in enumerate(tasks, -len(tasks))
        ],
        "ad_click_log": _ad_clicks(),
        "stream_lines": _messages(),
        "blocked_users": [{"username": name} for name in [None, "", "eve", "eve"]],
        "tb_stock": file_lines(
            [
                None,
                "",
                ",,",
                "A,,2016-2-29",
                "A,,2016-2-29",
                "A,S,2017-1-1",
                "B,S,2014-12-31",
                "C,S,0000-1-1",
                "D,,,",
            ],
            FIRST_ID,
        ),
        "tb_stock_detail": file_lines(
            [
                "A, 1 ,007, -2 , 1.5 , -3.00 ",
                "A,1,7,999999999,999999999999.99,999999999999.99",
                "A,-0,,0,0,0",
                "B,0,x,5,1,5",
                "B,0,y,5,1,5",
                ",0,x,1,1,1",
                *(
                    f"A,0,x,1,1,{amount}"
                    for amount in [
                        "1.",
                        ".5",
                        "1.234",
                        "+1",
                        "1e2",
                        "1\n",
                        "\t1",
                        "",
                        "1,",
                    ]
                ),
            ],
            FIRST_ID,
        ),
        "tb_date": file_lines(
            [
                "2016-2-29,1,2016,2,29,1,9,1,3,2",
                "2016-2-29,1,-5,2,29,1,9,7,3,2",
                ",0,0,0,0,0,0,0,0,0",
                "x,1,2,3,4,5,6,7,8,y",
            ],
            FIRST_ID,
        ),
        "people_json": _people(),
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(
                [None, "", "H", "h\th\r\nah  h h", "h\U0001f9fa h\uff5a \ufeffh"],
                FIRST_ID,
            )
        ],
    }
